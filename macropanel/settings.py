"""The settings for a single run."""

from dataclasses import dataclass

INPUT_FORMATS = ("csv", "json")
OUTPUT_KINDS = ("console", "graphics")

SETTINGS_SCHEMA = (
    "input_format string, output_kind string, data_source string, continent string, "
    "start_year int, end_year int, top_n_year int, decline_years int"
)


@dataclass(frozen=True)
class Settings:
    """Input, analysis and output settings for a run.

    Attributes:
        input_format: Format of the source files, ``csv`` or ``json``.
        output_kind: ``console`` for report lines or ``graphics`` for chart series.
        data_source: Path to a file, a directory of files, or a Parquet table of delivered files.
        continent: Continent filter for the rankings and growth rates (exact match).
        start_year: First year of the analysed range.
        end_year: Last year of the analysed range, inclusive. The range may be reversed.
        top_n_year: Year used for the rankings, independent of the range.
        decline_years: Number of consecutive decreases that count as a consistent decline.
    """

    input_format: str = "csv"
    output_kind: str = "console"
    data_source: str = "data/gdp_data.csv"
    continent: str = "Asia"
    start_year: int = 2000
    end_year: int = 2020
    top_n_year: int = 2015
    decline_years: int = 5

    def __post_init__(self) -> None:
        if self.input_format not in INPUT_FORMATS:
            raise ValueError(
                f"Unknown input {self.input_format!r}; use one of {INPUT_FORMATS}"
            )
        if self.output_kind not in OUTPUT_KINDS:
            raise ValueError(
                f"Unknown output {self.output_kind!r}; use one of {OUTPUT_KINDS}"
            )
        if self.decline_years < 0:
            raise ValueError(
                f"decline_years must not be negative, got {self.decline_years}"
            )

    @property
    def years(self) -> range:
        """All years in the range; empty if the range is reversed."""
        return range(self.start_year, self.end_year + 1)

    @property
    def end_years(self) -> tuple[int, int]:
        """The start and end years of the range."""
        return self.start_year, self.end_year


DEFAULTS = Settings()
