"""Parse and validate JSON settings files, applying defaults and reporting rejection reasons.

A file is an object with the optional keys ``input``, ``output``, ``data_source``, ``continent``,
``year_range``, ``top_n_year`` and ``decline_years``. Other keys are ignored. An explicit null is
treated as a value, not a missing key. Years may be numbers, which are truncated, or strings of
digits, and must fit in a 32-bit integer.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from macropanel.filesystem import exists, is_directory, read_text
from macropanel.functions import json_text
from macropanel.operators.staging import with_columns_evaluated_once
from macropanel.settings import DEFAULTS, INPUT_FORMATS, OUTPUT_KINDS, Settings

STATUS_VALID = "ok"
REJECTION_REASONS = {
    "malformed": "the text is not one JSON object",
    "unknown_input": f"input must be one of {INPUT_FORMATS}",
    "unknown_output": f"output must be one of {OUTPUT_KINDS}",
    "bad_parameter": (
        "data_source and continent must be text, year_range two years, top_n_year a year and "
        "decline_years a number from 0"
    ),
}

_KEYS = (
    "input",
    "output",
    "data_source",
    "continent",
    "year_range",
    "top_n_year",
    "decline_years",
)


def _raw_setting_sql(key: str, path: str = "$") -> str:
    return f"try_variant_get(given.{key}, '{path}', 'variant')"


def _string_setting_sql(key: str, default: str) -> str:
    """Build SQL that extracts a string setting, or null if the value has another type."""
    value_sql = f"if(schema_of_variant({_raw_setting_sql(key)}) = 'STRING', string({_raw_setting_sql(key)}), NULL)"
    return f"if(given.{key} IS NULL, '{default}', {value_sql})"


def _int_setting_sql(
    key: str, default: int, path: str = "$", least: int | None = None
) -> str:
    """Build SQL that casts a number or digit string setting to an integer, or null if invalid."""
    number_sql = f"try_cast({_raw_setting_sql(key, path)} AS double)"
    is_valid_sql = rf"""to_json({_raw_setting_sql(key, path)}) RLIKE r'\A(?:-?[0-9]|"[0-9]++"\z)'"""
    if least is not None:
        is_valid_sql += f" AND {number_sql} >= {least}"
    return f"if(given.{key} IS NULL, {default}, if({is_valid_sql}, try_cast({number_sql} AS int), NULL))"


def resolve_settings(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``status`` and one column per setting, all null for rejected files.

    The status is ``ok`` or the first key of ``REJECTION_REASONS`` that applies.
    """
    body = col("body")
    is_object = json_text.is_json(body) & json_text.starts_with_bracket(body, "{")
    parsed = json_text.parse_json_object(
        body, ", ".join(f"{key} variant" for key in _KEYS)
    )
    setting_exprs = {
        "input_format": _string_setting_sql("input", DEFAULTS.input_format),
        "output_kind": _string_setting_sql("output", DEFAULTS.output_kind),
        "data_source": _string_setting_sql("data_source", DEFAULTS.data_source),
        "continent": _string_setting_sql("continent", DEFAULTS.continent),
        "start_year": _int_setting_sql("year_range", DEFAULTS.start_year, "$[0]"),
        "end_year": _int_setting_sql("year_range", DEFAULTS.end_year, "$[1]"),
        "top_n_year": _int_setting_sql("top_n_year", DEFAULTS.top_n_year),
        "decline_years": _int_setting_sql(
            "decline_years", DEFAULTS.decline_years, least=0
        ),
    }
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in setting_exprs.items())
    status_sql = f"""CASE
        WHEN given IS NULL THEN 'malformed'
        WHEN (input_format IN {INPUT_FORMATS}) IS NOT TRUE THEN 'unknown_input'
        WHEN (output_kind IN {OUTPUT_KINDS}) IS NOT TRUE THEN 'unknown_output'
        WHEN given.misfit IS NOT NULL OR {" IS NULL OR ".join(setting_exprs)} IS NULL THEN 'bad_parameter'
        ELSE '{STATUS_VALID}'
    END AS status"""
    return (
        with_columns_evaluated_once(files, given=when(is_object, parsed))
        .selectExpr("*", f"inline(array(struct({fields_sql})))")
        .selectExpr("*", status_sql)
        .selectExpr(
            *(f"`{name}`" for name in files.columns if name != "body"),
            "status",
            *(
                f"if(status = '{STATUS_VALID}', {name}, NULL) AS {name}"
                for name in setting_exprs
            ),
        )
    )


def to_settings(row: Row) -> Settings:
    """Convert a row returned by ``resolve_settings`` to ``Settings``.

    Raises:
        ValueError: If the settings failed validation.
    """
    if row.status != STATUS_VALID:
        raise ValueError(
            f"Settings refused ({row.status}): {REJECTION_REASONS[row.status]}"
        )
    return Settings(**{name: row[name] for name in vars(DEFAULTS)})


def to_settings_dict(settings: Settings) -> dict[str, object]:
    """Convert ``Settings`` to a dictionary with the keys of a settings file."""
    return {
        "input": settings.input_format,
        "output": settings.output_kind,
        "data_source": settings.data_source,
        "continent": settings.continent,
        "year_range": list(settings.end_years),
        "top_n_year": settings.top_n_year,
        "decline_years": settings.decline_years,
    }


def parse_settings(spark: SparkSession, raw_settings: str | Mapping) -> Settings:
    """Parse settings from a JSON string or a dictionary with the same keys."""
    text = (
        raw_settings
        if isinstance(raw_settings, str)
        else json.dumps(dict(raw_settings))
    )
    settings_df = spark.range(1, numPartitions=1).select(lit(text).alias("body"))
    return to_settings(resolve_settings(settings_df).first())


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load settings from a JSON file.

    Raises:
        FileNotFoundError: If there is no such file.
        ValueError: If the settings fail validation.
    """
    if not path or not exists(spark, path) or is_directory(spark, path):
        raise FileNotFoundError(f"No settings file at {path}")
    return parse_settings(spark, read_text(spark, path))
