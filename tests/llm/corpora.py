"""Helpers for small synthetic test corpora, and pure-Python reference implementations."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc_key",
        "text_key",
        "source_key",
        "row_key",
        "own_columns",
        "row",
        "salt",
        "before",
    ),
    *(
        "count",
        "rank",
        "start",
        "token",
        "node",
        "page",
        "bucket",
        "address",
        "a.b",
        "c`d",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text, ...) tuples."""
    return create_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> list[dict]:
    """Assert that the columns from ``with_conflicting_columns`` are unchanged and return all rows."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def deduplicate_windows(
    units_by_id: dict[int, list[str]], window_size: int
) -> dict[int, list[str]]:
    """Remove units covered by a previously seen sliding window, scanning documents in ID order."""
    seen, deduplicated = set(), {}
    for doc_id, units in sorted(units_by_id.items()):
        removed_positions = set()
        for start in range(len(units) - window_size + 1):
            ngram = tuple(units[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            unit for pos, unit in enumerate(units) if pos not in removed_positions
        ]
    return deduplicated
