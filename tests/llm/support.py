"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.workspace import create_local_dataframe

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "edition",
    "FOUND",
    "position",
    "digest",
    "start",
    "rows",
    "count",
    "size",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=6)) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, exact duplicates and conflicting IDs."""
    duplicate_text = f"{generate_text(901, 70)}\n{generate_text(902, 60)}"
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r"),
        (903, "\n".join(generate_text(10_000 + line, 20) for line in range(3000))),
        (904, duplicate_text),
        (904, duplicate_text),
        (905, generate_text(905, 60)),
        (905, generate_text(906, 60)),
        (None, generate_text(907, 60)),
        (None, duplicate_text),
        (None, None),
        (-7, "Ünïcode İ 漢字 😀 \x00 text"),
    ]


def corpus(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions and add ``CONFLICTING_COLUMNS``."""
    df = create_local_dataframe(spark, rows, schema).coalesce(3)
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def collect_and_check_rows(df: DataFrame) -> list:
    """Collect the rows and assert that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def rows_equal(actual: Iterable, expected: Iterable) -> bool:
    """Return whether two row collections are equal, ignoring order but counting duplicates."""
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
