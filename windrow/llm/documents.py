"""Document table conventions and helpers shared by all operators.

A document table has at least the columns ``doc_id`` and ``text``. Unless documented otherwise:

- A document is keyed by its id and text. Rows with the same id or a null id are distinguished by
  their text. Rows that duplicate both id and text all get the same result.
- Null text is treated as empty, texts are processed whole, and empty input gives empty output.
- Other columns pass through unchanged, whatever their names, except that an operator's documented
  outputs overwrite columns of the same name.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc_id", "edition"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def key_columns() -> list[Column]:
    """Return ``doc_id`` and ``edition``, a text hash that distinguishes rows with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("edition"),
    ]


def doc_id_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders keyed rows by ascending id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY, *tiebreakers)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_output_columns: Callable[[Column], dict[str, Column]],
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``results``, which has at most one row per key, and set output columns on ``docs``.

    ``build_output_columns`` receives a document's result row as a struct, or null if unmatched.
    Operators work on narrow rows and only join back to the full texts here.
    """
    result_col = unique_column_name(docs, "found")
    text_hash_col = unique_column_name(docs, "edition")
    join_conditions = [
        F.col(name).eqNullSafe(F.col(result_col)[name])
        for name in ("doc_id", *extra_join_keys)
    ]
    join_conditions.append(F.col(text_hash_col) == F.col(result_col)["edition"])
    return (
        docs.withColumn(text_hash_col, F.xxhash64("text"))
        .join(
            results.select(F.struct("*").alias(result_col)),
            reduce(and_, join_conditions),
            "left",
        )
        .withColumns(build_output_columns(F.col(result_col)))
        .drop(result_col, text_hash_col)
    )
