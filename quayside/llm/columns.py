"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    lit,
    log2,
    make_valid_utf8,
    md5,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the output of ``sanitise_text`` as UTF-8 bytes."""
    return sanitise_text(text).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(sanitise_text(text), lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a 16-byte hash key that distinguishes documents even with null or duplicate ids."""
    return unhex(md5(concat_ws(":", "doc_id", xxhash64("text"))))


def pack_rows(documents: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions, and add ``derived`` columns."""
    return documents.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived.items()),
    )


def unpack_rows(df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``pack_rows`` struct, with ``added`` columns overwriting any of the same name."""
    row = col("row")
    for name, column in added.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine``.

    Doubling the stride takes O(n log n) steps, whereas appending to an accumulator takes O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(levels, values, scan_step)


def resolve_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return the majority label per ``doc_id``, dropping null ids, non-binary labels and ties."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(avg(label_column).alias("vote"))
        .where("vote != 0.5")
    )
    return votes.selectExpr("doc_id", "int(vote > 0.5) AS label")
