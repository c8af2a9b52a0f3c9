"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an insertion shifts only
nearby boundaries. The threshold is stricter before the normal chunk size and looser after it, which
concentrates chunk sizes around that target (Xia et al., "FastCDC", 2016). A fingerprint is the
sorted set of a text's chunks, each packed into a long: a digest in the high 48 bits and the length
in the low 16.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from quayside.llm.columns import text_bytes
from quayside.llm.runtime import apply_row_udf
from quayside.workspace import materialize

CHUNK_BYTES = 64

_LENGTH_MASK = 0xFFFF
_GEAR = np.array([xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, in five window-doubling passes."""
    hashes = _GEAR.take(np.frombuffer(data, np.uint8))
    for stride in (1, 2, 4, 8, 16):
        hashes[stride:] += hashes[:-stride] << stride
    return hashes


def find_chunk_boundaries(data: bytes, normal: int = CHUNK_BYTES) -> Iterator[int]:
    """Yield chunk end offsets. All chunks but the last are 0.25 to 4 times ``normal`` bytes."""
    hashes = gear_hashes(data)
    threshold = 2**32 // normal
    strict = (hashes < threshold // 2).tobytes()
    loose = (hashes < threshold * 2).tobytes()
    offset = 0
    while offset < len(data):
        offset = (
            strict.find(1, offset + normal // 4 - 1, offset + normal) + 1
            or loose.find(1, offset + normal, offset + 4 * normal) + 1
            or min(offset + 4 * normal, len(data))
        )
        yield offset


def _compute_fingerprint(data: bytes, normal: int) -> np.ndarray:
    chunks = [
        xxh3_64_intdigest(data[start:end]) & ~_LENGTH_MASK | end - start
        for start, end in pairwise([0, *find_chunk_boundaries(data, normal)])
    ]
    return np.unique(np.array(chunks, np.uint64).view(np.int64))


def fingerprint(text: Column | str = "text", chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Compute a text's deterministic set of chunk hashes; empty for null or empty text."""
    if not 4 <= chunk_bytes <= _LENGTH_MASK // 4:
        raise ValueError(f"chunk_bytes must be between 4 and {_LENGTH_MASK // 4}")
    return apply_row_udf(
        partial(_compute_fingerprint, normal=chunk_bytes),
        "array<long>",
        text_bytes(text),
    )


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return lower(array_join(transform(chunks, lambda c: lpad(F.hex(c), 16, "0")), ""))


def _covered_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks, lit(0).cast("long"), lambda acc, c: acc + c.bitwiseAND(_LENGTH_MASK)
    )


def containment(part: Column, whole: Column) -> Column:
    """Return the fraction (0 to 1) of fingerprint ``part`` also in ``whole``, weighted by bytes.

    Duplicate chunks count once. An empty text scores 1 against another empty text and 0 otherwise.
    """
    overlap_ratio = try_divide(
        _covered_bytes(array_intersect(part, whole)), _covered_bytes(part)
    )
    return coalesce(overlap_ratio, (size(whole) == 0).cast("double"))


def compare_texts(
    df: DataFrame, *others: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Compute the containment of each row's ``text`` in other text columns, such as revisions.

    Adds ``fingerprint``, plus ``<name>_fingerprint`` and the containment score ``near_<name>`` for
    each column in ``others``. Rows are processed independently, so null and duplicate ids are safe.
    """
    other_fingerprints = {
        f"{name}_fingerprint": fingerprint(name, chunk_bytes) for name in others
    }
    fingerprinted = df.withColumns(
        {"fingerprint": fingerprint("text", chunk_bytes), **other_fingerprints}
    )
    text_fingerprint = col("fingerprint")
    return fingerprinted.withColumns(
        {
            f"near_{name}": containment(text_fingerprint, col(f"{name}_fingerprint"))
            for name in others
        }
    )


def compare_documents(
    documents: DataFrame, pairs: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Compute the ``containment`` of document ``part_id`` in document ``whole_id`` for each pair.

    Each text is chunked once and only fingerprints are shuffled. Pairs with a null or unmatched id
    are dropped, and a duplicate id produces one row per matching document.
    """
    fingerprints = materialize(
        documents.select("doc_id", fingerprint("text", chunk_bytes).alias("set"))
    )
    return (
        pairs.select("part_id", "whole_id")
        .join(fingerprints.toDF("part_id", "part"), "part_id")
        .join(fingerprints.toDF("whole_id", "whole"), "whole_id")
        .withColumn("containment", containment(col("part"), col("whole")))
        .select("part_id", "whole_id", "containment")
    )
