"""Let batches of documents ask the whole corpus about millions of hashes at once.

Documents are dealt into batches of bounded size. A batch packs its distinct hashes into one message for each range of
hash values; the task of a range combines the messages of all batches and answers each in the order it was asked. A
hash that every document has therefore costs one entry per batch, not one per document, and neither texts nor answers
ever gather in one place. Batches are rebuilt from the documents if an executor is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20


def deal_batches(docs: DataFrame, text: str, key: str, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``batch``, and the number of batches, each of about ``batch_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = int(total // batch_bytes) + 1
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64(key, text), F.lit(n)).cast("int"))
    return dealt.repartition(n, "batch"), n


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of the equal ranges of 64-bit values each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def range_bounds(ordered: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins in sorted hashes; one more entry for the end."""
    return np.searchsorted(range_of(ordered, ranges), np.arange(ranges + 1))


def pack_integers(values: np.ndarray) -> bytes:
    """64-bit integers by significance: all lowest bytes, then all next ones. Small numbers then compress well."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_integers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()
