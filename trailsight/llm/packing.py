"""Pack documents into training sequences of fixed length, neighbours in content next to each other.

Each document becomes a hashed vector of its tokens, projected to three dimensions and placed on a Hilbert curve.
Documents are sorted by their place on the curve and their tokens laid end to end, cut wherever a sequence is full, so
only the last sequence can need padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.llm.bytebpe import shared_tokenizer
from trailsight.llm.textbytes import pieces, release_memory
from trailsight.session import run_dir

HASHED = 256
AXES, BITS = 3, 16
#: Low bits of a sort key that tell documents of one place apart.
TIE_BITS = 15
#: Documents whose tokens are handled at a time once they are sorted.
SLICE_ROWS = 500


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on a Hilbert curve through a cube of ``2**bits`` cells a side, for unsigned integer points (rows, axes)."""
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in range(len(x)):
            upper = (x[axis] >> np.uint64(bit)) & one == one
            swap = np.where(upper, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << one) | ((x[axis] >> np.uint64(bit)) & one)
    return key.astype(np.int64)


def curve_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The place of each document, given all token ids and where each document's begin."""
    keys = [np.zeros(0, np.int64)]
    axes = np.random.default_rng(0).standard_normal((HASHED, AXES))
    for at in range(0, len(bounds) - 1, 1024):
        some = bounds[at:at + 1025]
        doc = np.repeat(np.arange(len(some) - 1), np.diff(some))
        place = (ids[some[0]:some[-1]].astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
        counts = np.sqrt(np.bincount(doc * HASHED + place, minlength=(len(some) - 1) * HASHED).reshape(-1, HASHED))
        counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        spread = 1 / (1 + np.exp(-counts @ axes))
        keys.append(hilbert_keys((spread * ((1 << BITS) - 1)).astype(np.uint64)))
    return np.concatenate(keys)


def _tokenize(tokenizer_file: str, end_id: int, edges: np.ndarray):
    """Token ids and sort key of each document, and the slot between ``edges`` that the key falls into."""
    def run(batches):
        tokenizer = shared_tokenizer(tokenizer_file)
        for batch in batches:
            for piece in pieces(batch["text"]):
                ids, bounds = tokenizer.encode(piece, end_id)
                rows = batch.slice(piece.first, piece.rows)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), piece.rows, [
                    None, pa.py_buffer((bounds * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                keys = (curve_keys(ids, bounds) << TIE_BITS) | rows["tie"].to_numpy()
                yield pa.RecordBatch.from_arrays([rows["doc_id"], data.cast(pa.binary()), pa.array(keys), pa.array(np.searchsorted(edges, keys))],
                                                 names=["doc_id", "ids", "curve", "slot"])
    return run


def _running_start(batches):
    """Add the number of tokens that come before each document in its partition."""
    shared_tokenizer.cache_clear()  # all texts are tokenized by now
    release_memory()
    total = 0
    for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
        n = pc.binary_length(batch["ids"]).to_numpy().astype(np.int64) // 4
        ends = total + np.cumsum(n)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - n), pa.array(n)],
                                         names=[*batch.schema.names, "before", "doc_tokens"])
        total = int(ends[-1]) if len(ends) else total


def _cut(placed: DataFrame, length: int) -> DataFrame:
    """One row per piece: documents are cut wherever a sequence is full."""
    at, n = F.col("at"), F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * length - at, F.lit(0))
        size = F.least((sequence + 1) * length - at, n) - start
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), sequence.alias("sequence_id"),
                        (at + start - sequence * length).alias("offset"), ids.alias("ids"))

    sequences = F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + doc_tokens - 1) div {length}"))
    cut = placed.select("doc_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
    return cut.select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: one row per piece, with its tokens.

    Columns: doc_id, start (the document's tokens before the piece), length, doc_tokens, sequence_id, offset in the
    sequence, and ids as little-endian 32-bit integers. Every row of ``docs`` is a document of its own and ends with
    ``end_id``; a null or empty text is that token alone. No sequence has gaps; only the last may be short.

    The curve is divided into slots of about equal size by the keys of a small sample, which decides nothing else. Keys end
    in a few random bits, so a large group of copies, all at one place, spreads over several slots. The sorted tokens are
    written once to the shared folder, as the start of each document in the whole needs the totals of all partitions.
    """
    spark = docs.sparkSession
    kind, parts = dict(docs.dtypes)[doc_id], int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), (F.abs(F.xxhash64(doc_id) % (1 << TIE_BITS))).alias("tie"))
    columns = f"doc_id {kind}, ids binary, curve long, slot long"
    some = plain.sample(min(1.0, 40 * parts / max(1, docs.count())), seed=1)
    keys = [r[0] for r in some.mapInArrow(_tokenize(tokenizer_file, end_id, np.zeros(0, np.int64)), columns).select("curve").collect()]
    edges = np.sort(np.array(keys, np.int64))[::10]
    tokens = plain.mapInArrow(_tokenize(tokenizer_file, end_id, edges), columns)
    ordered = tokens.repartition(parts, "slot").sortWithinPartitions("slot", "curve").drop("slot")
    path = run_dir(spark, "packing")
    ordered.mapInArrow(_running_start, f"doc_id {kind}, ids binary, curve long, before long, doc_tokens long").drop(
        "curve").withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in totals:  # one row per partition
        starts.append((row["part"], total))
        total += row["n"]
    bases = spark.createDataFrame(starts, "part int, base long")
    placed = stored.join(F.broadcast(bases), "part").select("doc_id", "ids", "doc_tokens", (F.col("base") + F.col("before")).alias("at"))
    return _cut(placed, length)
