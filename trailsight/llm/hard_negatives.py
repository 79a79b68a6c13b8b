"""Mine hard negatives: for an anchor vector and each of its positives, rows of other labels that score nearly as high.

Scores are integer inner products, so they are exact and ties are real ties. An anchor's positives bound its windows from
above, and these limits cut the range of scores into slots that do not overlap. Every task keeps the best few rows per slot,
and the best of all tasks are merged the same way. A window consists of the slots from its own limit downwards, so the few
rows kept answer every window of the anchor at once.

Anchors are written to the shared folder and read by each task in blocks, beside blocks of its own rows: memory does not
depend on the number of anchors or rows, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.session import run_dir

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows and anchors that are scored against each other at a time, and bytes of rows for each pass over the anchors.
ROW_BLOCK, ANCHOR_BLOCK, PASS_BYTES = 4096, 512, 32 << 20
_NO_LIMIT = np.iinfo(np.int64).max
_KEPT = "anchor_id long, slot int, vec_id long, score long"


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, label: Column) -> DataFrame:
    """vec_id, label and whole-number vector of the rows that have all three and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    kept = rows.where(F.col(vec_id).isNotNull() & label.isNotNull() & F.col(vector).isNotNull() & finite)
    return kept.select(F.col(vec_id).cast("long").alias("vec_id"), label.cast("long").alias("label"), whole.alias("vector"))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(width or 0, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows."""
    width = min(anchors.shape[1], rows.shape[1])
    a, b = anchors[:, :width], rows[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:  # sums of doubles are exact up to there, and much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` entries with the highest scores in each group, ties by smaller id."""
    order = np.lexsort((vec_id, -score, group))
    ordered = group[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    rank = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    return order[rank < k]


def _blocks(folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for info in sorted(store.get_file_info(fs.FileSelector(path)), key=lambda i: i.path):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(ANCHOR_BLOCK)


def _limits(anchors: pa.RecordBatch, slots: int) -> np.ndarray:
    """Upper limit of each slot, highest first; slots that an anchor lacks have one that no score can be below."""
    if "limits" not in anchors.schema.names:
        return np.full((anchors.num_rows, 1), _NO_LIMIT)
    sizes = pc.list_value_length(anchors["limits"]).to_numpy(zero_copy_only=False)
    out = np.full((anchors.num_rows, slots), -_NO_LIMIT)
    out[np.arange(slots) < sizes[:, None]] = pc.list_flatten(anchors["limits"]).to_numpy(zero_copy_only=False)
    return out


def _select(folder: str, same_label: bool, k: int, slots: int):
    """The task's ``k`` best rows for each anchor and slot."""
    def score_block(anchors: pa.RecordBatch, rows: pa.RecordBatch, matrix: np.ndarray) -> dict[str, np.ndarray]:
        scores = _scores(_matrix(anchors["vector"]), matrix)
        anchor_ids, vec_ids = (b["vec_id"].to_numpy() for b in (anchors, rows))
        fits = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) == same_label
        if same_label:
            fits &= anchor_ids[:, None] != vec_ids
        limits = _limits(anchors, slots)
        fits &= scores <= limits[:, :1]
        if "least" in anchors.schema.names:
            fits &= scores >= anchors["least"].to_numpy()[:, None]
        at, row = np.nonzero(fits)
        score = scores[at, row]
        slot = (score[:, None] <= limits[at]).sum(1) - 1
        kept = _best(at * slots + slot, score, vec_ids[row], k)
        return {"anchor_id": anchor_ids[at[kept]], "slot": slot[kept].astype(np.int32), "vec_id": vec_ids[row[kept]], "score": score[kept]}

    def merge(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
        all_ = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
        anchor = np.unique(all_["anchor_id"], return_inverse=True)[1]
        kept = _best(anchor * slots + all_["slot"], all_["score"], all_["vec_id"], k)
        return {c: v[kept] for c, v in all_.items()}

    def run(batches):
        for rows in _gathered(batches):
            parts = [(p := rows.slice(i, ROW_BLOCK), _matrix(p["vector"])) for i in range(0, rows.num_rows, ROW_BLOCK)]
            for anchors in _blocks(folder):
                yield pa.RecordBatch.from_pydict(merge([score_block(anchors, *part) for part in parts]))
    return run


def _gathered(batches) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PASS_BYTES``, so that the anchors are read few times."""
    held, size = [], 0
    for batch in batches:
        held, size = [*held, batch], size + batch.nbytes
        if size >= PASS_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _first(df: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` rows of each group with the highest scores, ties by smaller id, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "vec_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        vec_id: str = "vec_id", vector: str = "embedding", label: str | Column = "label") -> DataFrame:
    """One row per anchor, positive and negative: their ids, the negative's rank from 1 on, and both scores.

    An anchor's positives are its ``positives`` best other rows of the same label. Its negatives for a positive are the
    ``negatives`` best rows of another label that score no more than the positive, and at least ``least_percent`` of it.
    Equal scores are ordered by id. ``is_anchor`` is a condition on the columns of ``rows``.

    Rows without an id, label or vector, and those with a null or infinite component or one that is not a number, take no
    part. Vectors may differ in length; components that one of two vectors lacks count as zero. Every row with a repeated
    id is a candidate of its own, while an anchor's id stands for the first of its rows by label and vector. Scores must
    fit 64 bits. A positive with no row in its window has no rows in the result.
    """
    spark = rows.sparkSession
    label = F.col(label) if isinstance(label, str) else label
    vectors = usable_vectors(rows, vec_id, vector, label)
    folder = run_dir(spark, "anchors")
    anchors = usable_vectors(rows.where(is_anchor), vec_id, vector, label).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.label", "first.vector")
    anchors.write.parquet(f"{folder}/all")

    same = vectors.mapInArrow(_select(f"{folder}/all", True, positives, 1), _KEPT)
    _first(same, positives, "anchor_id").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({least_percent} * cast(score as decimal(20, 0)) + 99) div 100").alias("least")).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")
    # a positive with a negative score has an empty window, as the score lies below its own share
    limits = found.where("least <= positive_score").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"), F.min("least").alias("least"))
    spark.read.parquet(f"{folder}/all").join(limits, "vec_id").write.parquet(f"{folder}/limited")

    other = vectors.mapInArrow(_select(f"{folder}/limited", False, negatives, positives), _KEPT)
    kept = _first(other, negatives, "anchor_id", "slot").select("anchor_id", F.struct((-F.col("score")).alias("below"), "vec_id").alias("row"))
    # at most positives * negatives rows for each anchor, best first over all slots
    ranked = kept.groupBy("anchor_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    within = F.filter("rows", lambda r: (-r["below"]).between(F.col("least"), F.col("positive_score")))
    best = found.join(ranked, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(within, 1, negatives)))
    return best.select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("negative_id"), "positive_score",
                       (-F.col("col.below")).alias("negative_score"))
