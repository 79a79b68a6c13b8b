"""Hard negatives against a plain search over all pairs, with ties, hot labels, odd vectors and an empty table."""

import math
import random

import pytest
from pyspark.sql import functions as F

from trailsight.llm import hard_negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def searched(rows, anchors, positives=5, negatives=5):
    """(anchor, positive, rank, negative, positive score, negative score) by trying every pair."""
    whole = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows
             if None not in (i, lab, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, a in (r for r in whole if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, lab) for i, lab, v in whole if i != anchor)
        for p, pid, _ in [r for r in scored if r[2] == label][:positives]:
            hard = [(i, -n) for n, i, lab in scored if lab != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(anchor, pid, rank, i, -p, n) for rank, (i, n) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def mined(df, anchors, **options):
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id").isin(*anchors), **options).collect()))


@pytest.fixture(scope="module")
def odd_vectors():
    """Made-up vectors around a few centres: one label holds half of them, many are equal, some cannot be used."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        centre = centres[draw.randrange(4)]
        vector = [round(x + draw.choice([0, 0, 0.25]), 2) for x in centre]
        rows.append((i, vector, 0 if i % 2 else draw.randrange(4)))
    rows[17], rows[20], rows[23] = (17, None, 1), (20, rows[20][1], None), (23, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1)
    rows[30], rows[31], rows[32] = (30, [float("nan")] * 6, 1), (31, [float("-inf")] + [0.0] * 5, 1), (32, [0.5, 0.5], 2)
    return [*rows, (None, rows[0][1], 0), (500, [], 1), (501, [-9.0] * 6, 9)]


def test_every_window_matches_a_search_over_all_pairs(spark, odd_vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 37)
    anchors = [*range(0, 60, 4), 17, 23, 31, 32, 500, 501]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], lab) for i, v, lab in odd_vectors]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    singles = df.agg(F.collect_list(F.struct("vec_id", "embedding", "label"))).first()[0]  # components as 32-bit numbers
    want = searched([tuple(r) for r in singles], anchors)
    assert len(want) > 100 and mined(df, anchors) == want
    assert mined(df, anchors, positives=2, negatives=9) == searched([tuple(r) for r in singles], anchors, 2, 9)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(1 << 21), float(i)], i % 2) for i in range(12)]
    assert mined(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), [4, 5]) == searched(rows, [4, 5])


def test_tables_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0], 1, "x"), (3, [1.0], 2, "x")], SCHEMA)
    assert mined(df.limit(0), [1]) == mined(df, [9]) == []
    assert mined(df, [1]) == [(1, 2, 1, 3, 65536, 65536)]


def test_job_moves_some_labels(spark, sf0001):
    rows = queries.table(spark, sf0001, "embeddings").select("vec_id", "embedding", "label").collect()
    moved = [(i, v, lab if lab is None or i % 7 else (lab + 1) % 10) for i, v, lab in rows]
    want = searched(moved, {i for i, _, _ in moved if i % 100 == 0})
    assert want and sorted(map(tuple, queries.hard_negatives_of_anchors(spark, sf0001).collect())) == want
