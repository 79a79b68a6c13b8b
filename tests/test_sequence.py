"""Bucketed running values against plain windows over each user's whole sequence."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailsight.functions.sequence import DAY_US, HOUR_US, counts_between, running_context

SCHEMA = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("us", T.LongType()), T.StructField("sid", T.LongType()),
    T.StructField("score", T.IntegerType()), T.StructField("state", T.StringType()),
])


def _rows():
    rng = random.Random(7)
    rows = []
    sid = 0
    base = 1_767_225_600_000_000  # 2026-01-01 00:00 UTC
    # A busy user: many sessions inside one hour, equal start times, then sparse days.
    for i in range(60):
        sid += 1
        rows.append(("busy", base + (i // 3) * 1_000_000, sid, rng.choice([None, 1, 5, 9]),
                     rng.choice(["Hesitant", "Stalled", "Engaged"])))
    for d in (1, 2, 9, 40, 41):
        for k in range(rng.randint(1, 4)):
            sid += 1
            rows.append(("busy", base + d * DAY_US + k * 7 * HOUR_US // 3, sid, rng.randint(0, 10), "Hesitant"))
    # Ordinary users with a few sessions, some exactly 7 and 30 days apart (range boundaries).
    for u in range(12):
        t = base + u * HOUR_US
        for k in range(rng.randint(1, 6)):
            sid += 1
            rows.append((f"u{u}", t, sid, rng.randint(0, 10), rng.choice(["Hesitant", "Stalled", None])))
            t += rng.choice([7 * DAY_US, 30 * DAY_US, 7 * DAY_US - 1, 1, 0, 3 * HOUR_US])
    # Sessions without a user form one group of their own; one user is the empty string.
    for k in range(4):
        sid += 1
        rows.append((None, base + k * DAY_US, sid, k, "Hesitant"))
    rows.append(("", base, sid + 1, 3, "Stalled"))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _order(row):
    """Sort key that tolerates NULLs (None sorts first)."""
    return tuple((v is not None, v if v is not None else 0) for v in row)


def _collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_running_context_matches_whole_user_windows(spark):
    df = _frame(spark)
    got = running_context(df, "user", "us", "sid", counts={"pos": F.lit(True), "high": F.col("score") >= 5},
                          lags={"p1": ("score", 1), "p2": ("score", 2), "prev_us": ("us", 1)},
                          leads={"next_state": "state"}, max_gap="gap")
    w = Window.partitionBy("user").orderBy("us", "sid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "*",
        (F.row_number().over(w) - 1).cast("long").alias("pos"),
        F.coalesce(F.sum((F.col("score") >= 5).cast("int")).over(before), F.lit(0)).cast("long").alias("high"),
        F.lag("score", 1).over(w).alias("p1"), F.lag("score", 2).over(w).alias("p2"),
        F.lag("us", 1).over(w).alias("prev_us"), F.lead("state", 1).over(w).alias("next_state"))
    want = want.withColumn("_g", F.col("us") - F.col("prev_us")).withColumn(
        "gap", F.max("_g").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = ["user", "sid", "pos", "high", "p1", "p2", "prev_us", "next_state", "gap"]
    assert _collect(got, cols) == _collect(want, cols)


def test_running_context_with_day_buckets(spark):
    df = _frame(spark)
    hourly = running_context(df, "user", "us", "sid", lags={"p2": ("score", 2)}, max_gap="gap")
    daily = running_context(df, "user", "us", "sid", lags={"p2": ("score", 2)}, max_gap="gap", bucket_us=DAY_US)
    cols = ["user", "sid", "p2", "gap"]
    assert _collect(hourly, cols) == _collect(daily, cols)


def test_counts_between_matches_range_windows(spark):
    df = _frame(spark)
    hes = F.col("state") == "Hesitant"
    got = counts_between(df, "user", "us", "sid", {
        "last7": (F.lit(True), F.col("us") - (7 * DAY_US - 1), F.lit(None).cast("long")),
        "hes14": (hes, F.col("us") - 14 * DAY_US, F.lit(None).cast("long")),
        "next14": (F.col("score") >= 5, F.col("us") + 1, F.col("us") + 14 * DAY_US + 1),
    })
    # Brute force in Python over the built rows.
    rows = _rows()
    want = []
    for u, t, sid, score, state in rows:
        mine = [r for r in rows if r[0] == u]
        earlier = [r for r in mine if (r[1], r[2]) < (t, sid)]
        want.append((u, sid,
                     sum(1 for r in earlier if r[1] >= t - (7 * DAY_US - 1)),
                     sum(1 for r in earlier if r[1] >= t - 14 * DAY_US and r[4] == "Hesitant"),
                     sum(1 for r in mine if t + 1 <= r[1] <= t + 14 * DAY_US and (r[3] or 0) >= 5)))
    got_rows = sorted(((r["user"], r["sid"], r["last7"], r["hes14"], r["next14"]) for r in got.collect()), key=_order)
    assert got_rows == sorted(want, key=_order)


def test_counts_between_keeps_columns_and_copies(spark):
    df = _frame(spark)
    doubled = df.unionByName(df.filter(F.col("user") == "u1"))
    got = counts_between(doubled, "user", "us", "sid", {"n": (F.lit(True), F.col("us") - DAY_US,
                                                             F.lit(None).cast("long"))})
    assert got.columns == df.columns + ["n"]
    assert got.count() == doubled.count()
