"""Percentile bounds of raw session metrics and percentile-based scores.

Bounds are one grouped aggregate over (segment, metric): the exact version uses
Spark's ``percentile`` (partial aggregation of value counts), the approximate
one ``percentile_approx`` (a mergeable quantile sketch, one pass). Scores join
the bounds on the segment key, so per-segment scoring needs no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95)
LEVEL_NAMES = ("p10", "p25", "p50", "p75", "p90", "p95")
# Metric name -> raw session value it is computed from.
METRICS = {
    "unique_pages": lambda: F.col("unique_pages").cast("double"),
    "engagement_time_seconds": lambda: F.col("engagement_time_seconds").cast("double"),
    "raw_progression_sum": lambda: F.col("raw_progression_sum").cast("double"),
    "dominant_topic_share_x10": lambda: (F.col("dominant_topic_share") * 10).cast("double"),
}
# Score anchors of the percentile ladder: (bound, score).
ANCHORS = (("p10", 1), ("p25", 3), ("p50", 5), ("p75", 7), ("p90", 9))
SCORE_FOR_METRIC = {"unique_pages": "breadth_pct_score", "engagement_time_seconds": "depth_pct_score",
                    "raw_progression_sum": "progression_pct_score", "dominant_topic_share_x10": "clustering_pct_score"}


def _long_metrics(sess: DataFrame) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v().alias("value")) for k, v in METRICS.items()]))
    base = sess.select("traffic_source_group", stacked.alias("_m")).select("traffic_source_group", "_m.*")
    overall = base.withColumn("segment", F.lit("all"))
    by_source = base.withColumn("segment", F.col("traffic_source_group"))
    return overall.unionByName(by_source).filter(F.col("value").isNotNull())


def percentile_bounds(sess: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """p10..p95 and the exact count of non-NULL values per (segment, metric)."""
    levels = F.array(*[F.lit(x) for x in LEVELS])
    agg = (F.percentile_approx("value", levels, accuracy) if approx else F.percentile("value", levels))
    g = _long_metrics(sess).groupBy("segment", "metric").agg(F.count("value").alias("n"), agg.alias("_p"))
    return g.select("segment", "metric", "n",
                    *[F.get(F.col("_p"), i).cast("double").alias(name) for i, name in enumerate(LEVEL_NAMES)])


def ladder_score(value: Column, b: dict[str, Column]) -> Column:
    """Piecewise-linear score of a value against its bounds (NULL value or bounds give 5)."""
    expr = F.when(value.isNull() | b["p10"].isNull(), F.lit(5.0)).when(value <= b["p10"], F.lit(1.0)) \
        .when(value > b["p90"], F.lit(10.0))
    for (lo, s_lo), (hi, s_hi) in zip(ANCHORS, ANCHORS[1:]):
        width = b[hi] - b[lo]
        interp = F.when(width == 0, F.lit(float(s_hi))).otherwise(
            F.lit(float(s_lo)) + (value - b[lo]) / width * F.lit(float(s_hi - s_lo)))
        expr = expr.when(value <= b[hi], interp)
    return F.round(expr, 0).cast("int")


def percentile_scores(sess: DataFrame, bounds: DataFrame, segment: Column | None = None) -> DataFrame:
    """Score each session against the bounds of its segment ('all' unless given)."""
    segment = F.lit("all") if segment is None else segment
    wide = bounds.groupBy("segment").pivot("metric", list(METRICS)).agg(
        F.first(F.struct(*LEVEL_NAMES[:5])))
    wide = wide.select("segment", *[F.col(f"`{m}`").alias(f"_bounds_{m}") for m in METRICS])
    staged = sess.withColumn("segment", segment).join(F.broadcast(wide), "segment", "left")
    cols = []
    for metric, value in METRICS.items():
        b = {name: F.col(f"_bounds_{metric}")[name] for name in LEVEL_NAMES[:5]}
        cols.append(ladder_score(value(), b).alias(SCORE_FOR_METRIC[metric]))
    return staged.select("user_pseudo_id", "session_id", *cols)
