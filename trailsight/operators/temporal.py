"""Multi-session context: per-user snapshots and point-in-time context.

``temporal_analysis`` builds the user snapshot only from skew-tolerant pieces:
grouped aggregates (partially aggregated before the shuffle), a top-3 window
that Spark limits on the map side before the exchange, and a gap window over
*distinct session dates* (at most one row per user per day, so a very active
device cannot create an oversized window partition).

``temporal_context`` needs the history as it stood at every session: running
counts, the previous sessions' scores, the largest gap so far and counts over
trailing day ranges, computed by ``functions.sequence`` over hour buckets of each
user's sessions rather than one window over all of a user's sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions.sequence import counts_between, running_context
from trailsight.rules import EVALUATION_STATES, Rules, VISITOR, WAREHOUSE
from trailsight.sources.hits import as_date

TEMPORAL_COLUMNS = (
    "user_pseudo_id", "total_sessions", "sessions_7d", "sessions_30d", "days_since_last_session",
    "max_session_gap_days", "latest_state", "latest_breadth", "latest_depth", "latest_progression",
    "latest_clustering", "traffic_source_group", "trend_direction", "recency_band", "has_conversion",
    "hesitant_sessions_14d", "stalled_sessions_30d", "temporal_state", "temporal_lifecycle_phase", "velocity",
    "temporal_confidence_bonus",
)
DAY_US = 86_400_000_000


def end_of_day(as_of: str | dt.date) -> dt.datetime:
    d = as_date(as_of)
    return dt.datetime(d.year, d.month, d.day, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def recency_band(days: Column, rules: Rules) -> Column:
    expr = None
    for limit, name in rules.recency_bands:
        expr = F.when(days <= limit, name) if expr is None else expr.when(days <= limit, name)
    return expr.otherwise("dormant")


def warehouse_trend(total: Column, lp: Column, ld: Column, pp: Column, pd: Column, tp: Column, td: Column) -> Column:
    """Trend of the last three sessions as the warehouse build defines it."""
    pp_ = F.coalesce(pp, lp)
    pd_ = F.coalesce(pd, ld)
    tp_ = F.coalesce(tp, pp_)
    td_ = F.coalesce(td, pd_)
    return (F.when(total < 2, "insufficient")
            .when((lp >= pp_) & (ld >= pd_) & (pp_ >= tp_) & (pd_ >= td_), "reinforcing")
            .when((lp >= pp_) | (ld >= pd_), "increasing")
            .when(lp < pp_, "decaying")
            .otherwise("consistent"))


def visitor_trend(count: Column, lp: Column, ld: Column, pp: Column, pd: Column, tp: Column, td: Column) -> Column:
    """Trend over the latest session and up to two before it (visitor rules)."""
    def non_decreasing(t, p, latest):
        return F.coalesce(t <= p, F.lit(True)) & (p <= latest)

    def non_increasing(t, p, latest):
        return F.coalesce(t >= p, F.lit(True)) & (p >= latest)

    prog_up = non_decreasing(tp, pp, lp)
    depth_up = non_decreasing(td, pd, ld)
    prog_down = non_increasing(tp, pp, lp)
    return (F.when(count < 2, "insufficient")
            .when(prog_up & depth_up, "reinforcing")
            .when(prog_up | depth_up, "increasing")
            .when(prog_down, "decaying")
            .otherwise("consistent"))


def confidence_bonus(s7: Column, s30: Column, trend: Column) -> Column:
    return (F.when(((s7 >= 3) | (s30 >= 3)) & (trend == "reinforcing"), 2)
            .when((s7 >= 2) & trend.isin("consistent", "reinforcing"), 1)
            .otherwise(0)).cast("int")


def temporal_analysis(classified: DataFrame, as_of: str | dt.date, rules: Rules = WAREHOUSE) -> DataFrame:
    """One row per user: frequency, recency, trend, velocity, temporal state, phase, bonus."""
    now = end_of_day(as_of)
    day = as_date(as_of)
    sess = classified.filter(F.col("session_start") <= F.lit(now))
    start = F.col("session_start")
    since = lambda days: start >= F.lit(now - dt.timedelta(days=days))

    latest_struct = F.max(F.struct(
        F.col("session_start").alias("s"), F.col("session_id").alias("i"), F.col("state").alias("state"),
        F.col("breadth_score").alias("b"), F.col("depth_score").alias("d"), F.col("progression_score").alias("p"),
        F.col("clustering_score").alias("c"), F.col("traffic_source_group").alias("src")))
    users = sess.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(since(rules.window_short_days)).alias("sessions_7d"),
        F.count_if(since(rules.window_long_days)).alias("sessions_30d"),
        latest_struct.alias("_l"),
        F.max(F.when(F.col("conversions") > 0, 1).otherwise(0)).cast("int").alias("has_conversion"),
        F.count_if((F.col("state") == "Hesitant") & since(rules.hesitation_days)).alias("hesitant_sessions_14d"),
        F.count_if(F.col("state").isin("Stalled", "Stalled (Friction)") & since(rules.window_long_days))
         .alias("stalled_sessions_30d"),
    )

    recent = Window.partitionBy("user_pseudo_id").orderBy(F.col("session_start").desc(), F.col("session_id").desc())
    top3 = (sess.select("user_pseudo_id", "session_start", "session_id", "depth_score", "progression_score")
            .withColumn("_r", F.row_number().over(recent)).filter(F.col("_r") <= 3)
            .groupBy("user_pseudo_id").agg(
                F.max(F.when(F.col("_r") == 2, F.col("progression_score"))).alias("_pp"),
                F.max(F.when(F.col("_r") == 2, F.col("depth_score"))).alias("_pd"),
                F.max(F.when(F.col("_r") == 3, F.col("progression_score"))).alias("_tp"),
                F.max(F.when(F.col("_r") == 3, F.col("depth_score"))).alias("_td")))

    dates = sess.select("user_pseudo_id", F.to_date("session_start").alias("_d")).distinct()
    by_date = Window.partitionBy("user_pseudo_id").orderBy("_d")
    gaps = (dates.withColumn("_gap", F.datediff("_d", F.lag("_d").over(by_date)))
            .groupBy("user_pseudo_id").agg(F.max("_gap").alias("_max_gap")))

    j = users.join(top3, "user_pseudo_id", "left").join(gaps, "user_pseudo_id", "left")
    lp, ld, lc = F.col("_l.p"), F.col("_l.d"), F.col("_l.c")
    trend = warehouse_trend(F.col("total_sessions"), lp, ld, F.col("_pp"), F.col("_pd"), F.col("_tp"), F.col("_td"))
    j = j.select(
        "user_pseudo_id", "total_sessions", "sessions_7d", "sessions_30d",
        F.datediff(F.lit(day), F.to_date("_l.s")).alias("days_since_last_session"),
        F.when(F.col("total_sessions") > 1, F.coalesce(F.col("_max_gap"), F.lit(0))).cast("int")
         .alias("max_session_gap_days"),
        F.col("_l.state").alias("latest_state"), F.col("_l.b").alias("latest_breadth"),
        F.col("_l.d").alias("latest_depth"), F.col("_l.p").alias("latest_progression"),
        F.col("_l.c").alias("latest_clustering"), F.col("_l.src").alias("traffic_source_group"),
        trend.alias("trend_direction"), "has_conversion", "hesitant_sessions_14d", "stalled_sessions_30d",
    )
    frequent = (F.col("sessions_7d") >= 2) | (F.col("sessions_30d") >= 3)
    rising = F.col("trend_direction").isin("increasing", "reinforcing")
    temporal_state = (
        F.when((F.col("max_session_gap_days") >= rules.reengaged_gap_days)
               & (F.col("days_since_last_session") <= rules.reengaged_recent_days)
               & (F.col("latest_clustering") >= rules.reengaged_min_clustering)
               & (F.col("latest_progression") >= rules.reengaged_min_progression), "Re-engaged Prospect")
        .when(frequent & rising & (F.col("has_conversion") == 0), "Returning Evaluator")
        .when(F.col("hesitant_sessions_14d") >= 2, "Persistent Hesitation")
        .when((F.col("stalled_sessions_30d") >= 3) & ~rising, "Chronic Stall"))
    return j.select(
        *[c for c in TEMPORAL_COLUMNS if c not in (
            "recency_band", "temporal_state", "temporal_lifecycle_phase", "velocity", "temporal_confidence_bonus")
          and c in j.columns],
        recency_band(F.col("days_since_last_session"), rules).alias("recency_band"),
        temporal_state.alias("temporal_state"),
        F.when(F.col("has_conversion") == 1, "retention")
         .when(frequent & (F.col("has_conversion") == 0), "retention")
         .when(F.col("latest_state").isin(*EVALUATION_STATES), "evaluation")
         .otherwise("acquisition").alias("temporal_lifecycle_phase"),
        F.when((F.col("total_sessions") == 1) & (F.col("latest_progression") >= rules.velocity_high_progression),
               "high")
         .when((F.col("total_sessions") <= 3) & rising, "medium").otherwise("low").alias("velocity"),
        confidence_bonus(F.col("sessions_7d"), F.col("sessions_30d"), F.col("trend_direction"))
         .alias("temporal_confidence_bonus"),
    ).select(*TEMPORAL_COLUMNS)


# --- point-in-time context ---------------------------------------------------------------------------------

def _trailing(flag: Column, days: int, inclusive_start: bool) -> tuple[Column, Column, Column]:
    """Range of earlier rows within ``days`` of the current row, for ``counts_between``.

    Rows strictly before the current one in ``(session_start, session_id)`` order
    whose start lies within ``days`` (the boundary itself included when
    ``inclusive_start``); the current row is not counted.
    """
    span = days * DAY_US if inclusive_start else days * DAY_US - 1
    return flag, F.col("_us") - F.lit(span), F.lit(None).cast("long")


def context_base(sess: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Counts, gaps, trend, velocity and conversion as they stood at each session.

    Needs ``user_pseudo_id, session_id, session_start`` and the four scores; uses
    ``ms_to_high_intent`` when present. The running values come from
    ``functions.sequence``, which splits each user's sessions by hour so that a
    device holding a large share of all sessions is not sorted by one task.
    """
    ms = F.col("ms_to_high_intent") if "ms_to_high_intent" in sess.columns else F.lit(None).cast("long")
    s = sess.withColumn("_us", F.unix_micros("session_start")).withColumn("_ms", ms)
    s = running_context(
        s, "user_pseudo_id", "_us", "session_id",
        counts={"prior_sessions": F.lit(True), "_conv_count": F.col("progression_score") >= 8},
        lags={"_prev_us": ("_us", 1), "_pp": ("progression_score", 1), "_pd": ("depth_score", 1),
              "_tp": ("progression_score", 2), "_td": ("depth_score", 2)},
        max_gap="_max_gap_us")
    s = counts_between(s, "user_pseudo_id", "_us", "session_id", {
        "_short": _trailing(F.lit(True), rules.window_short_days, False),
        "_long": _trailing(F.lit(True), rules.window_long_days, False)})
    s = s.withColumns({
        "sessions_7d": (F.col("_short") + 1).cast("long"),
        "sessions_30d": (F.col("_long") + 1).cast("long"),
        "_conv_before": F.when(F.col("_conv_count") > 0, 1).otherwise(0),
        "_gap": (F.col("_us") - F.col("_prev_us")) / F.lit(float(DAY_US)),
        "_max_gap": F.col("_max_gap_us") / F.lit(float(DAY_US)),
    }).drop("_short", "_long", "_conv_count", "_max_gap_us")
    count = F.col("prior_sessions") + 1
    trend = visitor_trend(count, F.col("progression_score"), F.col("depth_score"), F.col("_pp"), F.col("_pd"),
                          F.col("_tp"), F.col("_td"))
    s = s.withColumns({
        "days_since_previous": F.coalesce(F.floor(F.col("_gap") + 0.5), F.lit(0)).cast("int"),
        "trend_direction": trend,
        "converted_before": F.col("_conv_before") == 1,
    })
    rising = F.col("trend_direction").isin("increasing", "reinforcing")
    s = s.withColumn("velocity", F.when(
        (count == 1) & F.col("_ms").isNotNull() & (F.col("_ms") > 0) & (F.col("_ms") < rules.velocity_high_ms), "high")
        .when((count <= 3) & rising, "medium").otherwise("low"))
    converted = F.col("converted_before") | (F.col("progression_score") >= 8)
    frequent = (F.col("sessions_7d") >= 2) | (F.col("sessions_30d") >= 3)
    reengaged = ((count >= 2) & (F.coalesce(F.floor(F.col("_max_gap") + 0.5), F.lit(0)) >= rules.reengaged_gap_days)
                 & (F.col("clustering_score") >= rules.reengaged_min_clustering)
                 & (F.col("progression_score") >= rules.reengaged_min_progression))
    return s.withColumn("_early_state", F.when(reengaged, "Re-engaged Prospect")
                        .when(~converted & frequent & rising, "Returning Evaluator"))


def context_states(s: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Final temporal state from earlier sessions' states (needs ``state`` and ``_us``)."""
    rising = F.col("trend_direction").isin("increasing", "reinforcing")
    s = counts_between(s, "user_pseudo_id", "_us", "session_id", {
        "_hes": _trailing(F.col("state") == "Hesitant", rules.hesitation_days, True),
        "_stall": _trailing(F.col("state").isin("Stalled", "Stalled (Friction)"), rules.window_long_days, True)})
    return s.withColumn("temporal_state", F.coalesce(
        F.col("_early_state"),
        F.when(F.col("_hes") >= 2, "Persistent Hesitation")
         .when((F.col("_stall") >= 3) & ~rising, "Chronic Stall"))).drop("_hes", "_stall")


CONTEXT_COLUMNS = ("user_pseudo_id", "session_id", "prior_sessions", "sessions_7d", "sessions_30d",
                   "days_since_previous", "trend_direction", "velocity", "converted_before", "temporal_state")
