"""Calibration: how session states would shift if scores followed the site's own percentiles instead of fixed ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.functions.common import pct
from trailsight.operators.percentiles import SCORE_FOR_METRIC, percentile_scores
from trailsight.operators.visitor import classify_scores
from trailsight.rules import Rules, VISITOR

KEY = ["user_pseudo_id", "session_id"]
SCORES = ("breadth", "depth", "progression", "clustering")
#: A calibration that changes the state of this share of sessions or more needs a review before it is used.
REVIEW_AT_PCT = 15


def states_by_both_scores(signals: DataFrame, bounds: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Each session's state from its fixed scores and from its scores against the bounds of segment 'all'.

    Both follow from the four scores alone. These are whole numbers up to 10, so each combination that occurs is classified
    once, and the lookup has 14,641 rows at most.
    """
    calibrated = percentile_scores(signals, bounds.where("segment = 'all'")).select(
        *KEY, *[F.col(c).alias(f"calibrated_{s}") for s, c in zip(SCORES, SCORE_FOR_METRIC.values())])
    both = signals.select(*KEY, *[F.col(f"{s}_score").alias(f"fixed_{s}") for s in SCORES]).join(calibrated, KEY)
    kinds = ("fixed", "calibrated")
    occurring = [both.select(*[F.col(f"{kind}_{s}").alias(f"{s}_score") for s in SCORES]) for kind in kinds]
    states = classify_scores(occurring[0].union(occurring[1]).distinct(), rules)
    for kind in kinds:
        known = states.select(*[F.col(s).alias(f"{kind}_{s}") for s in SCORES], F.col("state").alias(f"{kind}_state"))
        both = both.join(F.broadcast(known), [f"{kind}_{s}" for s in SCORES])
    return both.select(*KEY, "fixed_state", "calibrated_state")


def recalibration_report(states: DataFrame) -> DataFrame:
    """Sessions per pair of states, and on every row the share of sessions that change and whether it is low enough."""
    changed = F.col("fixed_state") != F.col("calibrated_state")
    total, shifted = states.agg(F.count("*"), F.count_if(changed)).first()
    return states.groupBy("fixed_state", "calibrated_state").agg(F.count("*").alias("sessions")).select(
        "fixed_state", "calibrated_state", "sessions", pct("sessions", F.lit(total)).alias("pct_of_sessions"),
        pct(F.lit(shifted), F.lit(total)).alias("shift_pct"), F.lit(100 * shifted < REVIEW_AT_PCT * total).alias("shift_ok"))
