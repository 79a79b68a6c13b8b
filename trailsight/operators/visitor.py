"""Visitor-profile evaluation: evidence, sub-types, states with best-fit fallback,
five-factor confidence, motivations, and the whole per-session evaluation.

Everything except the point-in-time context is a projection over the session
table; the context windows (``temporal_context``) partition by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions.common import band
from trailsight.operators.classify import (fit_structs, has_friction, hybrid_columns, priority_state,
                                           state_phase)
from trailsight.operators.scoring import score_sessions, session_metrics, event_weights
from trailsight.operators.temporal import CONTEXT_COLUMNS, confidence_bonus, context_base, context_states
from trailsight.rules import Rules, VISITOR
from trailsight.session import cut_lineage

EVIDENCE_COLUMNS = ("user_pseudo_id", "session_id", "event_names", "has_cta", "has_form_start", "has_form_submit",
                    "has_booking", "ms_to_high_intent")


def with_evidence(sess: DataFrame) -> DataFrame:
    """Action flags and milliseconds from session start to the first high-intent event."""
    return sess.withColumns({
        "has_cta": F.col("cta_clicks") > 0,
        "has_form_start": F.col("form_starts") > 0,
        "has_form_submit": F.col("form_submits") > 0,
        "has_booking": F.col("booking_clicks") > 0,
        "ms_to_high_intent": ((F.unix_micros("first_high_intent_time") - F.unix_micros("session_start"))
                              / F.lit(1000)).cast("long"),
    })


def session_evidence(sess: DataFrame) -> DataFrame:
    return with_evidence(sess).select(*EVIDENCE_COLUMNS)


def with_subtype(sess: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """First content family whose share of engaged time meets its threshold."""
    total = F.col("engaged_msec")
    expr = None
    for i, (name, _, threshold) in enumerate(rules.subtypes):
        fam = F.col(f"_family_msec_{i}")
        # share >= threshold, compared exactly on integers: family * 1000 >= threshold * 1000 * total
        cond = (total > 0) & (fam * F.lit(1000) >= F.lit(int(round(threshold * 1000))) * total)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return sess.withColumns({
        "engaged_seconds": (F.coalesce(total, F.lit(0)) / F.lit(1000.0)),
        "subtype": expr,
    })


def content_subtypes(sess: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    return with_subtype(sess, rules).select("user_pseudo_id", "session_id", "engaged_seconds", "subtype")


def visitor_states(ctx: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Priority state (rule 3 uses the point-in-time temporal state), else best fit.

    Adds state, primary/secondary state and share, hybrid flag and phase.
    """
    converted = F.col("converted_before") | (F.col("progression_score") >= 8)
    temporal = F.col("_early_state")
    pri = priority_state(rules.with_(no_match_state=None), converted, temporal)
    fits = fit_structs(rules, converted, temporal)
    hyb = hybrid_columns(rules, fits)
    out = ctx.withColumn("_pri", pri).withColumns({k: v for k, v in hyb.items()})
    matched = F.col("_pri").isNotNull()
    out = out.withColumns({
        "state": F.coalesce(F.col("_pri"), F.col("primary_state")),
        "primary_share": F.when(matched, F.lit(100)).otherwise(F.col("primary_share")),
        "secondary_state": F.when(~matched, F.col("secondary_state")),
        "secondary_share": F.when(~matched, F.col("secondary_share")),
        "is_hybrid": F.when(matched, F.lit(False)).otherwise(F.col("is_hybrid")),
    })
    out = out.withColumn("primary_state", F.col("state"))
    return out.withColumn("lifecycle_phase", state_phase(rules, F.col("state"))).drop("_pri")


def visitor_confidence_columns(rules: Rules = VISITOR, names: Column | None = None,
                               strength: Column | None = None, thin_cap: bool = True) -> dict[str, Column]:
    """Five factors, contradiction and hybrid adjustments, thin-evidence cap and band."""
    n = F.size(F.col("event_names")) if names is None else names
    b, d, p = F.col("breadth_score"), F.col("depth_score"), F.col("progression_score")
    if strength is None:
        strength = (F.when(F.col("has_form_start") | F.col("has_form_submit") | F.col("has_booking"), 2)
                    .when(F.col("has_cta"), 1).otherwise(0))
    gap = F.col("primary_share") - F.coalesce(F.col("secondary_share"), F.lit(0))
    factors = {
        "f_signal_count": F.when(n >= 5, 2).when(n >= 3, 1).otherwise(0).cast("int"),
        "f_signal_strength": strength.cast("int"),
        "f_state_clarity": F.when(gap >= 40, 2).when(gap >= 20, 1).otherwise(0).cast("int"),
        "f_session_depth": F.when((F.col("engagement_time_seconds") >= 120) & (F.col("unique_pages") >= 5), 2)
                            .when((F.col("engagement_time_seconds") >= 30) & (F.col("unique_pages") >= 3), 1)
                            .otherwise(0).cast("int"),
        "f_temporal_consistency": confidence_bonus(F.col("sessions_7d"), F.col("sessions_30d"),
                                                   F.col("trend_direction")),
    }
    total = None
    for v in factors.values():
        total = v if total is None else total + v
    total = (total - F.when((d >= 7) & (p <= 2) & (b >= 5), 1).otherwise(0)
             - F.when((b >= 8) & (d <= 2), 1).otherwise(0))
    total = total + F.when(F.col("primary_share") < rules.hybrid_threshold_pct, rules.hybrid_adjustment).otherwise(0)
    if thin_cap:
        total = F.when(n < rules.thin_evidence_names, F.least(total, F.lit(rules.thin_evidence_cap))).otherwise(total)
    score = F.least(F.greatest(total, F.lit(0)), F.lit(10)).cast("int")
    return {**factors, "confidence_score": score}


def with_visitor_confidence(df: DataFrame, rules: Rules = VISITOR, **kw) -> DataFrame:
    out = df.withColumns(visitor_confidence_columns(rules, **kw))
    return out.withColumn("confidence_band", band("confidence_score", rules))


def motivation(rules: Rules = VISITOR) -> Column:
    """First of the six motivations that holds; NULL below the confidence gate."""
    b, d, p = F.col("breadth_score"), F.col("depth_score"), F.col("progression_score")
    state = F.col("state")
    expr = (F.when((F.col("velocity") == "high") & (b <= 4) & (p >= 6), "urgency-driven")
            .when(state.isin("Hesitant", "Focused Evaluator") & (F.col("form_starts") > 0)
                  & (F.col("form_submits") == 0) & (d >= 5), "risk-sensitive")
            .when(state.isin("Stalled", "Scanner") & (F.col("topic_switch_count") >= 4) & (p <= 2),
                  "confusion-driven")
            .when((d >= 7) & (p <= 3) & (F.col("repeat_cluster_visits") >= 2), "overload-sensitive")
            .when(F.col("subtype").isin("proof-focused", "trust-focused") & (d >= 5) & (p >= 3), "value-driven")
            .when((b >= 6) & (d <= 4) & (p <= 2), "curiosity-driven"))
    return F.when(F.col("confidence_score") >= rules.motivation_gate, expr)


def visitor_sessions(resolved: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Visitor scores and evidence for every session (one shuffle by session)."""
    return with_subtype(with_evidence(score_sessions(session_metrics(event_weights(resolved, rules), rules),
                                                     rules)), rules)


def evaluate_scored(sess: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Context, state, confidence and motivation for a scored session table."""
    ctx = cut_lineage(context_base(sess, rules))
    staged = cut_lineage(visitor_states(ctx, rules))
    staged = context_states(staged, rules)
    staged = with_visitor_confidence(staged, rules)
    return staged.withColumn("motivation", motivation(rules))


def temporal_context(sess: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Point-in-time multi-session context for each session (see ``context_base``)."""
    ctx = cut_lineage(context_base(sess, rules))
    staged = context_states(cut_lineage(visitor_states(ctx, rules)), rules)
    return staged.select(*CONTEXT_COLUMNS)


def classify_scores(scores: DataFrame, rules: Rules = VISITOR) -> DataFrame:
    """Classify rows holding only the four scores, with proxy evidence for confidence.

    State by the priority rules (no temporal state, not converted), else best
    fit. Confidence uses proxies: signal count from how many of b>0, d>0, p>0,
    c>0, p>=4, p>=8 hold; a form start at p>=4 or a submit at p>=6 gives strength
    2 and a CTA at p>0 strength 1; seconds are 20 x depth and pages are breadth.
    The thin-evidence cap is off.
    """
    from trailsight.operators.actions import action_columns

    b, d, p, c = (F.col(x) for x in ("breadth_score", "depth_score", "progression_score", "clustering_score"))
    staged = scores.withColumns({
        "converted_before": F.lit(False),
        "_early_state": F.lit(None).cast("string"),
        "rage_clicks": F.lit(0), "dead_clicks": F.lit(0), "form_errors": F.lit(0), "high_layout_shifts": F.lit(0),
    })
    staged = visitor_states(staged, rules)
    n = ((b > 0).cast("int") + (d > 0).cast("int") + (p > 0).cast("int") + (c > 0).cast("int")
         + (p >= 4).cast("int") + (p >= 8).cast("int"))
    proxies = staged.withColumns({
        "engagement_time_seconds": (d * 20).cast("double"),
        "unique_pages": b,
        "sessions_7d": F.lit(0), "sessions_30d": F.lit(0), "trend_direction": F.lit("insufficient"),
    })
    strength = F.when(p >= 4, 2).when(p > 0, 1).otherwise(0)
    out = with_visitor_confidence(proxies, rules, names=n, strength=strength, thin_cap=False)
    acts = action_columns(rules)
    return out.select(
        b.alias("breadth"), d.alias("depth"), p.alias("progression"), c.alias("clustering"), "state",
        "confidence_score", "confidence_band", acts["permitted"].alias("permitted"),
        acts["automated"].alias("automated"))
