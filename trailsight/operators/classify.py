"""Behavioural states, lifecycle phases, state fits and warehouse confidence.

Every rule is generated from ``Rules.states`` as a ``CASE`` chain or as an
array of per-state fit structs, so classification is a pure projection: no
shuffle, no Python code at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions.common import band, in_range, ratio_round
from trailsight.rules import Rules, WAREHOUSE

SCORE_COLS = {"breadth": "breadth_score", "depth": "depth_score", "progression": "progression_score",
              "clustering": "clustering_score"}

CLASSIFIED_COLUMNS = (
    "user_pseudo_id", "session_id", "session_start", "session_date", "traffic_source_group", "state",
    "lifecycle_phase", "confidence_score", "confidence_band", "breadth_score", "depth_score", "progression_score",
    "clustering_score", "f_signal_count", "f_signal_strength", "f_state_clarity", "f_session_depth",
    "f_temporal_consistency", "unique_pages", "unique_page_types", "engagement_time_seconds", "form_starts",
    "form_submits", "conversions",
)


def has_friction(rules: Rules) -> Column:
    """Friction over threshold: rage, dead or form-error counts, or any layout shift."""
    return ((F.coalesce(F.col("rage_clicks"), F.lit(0)) >= rules.rage_threshold)
            | (F.coalesce(F.col("dead_clicks"), F.lit(0)) >= rules.dead_threshold)
            | (F.coalesce(F.col("form_errors"), F.lit(0)) >= rules.form_error_threshold)
            | (F.coalesce(F.col("high_layout_shifts"), F.lit(0)) >= rules.layout_shift_threshold))


def _state_condition(rule, converted: Column, temporal_state: Column | None) -> Column:
    cond = F.lit(True)
    for name, bounds in rule.score_criteria():
        cond = cond & in_range(F.col(SCORE_COLS[name]), bounds)
    if rule.needs_temporal:
        cond = cond & (F.coalesce(temporal_state == F.lit(rule.name), F.lit(False))
                       if temporal_state is not None else F.lit(False))
    if rule.needs_not_converted:
        cond = cond & ~F.coalesce(converted, F.lit(False))
    return cond


def priority_state(rules: Rules, converted: Column, temporal_state: Column | None = None,
                   friction: Column | None = None) -> Column:
    """First matching state in priority order, with the friction split of Stalled.

    Returns the rule set's ``no_match_state`` (NULL for best-fit fallback) when no
    rule matches.
    """
    friction = has_friction(rules) if friction is None else friction
    expr = None
    for rule in rules.states:
        if rule.needs_temporal and (rules.skip_returning_in_priority or temporal_state is None):
            continue
        cond = _state_condition(rule, converted, temporal_state)
        if rule.name == "Stalled":
            value = F.when(friction, F.lit("Stalled (Friction)")).otherwise(F.lit("Stalled"))
        else:
            value = F.lit(rule.name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(rules.no_match_state))


def warehouse_phase(converted: Column) -> Column:
    """Lifecycle phase from the scores alone (ignores the state)."""
    b, d, p, c = (F.col(SCORE_COLS[k]) for k in ("breadth", "depth", "progression", "clustering"))
    return (F.when(p >= 8, "retention")
            .when((p >= 6) & ~converted, "evaluation")
            .when(b.between(2, 4) & (d >= 7), "evaluation")
            .when((d >= 6) & (c >= 5), "evaluation")
            .when(b.between(4, 7) & (c >= 5), "evaluation")
            .when(b.between(3, 6) & d.between(4, 6), "evaluation")
            .otherwise("acquisition"))


def state_phase(rules: Rules, state: Column) -> Column:
    """Lifecycle phase of a state (visitor profile)."""
    expr = None
    for rule in rules.states:
        names = [rule.name] + (["Stalled (Friction)"] if rule.name == "Stalled" else [])
        cond = state.isin(*names)
        expr = F.when(cond, F.lit(rule.phase)) if expr is None else expr.when(cond, F.lit(rule.phase))
    return expr.otherwise(F.lit("acquisition"))


def lifecycle_phase(rules: Rules, state: Column, converted: Column) -> Column:
    return warehouse_phase(converted) if rules.phase_from == "scores" else state_phase(rules, state)


def warehouse_confidence(sess: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    """The five warehouse confidence factors, the capped score and its band."""
    signals = (F.when(F.col("unique_pages") > 0, 1).otherwise(0)
               + F.when(F.coalesce(F.col("avg_scroll_percent"), F.lit(0.0)) > 0, 1).otherwise(0)
               + F.when(F.col("form_starts") > 0, 1).otherwise(0)
               + F.when(F.col("form_submits") > 0, 1).otherwise(0)
               + F.when(F.col("deep_engagement_events") > 0, 1).otherwise(0)
               + F.when(F.col("conversions") > 0, 1).otherwise(0))
    out = sess.withColumns({
        "f_signal_count": F.when(signals >= 5, 2).when(signals >= 3, 1).otherwise(0).cast("int"),
        "f_signal_strength": F.when((F.col("form_starts") > 0) | (F.col("form_submits") > 0)
                                    | (F.col("conversions") > 0), 2)
                              .when((F.col("raw_progression_sum") > 0) & (F.col("form_starts") == 0), 1)
                              .otherwise(0).cast("int"),
        "f_state_clarity": F.when((F.col("state") != "Unclassified") & (F.col("progression_score") >= 8), 2)
                            .when(F.col("state") != "Unclassified", 1).otherwise(0).cast("int"),
        "f_session_depth": F.when((F.col("engagement_time_seconds") > 120) & (F.col("unique_pages") >= 5), 2)
                            .when((F.col("engagement_time_seconds") >= 30) & (F.col("unique_pages") >= 3), 1)
                            .otherwise(0).cast("int"),
        "f_temporal_consistency": F.lit(0).cast("int"),
    })
    total = (F.col("f_signal_count") + F.col("f_signal_strength") + F.col("f_state_clarity")
             + F.col("f_session_depth") + F.col("f_temporal_consistency"))
    out = out.withColumn("confidence_score", F.least(total, F.lit(10)).cast("int"))
    return out.withColumn("confidence_band", band("confidence_score", rules))


def classified_sessions(signals: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    """Signal table to the classified table: state, phase and warehouse confidence."""
    converted = F.col("conversions") > 0
    staged = signals.withColumns({
        "state": priority_state(rules, converted),
        "lifecycle_phase": warehouse_phase(converted),
    })
    return warehouse_confidence(staged, rules).select(*CLASSIFIED_COLUMNS)


# --- continuous state fits -------------------------------------------------------------------------------

def _criterion_points(value: Column, bounds: tuple[int | None, int | None]) -> Column:
    """5 x max(0, 1 - distance / 5): whole points out of 5."""
    lo, hi = bounds
    below = F.greatest(F.lit(lo) - value, F.lit(0)) if lo is not None else F.lit(0)
    above = F.greatest(value - F.lit(hi), F.lit(0)) if hi is not None else F.lit(0)
    return F.greatest(F.lit(5) - below - above, F.lit(0))


def fit_structs(rules: Rules, converted: Column, temporal_state: Column | None) -> Column:
    """Array of (fit120, priority, state) for every state, best first.

    ``fit120`` is 120 x fit, an integer for every rule set whose criteria count is
    1-4, so ties are exact; equal fits keep priority order.
    """
    items = []
    for prio, rule in enumerate(rules.states, start=1):
        points = []
        for name, bounds in rule.score_criteria():
            points.append(_criterion_points(F.col(SCORE_COLS[name]), bounds))
        n_score = len(points)
        if rule.needs_temporal:
            t = F.coalesce(temporal_state == F.lit(rule.name), F.lit(False)) if temporal_state is not None \
                else F.lit(False)
            points.append(F.when(t, 5).otherwise(0))
        if rule.needs_not_converted:
            points.append(F.when(F.coalesce(converted, F.lit(False)), 0).otherwise(5))
        k = len(points)
        total = points[0]
        for p in points[1:]:
            total = total + p
        bonus = int(round(120 * min(0.025 * n_score, 0.1)))
        fit120 = (total * F.lit(120) / F.lit(5 * k) + F.lit(bonus)) if k else F.lit(0)
        items.append(F.struct(F.round(fit120, 0).cast("int").alias("fit120"), F.lit(prio).alias("priority"),
                              F.lit(rule.name).alias("state")))
    arr = F.array(*items)
    return F.array_sort(arr, lambda a, b: F.when(a["fit120"] > b["fit120"], -1)
                        .when(a["fit120"] < b["fit120"], 1)
                        .when(a["priority"] < b["priority"], -1)
                        .when(a["priority"] > b["priority"], 1).otherwise(0))


def state_fits(sess: DataFrame, rules: Rules = WAREHOUSE, converted: Column | None = None,
               temporal_state: Column | None = None) -> DataFrame:
    """One row per (session, state): fit and rank (1 best, ties in priority order)."""
    converted = (F.col("conversions") > 0) if converted is None else converted
    arr = sess.select("user_pseudo_id", "session_id", fit_structs(rules, converted, temporal_state).alias("_fits"))
    return arr.select("user_pseudo_id", "session_id", F.posexplode("_fits").alias("_pos", "_f")).select(
        "user_pseudo_id", "session_id", F.col("_f.state").alias("state"),
        (F.col("_f.fit120") / F.lit(120.0)).alias("fit"), (F.col("_pos") + 1).cast("int").alias("rank"))


def hybrid_columns(rules: Rules, fits: Column, friction: Column | None = None) -> dict[str, Column]:
    """Best and second-best state from a sorted fit array, with shares and the hybrid flag."""
    friction = has_friction(rules) if friction is None else friction
    b1 = F.get(fits, 0)["fit120"]
    b2 = F.get(fits, 1)["fit120"]
    s1 = F.get(fits, 0)["state"]
    total = b1 + b2
    hybrid = (total > 0) & (F.lit(100 - rules.hybrid_threshold_pct) * b1 < F.lit(rules.hybrid_threshold_pct) * b2) \
        & (b2 > 0)
    primary = F.when(total > 0, ratio_round(F.lit(100) * b1, total)).otherwise(F.lit(100))
    return {
        "primary_state": F.when((s1 == "Stalled") & friction, F.lit("Stalled (Friction)")).otherwise(s1),
        "primary_share": primary.cast("int"),
        "secondary_state": F.when(hybrid, F.get(fits, 1)["state"]),
        "secondary_share": F.when(hybrid, ratio_round(F.lit(100) * b2, total)).cast("int"),
        "is_hybrid": hybrid,
    }


def hybrid_states(sess: DataFrame, rules: Rules = WAREHOUSE, converted: Column | None = None,
                  temporal_state: Column | None = None) -> DataFrame:
    """Best and second-best fitting state per session with shares and a hybrid flag."""
    converted = (F.col("conversions") > 0) if converted is None else converted
    fits = fit_structs(rules, converted, temporal_state)
    return sess.select("user_pseudo_id", "session_id", *[v.alias(k) for k, v in hybrid_columns(rules, fits).items()])
