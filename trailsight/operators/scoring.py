"""Per-session metrics and the four 0-10 signal scores.

All session metrics come from **one** shuffle: events are hash-partitioned by
``(user_pseudo_id, session_id)``; the previous-topic window, the per-topic view
count window (a finer clustering of the same partitioning) and the final
aggregate all reuse that partitioning, so the plan has a single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions.common import clamp, map_lookup
from trailsight.rules import Rules, WAREHOUSE

SESSION_KEY = ("user_pseudo_id", "session_id")
WEIGHT_DECIMAL = "decimal(26,9)"

SIGNAL_COLUMNS = (
    "user_pseudo_id", "session_id", "session_start", "session_date", "traffic_source_group", "breadth_score",
    "depth_score", "progression_score", "clustering_score", "unique_pages", "unique_page_types", "unique_topics",
    "engagement_time_seconds", "avg_scroll_percent", "deep_engagement_events", "dominant_topic_share",
    "topic_switch_count", "total_page_views", "repeat_cluster_visits", "raw_progression_sum", "form_starts",
    "form_submits", "conversions", "rage_clicks", "dead_clicks", "form_errors", "high_layout_shifts",
)


def page_weight(rules: Rules) -> Column:
    """Weight of the page an event happened on, by the rule's page-weight mode."""
    by_type = map_lookup(F.lower(F.trim(F.col("page_type"))), rules.page_type_weights,
                         float(rules.default_intent_weight)).cast("double")
    if rules.page_weight_mode == "type":
        return by_type
    if rules.page_weight_mode == "tags_then_type":
        return F.coalesce(F.col("tagged_intent_weight"), by_type)
    return F.col("intent_weight").cast("double")


def event_weights(ev: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    """Add ``effective_weight`` and ``contribution`` to resolved events.

    Effective weight is the element weight (0 counts), else the element role's
    weight, else the page weight. Contribution is that times the action weight of
    the event (0 for non-action events), as an exact decimal.
    """
    role = map_lookup(F.col("element_role"), rules.role_weights).cast("double")
    eff = F.coalesce(F.col("element_weight"), role, page_weight(rules))
    action = map_lookup(F.col("event_name"), {k: str(v) for k, v in rules.action_weights.items()}, "0") \
        .cast("decimal(4,2)")
    contribution = F.coalesce(eff.try_cast(WEIGHT_DECIMAL), F.lit(0).cast(WEIGHT_DECIMAL)) * action
    return ev.withColumn("effective_weight", eff).withColumn("contribution", contribution)


def session_metrics(ev: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    """Aggregate weighted, resolved events to one row of raw metrics per session.

    Sessions with a NULL key or without a page view are dropped. Every event in
    the input counts, repeated rows included.
    """
    pv = F.col("event_name") == "page_view"
    keyed = ev.filter(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    by_session = Window.partitionBy(*SESSION_KEY).orderBy(
        "event_time", "url", "topic_cluster").rowsBetween(Window.unboundedPreceding, -1)
    by_topic = Window.partitionBy(*SESSION_KEY, "topic_cluster")
    staged = keyed.select(
        *SESSION_KEY, "event_name", "event_time", "url", "page_type", "topic_cluster", "traffic_source_group",
        "engagement_time_msec", "scroll_percent", "contribution",
        F.last(F.when(pv, F.col("topic_cluster")), ignorenulls=True).over(by_session).alias("_prev_topic"),
        F.sum(pv.cast("long")).over(by_topic).alias("_topic_views"),
    )
    name = F.col("event_name")
    engaged = F.greatest(F.coalesce(F.col("engagement_time_msec"), F.lit(0)), F.lit(0))
    page_type = F.lower(F.trim(F.col("page_type")))

    def count_name(n: str) -> Column:
        return F.count_if(name == n)

    agg = staged.groupBy(*SESSION_KEY).agg(
        F.min("event_time").alias("session_start"),
        F.min(F.struct("event_time", "traffic_source_group"))["traffic_source_group"].alias("traffic_source_group"),
        F.size(F.collect_set(F.when(pv, F.col("url")))).cast("long").alias("unique_pages"),
        F.size(F.collect_set(F.when(pv, F.col("page_type")))).cast("long").alias("unique_page_types"),
        F.size(F.collect_set(F.when(pv, F.col("topic_cluster")))).cast("long").alias("unique_topics"),
        (F.coalesce(F.sum("engagement_time_msec"), F.lit(0)) / F.lit(1000.0)).alias("engagement_time_seconds"),
        F.avg("scroll_percent").cast("double").alias("avg_scroll_percent"),
        F.count_if(name.isin(*rules.deep_events)).alias("deep_engagement_events"),
        F.count_if(pv).alias("total_page_views"),
        F.max(F.when(pv, F.col("_topic_views"))).alias("_top_views"),
        F.count_if(pv & F.col("_prev_topic").isNotNull() & (F.col("topic_cluster") != F.col("_prev_topic")))
         .alias("topic_switch_count"),
        F.sum("contribution").cast("decimal(38,9)").alias("raw_progression_sum"),
        count_name("form_start").alias("form_starts"),
        count_name("form_submit").alias("form_submits"),
        count_name("conversion_complete").alias("conversions"),
        count_name("rage_click").alias("rage_clicks"),
        count_name("dead_click").alias("dead_clicks"),
        count_name("form_error").alias("form_errors"),
        count_name("high_layout_shift").alias("high_layout_shifts"),
        count_name("cta_click").alias("cta_clicks"),
        count_name("booking_click").alias("booking_clicks"),
        F.array_sort(F.collect_set("event_name")).alias("event_names"),
        F.min(F.when(name.isin("form_start", "form_submit", "booking_click"), F.col("event_time")))
         .alias("first_high_intent_time"),
        F.sum(engaged).alias("engaged_msec"),
        *[F.sum(F.when(page_type.isin(*types), engaged).otherwise(F.lit(0))).alias(f"_family_msec_{i}")
          for i, (_, types, _) in enumerate(rules.subtypes)],
    ).filter(F.col("total_page_views") > 0)
    return agg.select(
        "*",
        F.to_date("session_start").alias("session_date"),
        (F.col("_top_views") / F.col("total_page_views")).alias("dominant_topic_share"),
        (F.col("_top_views") - 1).alias("repeat_cluster_visits"),
    ).drop("_top_views")


def breadth_score(rules: Rules, pages: Column | None = None, types: Column | None = None) -> Column:
    pages = F.col("unique_pages") if pages is None else pages
    types = F.col("unique_page_types") if types is None else types
    return (F.when(pages.isNull(), F.lit(0))
            .when(pages <= 1, 1)
            .when((pages <= 3) & (types <= 2), 3)
            .when(pages <= 5, 5)
            .when((pages <= 8) & (types >= 3), 7)
            .when(pages <= 8, rules.breadth_low_diversity_score)
            .otherwise(9)).cast("int")


def source_bias(mapping, source: Column | None = None) -> Column:
    source = F.col("traffic_source_group") if source is None else source
    b = map_lookup(source, mapping, 0).cast("int")
    return F.least(F.greatest(b, F.lit(-1)), F.lit(1))


def depth_score(rules: Rules, seconds: Column | None = None, scroll: Column | None = None,
                deep: Column | None = None, with_bias: bool = True) -> Column:
    seconds = F.coalesce(F.col("engagement_time_seconds") if seconds is None else seconds, F.lit(0.0))
    scroll = F.col("avg_scroll_percent") if scroll is None else scroll
    deep = F.col("deep_engagement_events") if deep is None else deep
    base = None
    for bound, score in rules.depth_time_ladder:
        base = F.when(seconds <= bound, score) if base is None else base.when(seconds <= bound, score)
    base = base.otherwise(rules.depth_time_top)
    total = (base + F.when(F.coalesce(scroll, F.lit(0.0)) >= rules.depth_scroll_bonus_at, 1).otherwise(0)
             + F.when(F.coalesce(deep, F.lit(0)) > 0, 1).otherwise(0))
    if with_bias:
        total = total + source_bias(rules.depth_bias)
    return clamp(total, 0, 10).cast("int")


def progression_score(rules: Rules, raw: Column | None = None, with_bias: bool = True) -> Column:
    raw = F.coalesce(F.col("raw_progression_sum") if raw is None else raw, F.lit(0).cast("decimal(38,9)"))
    total = F.round(raw, 0).cast("long")
    if with_bias:
        total = total + source_bias(rules.progression_bias)
    return clamp(total, 0, 10).cast("int")


def clustering_score(rules: Rules, top: Column | None = None, total: Column | None = None,
                     switches: Column | None = None) -> Column:
    """round(clamp(10 * top / total - penalty + bonus, 0, 10)) in exact integer arithmetic."""
    top = (F.col("repeat_cluster_visits") + 1) if top is None else top
    total = F.col("total_page_views") if total is None else total
    switches = F.col("topic_switch_count") if switches is None else switches
    penalty = F.when(total < rules.clustering_penalty_min_views, 0).otherwise(
        F.least(switches, F.lit(rules.clustering_penalty_cap)))
    bonus = F.least(F.greatest(top - 2, F.lit(0)), F.lit(rules.clustering_bonus_cap))
    a = F.lit(10) * top - (penalty - bonus) * total
    b = total
    rounded = F.floor((F.lit(2) * a + b) / (F.lit(2) * b))
    return (F.when(total.isNull() | (total <= 0), F.lit(0))
            .when(a <= 0, 0).when(a >= F.lit(10) * b, 10).otherwise(rounded)).cast("int")


def score_sessions(sess: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    """Add the four scores to a table of raw session metrics."""
    return sess.withColumns({
        "breadth_score": breadth_score(rules),
        "depth_score": depth_score(rules),
        "progression_score": progression_score(rules),
        "clustering_score": clustering_score(rules),
    })


def signal_scores(resolved: DataFrame, rules: Rules = WAREHOUSE, keep_extra: bool = False) -> DataFrame:
    """Resolved events to the per-session signal table (27 columns)."""
    sess = score_sessions(session_metrics(event_weights(resolved, rules), rules), rules)
    if keep_extra:
        return sess
    return sess.select(*SIGNAL_COLUMNS)
