"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the site's tables as Parquet (``hits``, ``taxonomy_register``,
``site_pages``, ``sitemaps``, ``interactions``, ``exclusions``, ``action_log``,
``validation_log``). Each job reads what it needs, runs the library operators
and, where the job's output is a stored table, writes it under a fresh folder in
the cluster's shared location and returns the written table.

The standard build reports as of ``DEFAULT_AS_OF`` over a ``DEFAULT_DAYS`` shard
window; call the underlying operators directly to run for other dates.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailsight.operators import actions as act
from trailsight.operators import classify, scoring, taxonomy, temporal, traffic, visitor
from trailsight.operators import draft_taxonomy as draft
from trailsight.operators import friction as fr
from trailsight.operators import percentiles as pctl
from trailsight.plans import audits, calibration, reports
from trailsight.plans import monitoring as mon
from trailsight.plans.stored import StoredTables
from trailsight.rules import VISITOR, WAREHOUSE, Rules
from trailsight.session import apply_engine_conf, cut_lineage, run_dir
from trailsight.sources import hits as hitsrc
from trailsight.sources import register as regsrc
from trailsight.sources import sitemaps as smap

DEFAULT_AS_OF = "2026-03-31"
DEFAULT_DAYS = 30


@dataclass
class Site:
    """The tables of one site and the shared building blocks of the jobs."""

    spark: SparkSession
    data_dir: str
    as_of: str | dt.date = DEFAULT_AS_OF
    days: int = DEFAULT_DAYS

    def __post_init__(self):
        apply_engine_conf(self.spark)
        self.data_dir = self.data_dir.rstrip("/")
        self._memo: dict[str, DataFrame] = {}
        self.out_root = run_dir(self.spark, "job")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_hits(self) -> DataFrame:
        return hitsrc.read_hits(self.spark, self.path("hits"))

    def window_hits(self) -> DataFrame:
        return hitsrc.scan_hits(self.raw_hits(), self.as_of, self.days)

    def events(self, extra: bool = True) -> DataFrame:
        return hitsrc.flatten_hits(self.window_hits(), extra=extra)

    def register(self) -> DataFrame:
        """The normalised register, loaded once per job and kept in memory (a small, fixed table)."""
        if "register" not in self._memo:
            reg = regsrc.load_register(self.spark, regsrc.read_register(self.spark, self.path("taxonomy_register")))
            self._memo["register"] = reg.cache()
        return self._memo["register"]

    def resolved(self, rules: Rules = WAREHOUSE, events: DataFrame | None = None) -> DataFrame:
        ev = self.events() if events is None else events
        return taxonomy.resolve_taxonomy(hitsrc.deal_evenly(ev), self.register(), rules)

    def materialized(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        """Write an intermediate table once per job under the run folder and read it back.

        Later steps that use it several times (reports, snapshots) then read the
        table instead of recomputing the event pipeline, and its lineage is cut.
        """
        if name not in self._memo:
            self._memo[name] = _write_read(build(), f"{self.out_root}/{name}", partition_by)
        return self._memo[name]

    def evidence(self) -> DataFrame:
        """Signal scores with what the session did, such as the time to its first high-intent event."""
        return self.materialized("session_evidence", lambda: visitor.with_evidence(
            scoring.signal_scores(self.resolved(), WAREHOUSE, keep_extra=True)))

    def signals(self, rules: Rules = WAREHOUSE) -> DataFrame:
        if rules is not WAREHOUSE:
            return scoring.signal_scores(self.resolved(rules), rules)
        return self.materialized("signal_scores", lambda: scoring.signal_scores(self.resolved(rules), rules),
                                 "session_date")

    def classified(self) -> DataFrame:
        return self.materialized("classified_sessions", lambda: classify.classified_sessions(self.signals()),
                                 "session_date")

    def temporal(self, classified: DataFrame | None = None) -> DataFrame:
        c = self.classified() if classified is None else classified
        return temporal.temporal_analysis(c, self.as_of)

    def combined(self, keep_scores: bool = True) -> DataFrame:
        cls = self.classified()
        users = self.materialized("temporal_analysis", lambda: temporal.temporal_analysis(cls, self.as_of))
        comb = reports.combined_sessions(cls, users, keep_scores=True)
        return comb if keep_scores else comb.select(*reports.COMBINED_COLUMNS)

    def point_in_time(self) -> DataFrame:
        """Each session's temporal state as it stood at that session, written once per job."""
        return self.materialized("temporal_context", lambda: visitor.temporal_context(self.evidence(), VISITOR))

    def visitor_sessions(self) -> DataFrame:
        return self.materialized("visitor_sessions",
                                 lambda: visitor.visitor_sessions(self.resolved(VISITOR), VISITOR))

    def evaluated(self) -> DataFrame:
        return self.materialized("evaluated_sessions",
                                 lambda: visitor.evaluate_scored(self.visitor_sessions(), VISITOR))

    def out(self, job: str) -> str:
        return run_dir(self.spark, job)


def _write_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


# --- events and taxonomy ------------------------------------------------------------------------------------

def flatten_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of the scan window as flat event columns."""
    return Site(spark, data_dir).events(extra=False).select(*hitsrc.FLAT_COLUMNS)


def load_site_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised fallback taxonomy register."""
    return Site(spark, data_dir).register()


def exact_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Site(spark, data_dir)
    out = taxonomy.taxonomy_exact(s.events(extra=False), s.register())
    return out.select("user_pseudo_id", "session_id", "event_name", "event_time", "url", "path", "lookup_page_type",
                      "lookup_topic", "lookup_intent_weight")


def pattern_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Site(spark, data_dir)
    reg = s.register()
    out = taxonomy.taxonomy_pattern(taxonomy.taxonomy_exact(s.events(extra=False), reg), reg)
    return out.select("user_pseudo_id", "session_id", "event_name", "event_time", "url", "path", "lookup_page_type",
                      "lookup_topic", "lookup_intent_weight", "matched_pattern")


def resolved_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    out = Site(spark, data_dir).resolved()
    return out.select("user_pseudo_id", "session_id", "event_name", "event_time", "url", "page_type",
                      "topic_cluster", "intent_weight", "tag_origin")


def weighted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scoring.event_weights(Site(spark, data_dir).resolved())
    return out.select("user_pseudo_id", "session_id", "event_name", "event_time", "url", "effective_weight",
                      F.col("contribution").cast("double").alias("contribution"))


# --- stored tables -------------------------------------------------------------------------------------------

def build_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the signal table, written partitioned by session date."""
    return Site(spark, data_dir).signals().select(*scoring.SIGNAL_COLUMNS)


def build_classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the classified table, written partitioned by session date."""
    return Site(spark, data_dir).classified().select(*classify.CLASSIFIED_COLUMNS)


def build_temporal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user snapshot as of the reporting date, written as a table."""
    s = Site(spark, data_dir)
    return s.materialized("temporal_analysis", s.temporal).select(*temporal.TEMPORAL_COLUMNS)


def build_combined_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Site(spark, data_dir).combined(keep_scores=False)


# --- visitor profile -----------------------------------------------------------------------------------------

def evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor.session_evidence(scoring.score_sessions(
        scoring.session_metrics(scoring.event_weights(Site(spark, data_dir).resolved()))))


def subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor.content_subtypes(Site(spark, data_dir).visitor_sessions(), VISITOR)


def fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.state_fits(Site(spark, data_dir).signals(), VISITOR)


def hybrids(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.hybrid_states(Site(spark, data_dir).signals(), VISITOR)


def point_in_time_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor.temporal_context(Site(spark, data_dir).evidence(), VISITOR)


def confidence_of_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor confidence over the signal table's sessions, evidence and context."""
    s = Site(spark, data_dir)
    staged = visitor.with_visitor_confidence(
        temporal.context_states(
            cut_lineage(visitor.visitor_states(cut_lineage(temporal.context_base(s.evidence(), VISITOR)), VISITOR)), VISITOR),
        VISITOR)
    return staged.select("user_pseudo_id", "session_id", "confidence_score", "confidence_band", "f_signal_count",
                         "f_signal_strength", "f_state_clarity", "f_session_depth", "f_temporal_consistency")


EVALUATION_COLUMNS = ("user_pseudo_id", "session_id", "breadth_score", "depth_score", "progression_score",
                      "clustering_score", "state", "lifecycle_phase", "confidence_score", "confidence_band",
                      "subtype", "motivation", "action_type", "permitted", "automated")


def evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole visitor-profile evaluation of every session."""
    return act.action_plans(Site(spark, data_dir).evaluated(), VISITOR).select(*EVALUATION_COLUMNS)


def session_motivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Site(spark, data_dir).evaluated().select("user_pseudo_id", "session_id", "motivation")


def plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.action_plans(Site(spark, data_dir).evaluated(), VISITOR).select(
        "user_pseudo_id", "session_id", "state", "confidence_band", "owner", "action_type", "permitted", "automated")


def guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = act.action_guidance(act.action_plans(Site(spark, data_dir).evaluated(), VISITOR), VISITOR)
    return p.select("user_pseudo_id", "session_id", "modifier_motivation", "needs_review", "pair_guidance")


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.action_summary(act.action_plans(Site(spark, data_dir).evaluated(), VISITOR))


# --- reports -------------------------------------------------------------------------------------------------

def _comb(spark, data_dir):
    return Site(spark, data_dir).combined()


def report_state_distribution(spark, data_dir):
    return reports.state_distribution(_comb(spark, data_dir))


def report_conversion_by_state(spark, data_dir):
    return reports.conversion_by_state(_comb(spark, data_dir))


def report_state_transitions(spark, data_dir):
    return reports.state_transitions(_comb(spark, data_dir))


def report_state_transitions_point_in_time(spark, data_dir):
    s = Site(spark, data_dir)
    sig = s.signals()
    cls = classify.classified_sessions(sig)
    ctx = s.point_in_time().select("user_pseudo_id", "session_id", "temporal_state")
    return reports.state_transitions_point_in_time(cls.join(ctx, ["user_pseudo_id", "session_id"], "left"))


def report_source_quality(spark, data_dir):
    return reports.source_quality(_comb(spark, data_dir))


def report_confidence_distribution(spark, data_dir):
    return reports.confidence_distribution(_comb(spark, data_dir))


def report_problem_view(spark, data_dir):
    return reports.problem_view(_comb(spark, data_dir))


def report_prescriptive(spark, data_dir):
    return reports.prescriptive_report(_comb(spark, data_dir), DEFAULT_AS_OF)


def report_kpi_scorecards(spark, data_dir):
    return reports.kpi_scorecards(_comb(spark, data_dir))


def report_transition_matrix(spark, data_dir):
    return reports.transition_matrix(_comb(spark, data_dir))


def report_source_state_matrix(spark, data_dir):
    return reports.source_state_matrix(_comb(spark, data_dir))


def report_taxonomy_health(spark, data_dir):
    return audits.taxonomy_health(Site(spark, data_dir).events(extra=False))


# --- audits --------------------------------------------------------------------------------------------------

def audit_untagged_pages(spark, data_dir):
    return audits.untagged_pages(Site(spark, data_dir).events(extra=False)).select(
        "path", "cms_page_topic", "cms_page_type", "views", "status")


def audit_taxonomy_coverage(spark, data_dir):
    return audits.taxonomy_coverage(audits.untagged_pages(Site(spark, data_dir).events(extra=False)))


def audit_topic_distribution(spark, data_dir):
    return audits.topic_distribution(Site(spark, data_dir).events(extra=False))


def run_taxonomy_audit(spark, data_dir, out_dir: str | None = None):
    """Untagged pages, written alongside coverage and topic reports. If a report fails, that is logged and the pages are returned."""
    s = Site(spark, data_dir)
    out_dir = out_dir or s.out("taxonomy_audit")
    ev = s.events(extra=False)
    pages = audits.untagged_pages(ev).select("path", "cms_page_topic", "cms_page_type", "views", "status")
    try:
        written = _write_read(pages, f"{out_dir}/untagged_pages")
        audits.taxonomy_coverage(written).write.mode("overwrite").parquet(f"{out_dir}/taxonomy_coverage")
        audits.topic_distribution(ev).write.mode("overwrite").parquet(f"{out_dir}/topic_distribution")
        return written.orderBy(
            F.when(F.col("status") == "urgent", 0).when(F.col("status") == "untagged", 1).otherwise(2),
            F.col("views").desc(), F.col("path").asc_nulls_last())
    except Exception:
        logging.getLogger(__name__).exception("the taxonomy audit could not write its reports")
        return pages


def audit_element_weight_impact(spark, data_dir):
    s = Site(spark, data_dir)
    return audits.element_weight_impact(s.events(extra=False), s.classified())


def audit_metadata_coverage(spark, data_dir):
    return audits.metadata_coverage(Site(spark, data_dir).resolved(), DEFAULT_AS_OF)


def audit_source_bias_impact(spark, data_dir):
    return audits.source_bias_impact(Site(spark, data_dir).signals())


def audit_friction_coverage(spark, data_dir):
    return audits.friction_coverage(Site(spark, data_dir).signals())


def audit_state_sanity(spark, data_dir):
    return audits.state_sanity(Site(spark, data_dir).classified())


def audit_event_quality(spark, data_dir):
    return audits.event_quality(Site(spark, data_dir).window_hits())


# --- friction --------------------------------------------------------------------------------------------------


def _interactions(spark, data_dir):
    return fr.read_interactions(spark, f"{data_dir.rstrip('/')}/interactions.parquet")


def click_elements(spark, data_dir):
    return fr.element_metadata(_interactions(spark, data_dir))


def detect_rage_clicks(spark, data_dir):
    return fr.rage_clicks(_interactions(spark, data_dir)).select(*fr.BASE, "selector", "click_count")


def detect_dead_clicks(spark, data_dir):
    return fr.dead_clicks(_interactions(spark, data_dir)).select(*fr.BASE, "selector", "emitted_at")


def detect_form_errors(spark, data_dir):
    return fr.form_errors(_interactions(spark, data_dir))


def detect_layout_shifts(spark, data_dir):
    return fr.layout_shifts(_interactions(spark, data_dir))


def build_friction_events(spark, data_dir):
    """All friction detections as one table, written for merging with hits."""
    s = Site(spark, data_dir)
    return _write_read(fr.friction_events(_interactions(spark, data_dir)), s.out("friction_events"))


# --- taxonomy sources ------------------------------------------------------------------------------------------

def stored_sitemap_urls(spark, data_dir):
    return smap.sitemap_urls(Site(spark, data_dir).table("sitemaps"))


def draft_register(spark, data_dir, out_dir: str | None = None):
    """Draft taxonomy of the stored sitemaps, also written as CSV and JSON for review."""
    s = Site(spark, data_dir)
    rows = cut_lineage(draft.draft_taxonomy(smap.sitemap_urls(s.table("sitemaps"))))
    out_dir = out_dir or s.out("draft_taxonomy")
    rows.write.mode("overwrite").option("header", True).csv(f"{out_dir}/draft_register.csv")
    rows.write.mode("overwrite").json(f"{out_dir}/draft_register.json")
    return rows


def draft_register_summary(spark, data_dir):
    return draft.draft_taxonomy_summary(draft_register(spark, data_dir))


def bootstrap_taxonomy(spark, data_dir, out_dir: str | None = None):
    """Stored sitemaps to a draft register (CSV and JSON) and its summary, for analyst review."""
    s = Site(spark, data_dir)
    out_dir = out_dir or s.out("taxonomy_bootstrap")
    rows = draft.draft_taxonomy(smap.sitemap_urls(s.table("sitemaps")))
    written = _write_read(rows, f"{out_dir}/draft_register.parquet")
    ordered = written.orderBy(F.col("needs_review").desc(), "page_type", "path")
    ordered.write.mode("overwrite").option("header", True).csv(f"{out_dir}/draft_register.csv")
    ordered.write.mode("overwrite").json(f"{out_dir}/draft_register.json")
    draft.draft_taxonomy_summary(written).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return ordered


def crawled_page_metadata(spark, data_dir):
    return smap.page_metadata(Site(spark, data_dir).table("site_pages"))


# --- eligibility and traffic sources -------------------------------------------------------------------------

def eligible(spark, data_dir):
    s = Site(spark, data_dir)
    return traffic.eligible_events(s.events(), s.table("exclusions")).select(*hitsrc.FLAT_COLUMNS)


def landing_sources(spark, data_dir):
    return traffic.traffic_sources(Site(spark, data_dir).events())


# --- percentiles and score-only classification ----------------------------------------------------------------

def bounds_exact(spark, data_dir):
    return pctl.percentile_bounds(Site(spark, data_dir).signals())


def bounds_approx(spark, data_dir):
    return pctl.percentile_bounds(Site(spark, data_dir).signals(), approx=True)


def scores_by_percentile(spark, data_dir):
    sig = Site(spark, data_dir).signals()
    return pctl.percentile_scores(sig, pctl.percentile_bounds(sig).filter(F.col("segment") == "all"))


def classify_score_tuples(spark, data_dir):
    tuples = Site(spark, data_dir).signals().select(
        "breadth_score", "depth_score", "progression_score", "clustering_score").distinct()
    return visitor.classify_scores(tuples, VISITOR)


def filled_prescriptions(spark, data_dir):
    """Each session's action plan with its state template filled from session and state context."""
    s = Site(spark, data_dir)
    ev = s.evaluated()
    plans_ = act.action_plans(ev, VISITOR)
    landing = landing_paths(s.resolved(VISITOR))
    ctx = state_context(plans_.join(landing, ["user_pseudo_id", "session_id"], "left"))
    ctx = ctx.join(friction_context(s.resolved(VISITOR), plans_), "state", "left")
    out = act.prescriptions(plans_, ctx, VISITOR)
    return out.select("user_pseudo_id", "session_id", "state", "confidence_band", "action_type", "permitted",
                      "prescription")


def landing_paths(resolved: DataFrame) -> DataFrame:
    """Path of each session's first page view (ties by URL)."""
    pv = resolved.filter((F.col("event_name") == "page_view") & F.col("user_pseudo_id").isNotNull()
                         & F.col("session_id").isNotNull())
    return pv.groupBy("user_pseudo_id", "session_id").agg(
        F.min(F.struct("event_time", "path"))["path"].alias("landing_path"))


FRICTION_EVENTS = ("rage_click", "dead_click", "form_error", "high_layout_shift")


def friction_context(resolved: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per state: friction events, and the page and element with most of them (ties by name)."""
    failed = resolved.filter(F.col("event_name").isin(*FRICTION_EVENTS)).select(
        "user_pseudo_id", "session_id", "path", F.coalesce("element_role", F.replace("event_name", F.lit("_"), F.lit(" "))).alias("element"))
    at = failed.join(sessions.select("user_pseudo_id", "session_id", "state"), ["user_pseudo_id", "session_id"])
    counts = at.groupBy("state", "path", "element").count()
    most = counts.groupBy("state").agg(
        F.sum("count").alias("frictionCount"),
        F.min(F.struct(-F.col("count"), "path", "element")).alias("top"))
    return most.select("state", "frictionCount", F.col("top.path").alias("topFrictionPage"), F.col("top.element").alias("topFrictionElement"))


def state_context(sessions: DataFrame) -> DataFrame:
    """Per-state template values: session count, top source, top landing page, top blocked page."""
    def top(df, item, name):
        g = df.filter(F.col(item).isNotNull()).groupBy("state", item).count()
        w = Window.partitionBy("state").orderBy(F.col("count").desc(), F.col(item))
        return g.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("state", F.col(item).alias(name))

    base = sessions.groupBy("state").agg(F.count(F.lit(1)).alias("sessionCount"))
    blocked = sessions.filter(F.col("form_starts") > F.col("form_submits"))
    out = base.join(top(sessions, "traffic_source_group", "topSource"), "state", "left") \
        .join(top(sessions, "landing_path", "topLandingPage"), "state", "left") \
        .join(top(blocked, "landing_path", "topBlockedPage"), "state", "left") \
        .join(blocked.groupBy("state").agg(F.count(F.lit(1)).alias("blockedCount")), "state", "left")
    return out


def landing_page_quality(spark, data_dir):
    """Entry pages ranked by how far the sessions that begin there get."""
    s = Site(spark, data_dir)
    return reports.session_quality_by_landing_page(s.classified(), s.events(extra=False))


def friction_effect(spark, data_dir):
    """Progression and conversion of sessions with and without each kind of friction, per page type."""
    s = Site(spark, data_dir)
    return reports.friction_impact(s.signals(), s.resolved())


# --- monitoring ------------------------------------------------------------------------------------------------

def alerts_states(spark, data_dir):
    return mon.state_alerts(Site(spark, data_dir).classified())


def alerts_hesitant_dropoff(spark, data_dir):
    return mon.hesitant_dropoff(Site(spark, data_dir).classified(), DEFAULT_AS_OF)


def alerts_transitions(spark, data_dir):
    s = Site(spark, data_dir)
    sig = s.signals()
    cls = classify.classified_sessions(sig)
    ctx = s.point_in_time().select("user_pseudo_id", "session_id", "temporal_state")
    pit = cls.join(ctx, ["user_pseudo_id", "session_id"], "left").withColumn(
        "pit_state", F.coalesce(F.col("temporal_state"), F.col("state")))
    return mon.transition_alerts(pit, temporal.temporal_analysis(cls, s.as_of))


def alerts_sources(spark, data_dir):
    return mon.source_alerts(Site(spark, data_dir).combined())


def alerts_taxonomy(spark, data_dir):
    s = Site(spark, data_dir)
    health = audits.taxonomy_health(s.events(extra=False))
    return mon.taxonomy_alerts(health, s.table("taxonomy_register"), s.window_hits(), s.as_of)


def intervention_effectiveness(spark, data_dir):
    s = Site(spark, data_dir)
    return mon.action_effectiveness(s.table("action_log"), s.table("validation_log"))


def hotspots(spark, data_dir):
    s = Site(spark, data_dir)
    cls = s.classified()
    landing = landing_paths(s.resolved())
    return mon.friction_hotspots(cls, landing, fr.friction_events(_interactions(spark, data_dir)))


def readiness(spark, data_dir):
    return mon.automation_readiness(Site(spark, data_dir).classified())


# A proposed rule change used by the default guardrail run: treat 6-8 pages with low type
# diversity as broad browsing (breadth 9) instead of moderate (breadth 5).
PROPOSED_RULES = WAREHOUSE.with_(breadth_low_diversity_score=9)


def guardrails(spark, data_dir, proposed: Rules = PROPOSED_RULES):
    """Re-score the recorded window under current and proposed rules; check the four criteria."""
    s = Site(spark, data_dir)
    resolved = s.resolved()
    # written once, as every rule set scores the same metrics
    sess = s.materialized("session_metrics", lambda: scoring.session_metrics(scoring.event_weights(resolved, WAREHOUSE), WAREHOUSE))

    def classified_under(rules: Rules) -> DataFrame:
        scored = scoring.score_sessions(sess, rules)
        cls = classify.classified_sessions(scored.select(*scoring.SIGNAL_COLUMNS), rules)
        return cls.select("user_pseudo_id", "session_id", "state", F.col("lifecycle_phase").alias("phase"),
                          "confidence_band", (F.col("conversions") > 0).alias("converted"))

    return mon.guardrail_checks(classified_under(WAREHOUSE), classified_under(proposed))


def rollback_watch(spark, data_dir, changed_at: str = "2026-03-15"):
    """Daily rollback checks after a rule change on ``changed_at``."""
    s = Site(spark, data_dir)
    cls = s.classified()
    per_state = cls.groupBy("session_date", "state").count().groupBy("session_date").agg(
        F.max("count").alias("max_state_sessions"))
    daily = cls.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"),
                                            F.count_if(F.col("conversions") > 0).alias("conversions"))
    reviews = s.table("validation_log").distinct().groupBy(F.to_date("reviewed_at").alias("session_date")).agg(
        F.count_if(F.col("correct").isNotNull()).alias("reviews"),
        F.count_if(~F.col("correct")).alias("review_errors"))
    acted = s.table("action_log").distinct().filter(F.col("acted_at").isNotNull()).groupBy(
        F.to_date("acted_at").alias("session_date")).agg(
        F.count_if(F.col("improved").isNotNull()).alias("acted"),
        F.count_if(F.col("improved")).alias("improved"))
    d = daily.join(per_state, "session_date").join(reviews, "session_date", "left").join(acted, "session_date", "left")
    d = d.na.fill(0, ["reviews", "review_errors", "acted", "improved"]).withColumnRenamed("session_date", "day")
    return mon.rollback_checks(d, changed_at)


# --- decisions on the whole history ------------------------------------------------------------------------------


def _all_signals(s: Site) -> DataFrame:
    """Signal scores over every shard."""
    events = hitsrc.flatten_hits(s.raw_hits(), extra=False)
    return s.materialized("all_signal_scores", lambda: scoring.signal_scores(s.resolved(events=events)))


def journeys_to_conversion(spark, data_dir):
    """Paths of states up to each visitor's first conversion, over the whole history."""
    return reports.conversion_journeys(classify.classified_sessions(_all_signals(Site(spark, data_dir))))


def recalibration(spark, data_dir):
    """Session states under fixed and calibrated scores; the bounds and both states per session are written beside."""
    s = Site(spark, data_dir)
    sig = _all_signals(s)
    bounds = s.materialized("percentile_bounds", lambda: pctl.percentile_bounds(sig))
    return calibration.recalibration_report(
        s.materialized("calibrated_states", lambda: calibration.states_by_both_scores(sig, bounds)))


def migration_audit(spark, data_dir):
    """Embedded page tags against the fallback register, for the move from the one to the other."""
    s = Site(spark, data_dir)
    return audits.taxonomy_migration_audit(s.table("site_pages"), s.register(), s.events(extra=False))


def queue_of_actions(spark, data_dir, out_dir: str | None = None):
    """Today's list of visitors for automated actions, from eligible traffic; it replaces that of an earlier run."""
    s = Site(spark, data_dir)
    events = traffic.eligible_events(s.events(), s.table("exclusions"))
    evaluated = visitor.evaluate_scored(visitor.visitor_sessions(s.resolved(VISITOR, events), VISITOR), VISITOR)
    tables = StoredTables(spark, out_dir or s.out("action-queue"))
    queue = act.action_queue(act.action_plans(evaluated, VISITOR), s.table("action_log"))
    tables.publish(tables.with_changes(tables.stage("action_queue", queue, "state"), as_of=str(s.as_of)))
    return tables.read("action_queue").select(*queue.columns)


def friction_by_source(spark, data_dir):
    """Friction per thousand page views of each traffic source."""
    s = Site(spark, data_dir)
    return reports.source_friction(s.signals(), s.events(extra=False))


def field_dropoff(spark, data_dir):
    """Form fields whose errors make visitors give up, over the whole history."""
    s = Site(spark, data_dir)
    return reports.form_field_dropoff(fr.form_errors(_interactions(spark, data_dir)), hitsrc.flatten_hits(s.raw_hits(), extra=False))


def totals_without_consent(spark, data_dir):
    """Totals of the traffic that person-level analysis must leave out."""
    s = Site(spark, data_dir)
    return reports.no_consent_totals(s.resolved(), s.table("exclusions"))


def lift_of_interventions(spark, data_dir):
    """Conversions after interventions against those without one, over the whole history."""
    s = Site(spark, data_dir)
    return mon.intervention_lift(s.table("action_log"), _all_signals(s), s.as_of)
