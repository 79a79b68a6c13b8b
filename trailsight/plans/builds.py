"""Builds of the stored tables: the full run, the production run and the daily upserts, as jobs on a data folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.operators import classify, scoring, temporal, traffic
from trailsight.operators.friction import friction_events, read_interactions
from trailsight.plans import audits, reports
from trailsight.plans import incremental as inc
from trailsight.plans.jobs import DEFAULT_AS_OF, Site, run_taxonomy_audit
from trailsight.plans.stored import StoredTables
from trailsight.session import cut_lineage
from trailsight.sources import hits as hitsrc

REPORT_VIEWS = {
    "state_distribution": reports.state_distribution,
    "conversion_by_state": reports.conversion_by_state,
    "state_transitions": reports.state_transitions,
    "source_quality": reports.source_quality,
    "confidence_distribution": reports.confidence_distribution,
    "problem_view": reports.problem_view,
}


def add_detected_friction(signals: DataFrame, detected: DataFrame, events: DataFrame) -> DataFrame:
    """Signal scores with friction found in recorded interactions added to the four friction counts.

    A detection that the hits already hold, with the same user, session, name and time, is not counted again. Friction of
    sessions that have no scores is left out.
    """
    row = [*inc.KEY, "event_name", "event_time"]
    kinds = {"rage_click": "rage_clicks", "dead_click": "dead_clicks", "form_error": "form_errors", "high_layout_shift": "high_layout_shifts"}
    known = events.where(F.col("event_name").isin(*kinds)).select(*row).distinct()
    more = detected.select(*row).join(known, row, "left_anti").groupBy(*inc.KEY).agg(
        *[F.count_if(F.col("event_name") == kind).alias(f"more_{column}") for kind, column in kinds.items()])
    counted = signals.join(more, inc.KEY, "left")
    return counted.withColumns({c: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0)) for c in kinds.values()}).select(*signals.columns)


def build_tables(site: Site, tables: StoredTables, exclusions: DataFrame | None = None, detected: DataFrame | None = None) -> None:
    """Build the three tables for the site's date, each from the one written before, and publish them together.

    With ``exclusions`` only eligible traffic counts. ``detected`` friction events raise the friction counts of sessions.
    """
    events = site.events()
    if exclusions is not None:
        events = traffic.eligible_events(events, exclusions)
    signals = scoring.signal_scores(site.resolved(events=events))
    if detected is not None:
        signals = add_detected_friction(signals, detected, events)
    scored = tables.stage("signal_scores", signals, "session_date")
    written = tables.read("signal_scores", tables.with_changes(scored))
    classified = tables.stage("classified_sessions", classify.classified_sessions(written), "session_date")
    written = tables.read("classified_sessions", tables.with_changes(classified))
    users = inc.stage_users(tables, temporal.temporal_analysis(written, site.as_of))
    tables.publish(tables.with_changes(scored, classified, users, as_of=hitsrc.as_date(site.as_of).isoformat()))


def publish_reports(site: Site, tables: StoredTables) -> DataFrame:
    """Register the combined sessions and the report views over the stored tables; the combined sessions.

    The taxonomy audit runs last; its failure is logged and stops nothing.
    """
    comb = reports.combined_sessions(tables.read("classified_sessions"), tables.read("temporal_analysis"), keep_scores=True)
    comb.createOrReplaceTempView("combined_sessions")
    for name, report in REPORT_VIEWS.items():
        report(comb).createOrReplaceTempView(name)
    reports.prescriptive_report(comb, site.as_of).createOrReplaceTempView("prescriptive_report")
    reports.kpi_scorecards(comb).createOrReplaceTempView("kpi_scorecards")
    audits.taxonomy_health(site.events(extra=False)).createOrReplaceTempView("taxonomy_health")
    try:
        run_taxonomy_audit(site.spark, site.data_dir, f"{tables.root}/taxonomy_audit")
    except Exception:
        logging.getLogger(__name__).exception("taxonomy audit failed")
    return comb


def warehouse_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Full run over all traffic: the three tables, the combined sessions and the reports. A rerun replaces the tables."""
    site = Site(spark, data_dir, as_of=as_of)
    tables = StoredTables(spark, out_dir or site.out("warehouse"))
    build_tables(site, tables)
    return publish_reports(site, tables).select(*reports.COMBINED_COLUMNS)


def production_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Full run as an analytics team would schedule it: without excluded users and refused consent, with detected friction.

    Returns each scored session with its state, confidence and friction counts.
    """
    site = Site(spark, data_dir, as_of=as_of)
    tables = StoredTables(spark, out_dir or site.out("production"))
    detected = cut_lineage(friction_events(read_interactions(spark, site.path("interactions"))))
    build_tables(site, tables, site.table("exclusions"), detected)
    publish_reports(site, tables)
    friction = tables.read("signal_scores").select(*inc.KEY, "rage_clicks", "dead_clicks", "form_errors", "high_layout_shifts")
    states = tables.read("classified_sessions").select(
        *inc.KEY, "session_date", "state", "lifecycle_phase", "confidence_score", "confidence_band")
    return states.join(friction, inc.KEY)


INCREMENTAL_DAY = "2026-03-31"


def _tables_of_the_day_before(spark: SparkSession, data_dir: str) -> tuple[Site, StoredTables]:
    """A full build for the day before the new shard, which the daily upserts start from."""
    day_before = (dt.date.fromisoformat(INCREMENTAL_DAY) - dt.timedelta(days=1)).isoformat()
    site = Site(spark, data_dir, as_of=day_before)
    tables = StoredTables(spark, site.out("daily"))
    build_tables(site, tables)
    return site, tables


def incremental_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one day's shard into the signal table of the day before; the rescored sessions."""
    site, tables = _tables_of_the_day_before(spark, data_dir)
    touched = inc.touched_sessions(tables, site.raw_hits(), site.register(), INCREMENTAL_DAY)
    tables.publish(tables.with_changes(inc.stage_signal_scores(tables, touched)))
    return touched.rescored.select(*inc.KEY, "session_date", "breadth_score", "depth_score", "progression_score", "clustering_score")


def incremental_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one day's shard into the signal and classified tables; the touched sessions' states."""
    site, tables = _tables_of_the_day_before(spark, data_dir)
    touched = inc.touched_sessions(tables, site.raw_hits(), site.register(), INCREMENTAL_DAY)
    tables.publish(tables.with_changes(inc.stage_signal_scores(tables, touched), inc.stage_classified(tables, touched)))
    stored = tables.read("classified_sessions", partitions=touched.dates).join(touched.keys, inc.KEY, "left_semi")
    return stored.select(*inc.KEY, "state", "lifecycle_phase", "confidence_score", "confidence_band")


def incremental_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job for one new shard; the active users' multi-session snapshot."""
    site, tables = _tables_of_the_day_before(spark, data_dir)
    rows = inc.daily_incremental(tables, site.raw_hits(), site.register(), INCREMENTAL_DAY)
    return rows.select("user_pseudo_id", "total_sessions", "days_since_last_session", "trend_direction", "temporal_state",
                       "temporal_lifecycle_phase", "velocity", "temporal_confidence_bonus")


def incremental_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job for one new shard; the active users' states."""
    return incremental_temporal(spark, data_dir).select("user_pseudo_id", "total_sessions", "temporal_state", "velocity")
