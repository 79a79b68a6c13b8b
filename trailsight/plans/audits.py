"""Tagging audits and post-build validation reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsight.functions.common import avg_round, clamp, page_path, pct, url_path
from trailsight.functions.joins import broadcast_if_small
from trailsight.rules import EVENT_NAMES, Rules, WAREHOUSE
from trailsight.sources.hits import as_date
from trailsight.sources.sitemaps import page_metadata


def _page_views(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("event_name") == "page_view").withColumn("path", url_path("url"))


def _untagged(topic) -> "F.Column":
    return topic.isNull() | (topic == "General")


def untagged_pages(ev: DataFrame, busy_views: int = 100) -> DataFrame:
    """Page views by (path, CMS topic, CMS type) with a tagging status; untagged and busiest first."""
    g = _page_views(ev).groupBy("path", "cms_page_topic", "cms_page_type").agg(F.count(F.lit(1)).alias("views"))
    untagged = _untagged(F.col("cms_page_topic"))
    status = (F.when(untagged & (F.col("views") >= busy_views), "urgent").when(untagged, "untagged")
              .otherwise("tagged"))
    rank = F.when(status == "urgent", 0).when(status == "untagged", 1).otherwise(2)
    return g.withColumn("status", status).orderBy(rank, F.col("views").desc(), F.col("path").asc_nulls_last())


def taxonomy_coverage(audit: DataFrame) -> DataFrame:
    tagged = F.col("status") == "tagged"
    g = audit.agg(
        F.count(F.lit(1)).alias("total_pages"),
        F.count_if(tagged).alias("tagged_pages"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        F.coalesce(F.sum(F.when(tagged, F.col("views"))), F.lit(0)).alias("tagged_views"),
    )
    return g.select("*", pct("tagged_pages", "total_pages").alias("page_coverage_pct"),
                    pct("tagged_views", "total_views").alias("view_coverage_pct"))


def topic_distribution(ev: DataFrame) -> DataFrame:
    g = _page_views(ev).groupBy("cms_page_topic").agg(
        F.count_distinct("path").alias("pages"), F.count(F.lit(1)).alias("views"))
    total = F.sum("views").over(Window.partitionBy())
    return g.select("cms_page_topic", "pages", "views", pct("views", total).alias("view_share_pct"))


def taxonomy_health(ev: DataFrame, busy_views: int = 100) -> DataFrame:
    """One row: tagged pages and views, both coverages, busy untagged pages.

    A page is a (path, CMS topic) pair.
    """
    pages = _page_views(ev).groupBy("path", "cms_page_topic").agg(F.count(F.lit(1)).alias("views"))
    tagged = ~_untagged(F.col("cms_page_topic"))
    g = pages.agg(
        F.count(F.lit(1)).alias("total_pages"),
        F.count_if(tagged).alias("tagged_pages"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        F.coalesce(F.sum(F.when(tagged, F.col("views"))), F.lit(0)).alias("tagged_views"),
        F.count_if(~tagged & (F.col("views") >= busy_views)).alias("busy_untagged_pages"),
    )
    return g.select("total_pages", "tagged_pages", "total_views", "tagged_views",
                    pct("tagged_pages", "total_pages").alias("page_coverage_pct"),
                    pct("tagged_views", "total_views").alias("view_coverage_pct"), "busy_untagged_pages")


def element_weight_impact(ev: DataFrame, classified: DataFrame) -> DataFrame:
    """Sessions whose events carried element weights or roles versus those that did not."""
    uses = ev.filter(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()).groupBy(
        "user_pseudo_id", "session_id").agg(
        F.max((F.col("element_weight").isNotNull() | F.col("element_role").isNotNull()).cast("int"))
         .alias("_uses"))
    j = classified.join(uses, ["user_pseudo_id", "session_id"], "left")
    flag = F.coalesce(F.col("_uses"), F.lit(0)) == 1
    return j.groupBy(flag.alias("uses_element_metadata")).agg(
        F.count(F.lit(1)).alias("sessions"),
        avg_round("progression_score").alias("avg_progression"),
        avg_round("depth_score").alias("avg_depth"),
        avg_round("confidence_score").alias("avg_confidence"),
    )


def metadata_coverage(resolved: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    end = as_date(as_of)
    pv = resolved.filter((F.col("event_name") == "page_view") & (F.col("event_date") >= F.lit(end - dt.timedelta(days=days)))
                         & (F.col("event_date") <= F.lit(end)))
    g = pv.groupBy("tag_origin").agg(F.count(F.lit(1)).alias("views"))
    total = F.sum("views").over(Window.partitionBy())
    return g.select("tag_origin", "views", pct("views", total).alias("pct"))


def source_bias_impact(signals: DataFrame) -> DataFrame:
    unbiased = clamp(F.round(F.col("raw_progression_sum"), 0).cast("long"), 0, 10)
    return signals.groupBy("traffic_source_group").agg(
        F.count(F.lit(1)).alias("sessions"),
        avg_round(unbiased, 2).alias("avg_unbiased"),
        avg_round("progression_score", 2).alias("avg_biased"),
    )


def friction_level(rules: Rules = WAREHOUSE):
    over = ((F.col("rage_clicks") >= rules.rage_threshold) | (F.col("dead_clicks") >= rules.dead_threshold)
            | (F.col("form_errors") >= rules.form_error_threshold) | (F.col("high_layout_shifts") > 0))
    anyf = ((F.col("rage_clicks") > 0) | (F.col("dead_clicks") > 0) | (F.col("form_errors") > 0)
            | (F.col("high_layout_shifts") > 0))
    return F.when(over, "friction").when(anyf, "below_threshold").otherwise("none")


def friction_coverage(signals: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    g = signals.groupBy(friction_level(rules).alias("friction_level")).agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy())
    return g.select("friction_level", "sessions", pct("sessions", total).alias("pct"))


def state_sanity(classified: DataFrame, collapse_pct: float = 60.0) -> DataFrame:
    g = classified.groupBy("state").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy())
    out = g.select("state", "sessions", pct("sessions", total).alias("pct"))
    return out.withColumn("collapsed", F.col("pct") > collapse_pct)


def event_quality(raw: DataFrame) -> DataFrame:
    """Expected events that never fire, page views missing tags, double-fired hits."""
    names = raw.groupBy("event_name").agg(F.count(F.lit(1)).alias("n"))
    expected = raw.sparkSession.createDataFrame([(n,) for n in EVENT_NAMES], "event_name string")
    never = expected.join(names, "event_name", "left_anti").select(
        F.lit("never_fired").alias("check"), "event_name", F.lit(0).cast("long").alias("count"))
    keys = F.transform(F.col("event_params"), lambda p: p["key"])
    missing = raw.filter((F.col("event_name") == "page_view")
                         & ~(F.array_contains(keys, "page_type") & F.array_contains(keys, "page_topic")))
    missing = missing.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("missing_tags").alias("check"), F.lit("page_view").alias("event_name"), "count")
    # Exact copies of a hit have every column equal. Only hits whose hash occurs again are compared as whole rows.
    hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
    again = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    suspects = hashed.join(broadcast_if_small(again), "_hash", "left_semi")
    dup = (suspects.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .groupBy("event_name").agg(F.sum(F.col("_n") - 1).alias("count"))
           .select(F.lit("double_fired").alias("check"), "event_name", F.col("count").cast("long")))
    return never.unionByName(missing).unionByName(dup)


def taxonomy_migration_audit(pages: DataFrame, register: DataFrame, events: DataFrame) -> DataFrame:
    """The tags embedded in each crawled page beside those of the fallback register for its exact path, with its views.

    ``status`` is 'agree' or 'conflict' where both name a page type, else 'cms_only', 'register_only' or 'untagged'. Views are
    page views of the same path on any host; query, fragment and trailing slashes make no difference to them.
    """
    exact = register.where("kind = 'path'").select(
        F.col("match").alias("path"), F.col("page_type").alias("register_type"), F.col("topic_cluster").alias("register_topic"))
    visited = events.where("event_name = 'page_view'").groupBy(page_path("url").alias("page")).agg(F.count("*").alias("views"))
    found = page_metadata(pages).join(pages.select("page_id", page_path("page_url").alias("page")), "page_id")
    found = found.join(broadcast_if_small(exact), "path", "left").join(visited, "page", "left")
    cms, reg = F.col("page_type").isNotNull(), F.col("register_type").isNotNull()
    same = (F.col("page_type") == F.col("register_type")) & F.col("page_topic").eqNullSafe(F.col("register_topic"))
    status = (F.when(~cms & ~reg, "untagged").when(~reg, "cms_only").when(~cms, "register_only").when(same, "agree").otherwise("conflict"))
    return found.select("page_id", "path", "page_type", "page_topic", "register_type", "register_topic", status.alias("status"),
                        F.coalesce("views", F.lit(0)).alias("views"))
