"""Reports that decisions rest on, on small made-up tables and against plain recounts of the job's input."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from trailsight.operators.visitor import classify_scores
from trailsight.plans import audits, calibration, jobs
from trailsight.sources.hits import HITS_SCHEMA

DAY = dt.datetime(2026, 1, 1)


def test_journeys_of_the_job_match_a_walk_over_sessions(spark, odd):
    from trailsight.operators.classify import classified_sessions

    sessions = defaultdict(list)
    for r in classified_sessions(jobs._all_signals(jobs.Site(spark, odd))).collect():
        sessions[r["user_pseudo_id"]].append((r["session_start"], r["session_id"], r["state"], r["conversions"]))
    want = Counter()
    for rows in sessions.values():
        path = []
        for _, _, state, conversions in sorted(rows):
            path += [state] if path[-1:] != [state] else []
            if conversions:
                want[" > ".join(path)] += 1
                break
    assert want and {r["journey"]: r["users"] for r in jobs.journeys_to_conversion(spark, odd).collect()} == want


def test_recalibration_counts_every_session_once(spark, odd):
    s = jobs.Site(spark, odd)
    sig = jobs._all_signals(s)
    scores = ["breadth_score", "depth_score", "progression_score", "clustering_score"]
    states = {tuple(r)[:4]: r["state"] for r in classify_scores(sig.select(*scores).distinct()).collect()}
    fixed = Counter(states[tuple(r)] for r in sig.select(*scores).collect())
    rows = jobs.recalibration(spark, odd).collect()
    seen = Counter()
    for r in rows:
        seen[r["fixed_state"]] += r["sessions"]
    assert seen == fixed and len({(r["shift_pct"], r["shift_ok"]) for r in rows}) == 1


def test_recalibration_share_is_compared_unrounded(spark):
    states = spark.createDataFrame([("A", "B")] * 3 + [("A", "A")] * 17, "fixed_state string, calibrated_state string")
    assert sorted(map(tuple, calibration.recalibration_report(states).collect())) == [("A", "A", 17, 85.0, 15.0, False), ("A", "B", 3, 15.0, 15.0, False)]
    assert calibration.recalibration_report(states.union(states.where("calibrated_state = 'A'").limit(1))).first()["shift_ok"]


def test_embedded_tags_against_the_register(spark):
    def body(kind, topic=""):
        return f'<html><body data-page-type="{kind}" data-page-topic="{topic}">x</body></html>'

    site = "https://x.example"
    pages = spark.createDataFrame(
        [(1, site + "/a", 200, body("Pricing", "seo")), (2, site + "/b/", 200, body("blog")), (3, site + "/c", 200, body("")), (4, site, 200, body("")),
         (5, site + "/d", 200, body("about", "team")), (6, site + "/e", 404, body("about"))], "page_id long, page_url string, http_status int, html string")
    register = spark.createDataFrame([("path", "/a", "pricing", "seo"), ("path", "/b", "blog", None), ("path", "/c", "guide", None), ("path", "/d", "about", None),
                                      ("pattern", "/", "other", None)], "kind string, match string, page_type string, topic_cluster string")
    events = spark.createDataFrame([("page_view", u) for u in ("http://y.example/a?x=1", site + "/a/#top", site + "?q=1", site + "/A", None)] + [("scroll", site + "/a")],
                                   "event_name string, url string")
    out = audits.taxonomy_migration_audit(pages, register, events).select("page_id", "register_type", "status", "views")
    assert sorted(map(tuple, out.collect())) == [(1, "pricing", "agree", 2), (2, None, "cms_only", 0), (3, "guide", "register_only", 0),
                                                 (4, None, "untagged", 1), (5, "about", "conflict", 0)]


def test_action_queue_holds_eligible_users_without_action(spark, sf0001):
    queue = jobs.queue_of_actions(spark, sf0001)
    s = jobs.Site(spark, sf0001)
    assert queue.count() == queue.select("user_pseudo_id").distinct().count() > 0
    assert queue.join(s.table("exclusions"), "user_pseudo_id").count() == 0


def test_quick_first_sessions_have_high_velocity(spark, sf0001):
    known = jobs.Site(spark, sf0001).evidence().select("user_pseudo_id", "session_id", "ms_to_high_intent")
    context = jobs.point_in_time_context(spark, sf0001).join(known, ["user_pseudo_id", "session_id"])
    quick = (F.col("prior_sessions") == 0) & F.col("ms_to_high_intent").between(1, 119_999)
    assert context.where(quick).count() > 0
    assert context.where((F.col("velocity") == "high") != F.coalesce(quick, F.lit(False))).count() == 0


EVENT = "user_pseudo_id string, session_id long, event_name string, event_time long, url string"


def test_double_fired_hits_are_equal_in_every_nested_value(spark):
    def hit(value):
        return (DAY.date(), "u", "page_view", 5, [("page_type", (value, None, None, None)), ("page_topic", (None, None, None, None))], (None, "Yes"))

    out = audits.event_quality(spark.createDataFrame([hit("a"), hit("a"), hit("a"), hit("b"), hit(None)], HITS_SCHEMA)).where("check != 'never_fired'")
    assert sorted(map(tuple, out.collect())) == [("double_fired", "page_view", 2), ("missing_tags", "page_view", 0)]
