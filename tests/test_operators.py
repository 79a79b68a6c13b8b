"""Operator tests on small rows built here, including odd rows, against hand-worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from trailsight.functions.common import ratio_round
from trailsight.operators.taxonomy import taxonomy_pattern
from trailsight.operators.temporal import end_of_day
from trailsight.sources.register import load_register
from trailsight.operators import classify, percentiles, scoring, visitor
from trailsight.rules import VISITOR, WAREHOUSE

UTC = dt.timezone.utc


def test_breadth_ladders(spark):
    rows = [(1, 1), (3, 2), (8, 4), (15, 8), (7, 2), (0, 0), (3, 3)]
    df = spark.createDataFrame(rows, "unique_pages long, unique_page_types long")
    w = [r[0] for r in df.select(scoring.breadth_score(WAREHOUSE)).collect()]
    v = [r[0] for r in df.select(scoring.breadth_score(VISITOR)).collect()]
    assert w == [1, 3, 7, 9, 5, 1, 5]
    assert v == [1, 3, 7, 9, 9, 1, 5]


def test_depth_ladder_with_bonuses(spark):
    rows = [(5.0, 10.0, 0, "direct"), (50.0, 60.0, 0, "direct"), (50.0, 80.0, 0, "direct"),
            (50.0, 80.0, 2, "direct"), (300.0, 90.0, 5, "direct"), (None, None, None, "referral")]
    df = spark.createDataFrame(rows, "engagement_time_seconds double, avg_scroll_percent double, "
                                     "deep_engagement_events long, traffic_source_group string")
    assert [r[0] for r in df.select(scoring.depth_score(VISITOR)).collect()] == [1, 5, 6, 7, 10, 2]


def test_clustering_exact_rounding(spark):
    # (share, switches, repeats, views) -> score, with share = top / views
    rows = [(2, 3, 1), (10, 15, 10), (7, 10, 0), (1, 1, 0), (5, 10, 3), (3, 9, 6)]
    df = spark.createDataFrame(rows, "top long, total_page_views long, topic_switch_count long")
    got = [r[0] for r in df.select(scoring.clustering_score(WAREHOUSE, top=F.col("top"))).collect()]
    # 10*2/3=6.67 -> 7; 10*10/15 - 5 + 3 = 4.67 -> 5; 7 - 0 + 3 = 10; 10 -> 10; 5 - 3 + 3 = 5; 3.33 - 5 + 1 -> 0
    assert got == [7, 5, 10, 10, 5, 0]


def test_progression_rounds_halves_up_in_decimal(spark):
    ev = spark.createDataFrame(
        [("u", 1, "page_view", "pricing", None, None), ("u", 1, "cta_click", "pricing", None, None),
         ("u", 1, "form_start", "contact", None, None)],
        "user_pseudo_id string, session_id long, event_name string, page_type string, element_role string, "
        "element_weight double")
    w = scoring.event_weights(ev, VISITOR).agg(F.sum("contribution").alias("s")).first()["s"]
    assert float(w) == 4.5
    df = spark.createDataFrame([(w, "organic_search")], "raw_progression_sum decimal(38,9), traffic_source_group string")
    assert df.select(scoring.progression_score(VISITOR)).first()[0] == 5


def test_element_weight_zero_counts(spark):
    ev = spark.createDataFrame([("cta_click", "pricing", "progression", 0.0), ("cta_click", "blog", "depth", None),
                                ("cta_click", "blog", "unknown-role", None)],
                               "event_name string, page_type string, element_role string, element_weight double")
    got = [float(r[0]) for r in scoring.event_weights(ev, VISITOR).select("contribution").collect()]
    assert got == [0.0, 0.5, 0.6]


def _scores(spark, rows, extra="rage_clicks long, conversions long"):
    return spark.createDataFrame(rows, "breadth_score int, depth_score int, progression_score int, "
                                       "clustering_score int, " + extra)


def test_priority_states_warehouse(spark):
    rows = [(6, 3, 1, 3, 0, 0), (6, 3, 9, 3, 0, 0), (3, 8, 7, 8, 0, 0), (1, 1, 0, 0, 0, 0), (4, 5, 2, 4, 5, 0),
            (4, 5, 2, 4, 2, 0), (5, 5, 4, 5, 0, 0), (3, 8, 7, 8, 0, 1)]
    df = _scores(spark, rows).withColumns({"dead_clicks": F.lit(0), "form_errors": F.lit(0),
                                           "high_layout_shifts": F.lit(0)})
    got = [r[0] for r in df.select(classify.priority_state(WAREHOUSE, F.col("conversions") > 0)).collect()]
    assert got == ["Scanner", "Engaged", "Hesitant", "Mismatch", "Stalled (Friction)", "Stalled", "Comparator",
                   "Focused Evaluator"]


def test_visitor_state_uses_temporal_state_and_best_fit(spark):
    rows = [(5, 5, 4, 5, 0, 0, "Returning Evaluator"), (5, 5, 4, 5, 0, 0, None), (0, 10, 10, 0, 0, 0, None),
            (10, 0, 0, 10, 0, 0, None)]
    df = _scores(spark, rows, "rage_clicks long, conversions long, _early_state string").withColumns({
        "dead_clicks": F.lit(0), "form_errors": F.lit(0), "high_layout_shifts": F.lit(0),
        "converted_before": F.lit(False)})
    out = visitor.visitor_states(df, VISITOR).select("state", "primary_share", "is_hybrid").collect()
    assert [r["state"] for r in out][:3] == ["Returning Evaluator", "Comparator", "Engaged"]
    assert out[0]["primary_share"] == 100 and not out[0]["is_hybrid"]
    # (10, 0, 0, 10) matches no rule: the best fit decides and its share is below 100
    assert out[3]["state"] in {s.name for s in VISITOR.states} and out[3]["primary_share"] < 100


def brute_fit120(rule, b, d, p, c, converted, temporal):
    vals = {"breadth": b, "depth": d, "progression": p, "clustering": c}
    pts = []
    for name, (lo, hi) in rule.score_criteria():
        v = vals[name]
        dist = (lo - v if lo is not None and v < lo else 0) + (v - hi if hi is not None and v > hi else 0)
        pts.append(max(0, 5 - dist))
    n = len(pts)
    if rule.needs_temporal:
        pts.append(5 if temporal == rule.name else 0)
    if rule.needs_not_converted:
        pts.append(0 if converted else 5)
    return round(120 * (sum(pts) / (5 * len(pts)) + min(0.025 * n, 0.1)))


def test_state_fits_match_brute_force_over_score_grid(spark):
    grid = [t for t in itertools.product(range(0, 11, 2), range(0, 11, 3), range(0, 11, 2), range(0, 11, 5))]
    rows = [(*t, 0, i % 2) for i, t in enumerate(grid)]
    df = _scores(spark, rows).withColumn("session_id", F.monotonically_increasing_id()) \
        .withColumn("user_pseudo_id", F.lit("u"))
    fits = classify.state_fits(df, VISITOR).collect()
    by_key = {}
    for r in fits:
        by_key.setdefault(r["session_id"], []).append(r)
    ids = [r["session_id"] for r in df.select("session_id").collect()]
    for sid, (b, d, p, c, _, conv) in zip(ids, rows):
        expected = {rule.name: brute_fit120(rule, b, d, p, c, conv == 1, None) for rule in VISITOR.states}
        got = {r["state"]: round(r["fit"] * 120) for r in by_key[sid]}
        assert got == expected
        ranked = sorted(by_key[sid], key=lambda r: r["rank"])
        order = sorted(VISITOR.states, key=lambda s: (-expected[s.name], VISITOR.states.index(s)))
        assert [r["state"] for r in ranked] == [s.name for s in order]


def _click(eid, ms, tag="BUTTON", ident="go", classes="btn primary x", pv="pv1", **kw):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    target = {"tag": tag, "id": ident, "classes": classes, "role": kw.get("role"), "tabindex": kw.get("tabindex"),
              "onclick": None, "element_role": kw.get("element_role"), "element_weight": kw.get("element_weight")}
    path = [target] + kw.get("ancestors", [])
    return (eid, "u", 1, pv, base + dt.timedelta(milliseconds=ms), "https://x/", kw.get("kind", "click"), path,
            kw.get("dom_changed", False), kw.get("navigated", False), kw.get("form_id"), kw.get("field"),
            kw.get("validity"), kw.get("shift"), kw.get("recent"), kw.get("sources"))


def brute_rage(clicks):
    """Reference fold: clicks are (ms, selector, id) in order."""
    last, log, out = None, [], []
    for t, sel, i in clicks:
        if last is not None and t - last < 5000:
            continue
        log = [x for x in log if t - x[0] <= 2000] + [(t, sel)]
        if sum(1 for x in log if x[1] == sel) >= 3:
            out.append(i)
            last, log = t, []
    return out


def test_percentile_bounds_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 50, 301).astype(float)
    rows = [(float(v), float(v) * 1.5, float(v) / 3, float(v % 10) / 10, "direct" if i % 3 else "referral")
            for i, v in enumerate(vals)]
    sess = spark.createDataFrame(rows, "unique_pages double, engagement_time_seconds double, "
                                       "raw_progression_sum double, dominant_topic_share double, "
                                       "traffic_source_group string")
    exact = {(r["segment"], r["metric"]): r for r in percentiles.percentile_bounds(sess).collect()}
    approx = {(r["segment"], r["metric"]): r for r in percentiles.percentile_bounds(sess, approx=True).collect()}
    pages = np.array([r[0] for r in rows])
    for q, name in zip(percentiles.LEVELS, percentiles.LEVEL_NAMES):
        assert abs(exact[("all", "unique_pages")][name] - np.percentile(pages, q * 100)) < 1e-9
        # the approximate value's rank lies within 1% of n of the exact rank
        a = approx[("all", "unique_pages")][name]
        lo, hi = np.searchsorted(np.sort(pages), a, "left"), np.searchsorted(np.sort(pages), a, "right")
        target = q * len(pages)
        assert lo - 0.01 * len(pages) - 1 <= target <= hi + 0.01 * len(pages) + 1
    assert exact[("all", "unique_pages")]["n"] == 301


def test_percentile_ladder_cases(spark):
    cases = [(6.0, (1, 2, 4, 7, 10), 6), (100.0, (5, 15, 40, 90, 180), 7), (9.0, (0, 1, 3, 5, 8), 10),
             (8.0, (1, 3, 5, 7, 9), 8), (0.5, (1, 2, 3, 4, 5), 1), (3.0, (1, 3, 3, 4, 5), 3), (None, (1, 2, 3, 4, 5), 5)]
    df = spark.createDataFrame([(v, *[float(x) for x in b]) for v, b, _ in cases],
                               "v double, p10 double, p25 double, p50 double, p75 double, p90 double")
    b = {n: F.col(n) for n in ("p10", "p25", "p50", "p75", "p90")}
    got = [r[0] for r in df.select(percentiles.ladder_score(F.col("v"), b)).collect()]
    assert got == [c[2] for c in cases]


def test_rounding_is_exact_for_large_groups(spark):
    df = spark.sql("SELECT 5000000L AS a, 10000001L AS b UNION ALL SELECT 1L, 2L UNION ALL SELECT 1L, 0L")
    assert [r[0] for r in df.select(ratio_round("a", "b")).collect()] == [0, 1, None]


def test_reports_end_their_day_in_utc():
    assert end_of_day("2026-03-31").isoformat() == "2026-03-31T23:59:59.999999+00:00"


def test_register_may_hold_thousands_of_patterns(spark):
    rows = [(None, f"/section{i}/", "guide", None, None, i, None) for i in range(1000)]
    schema = "url_path string, url_pattern string, page_type string, topic_cluster string, intent_weight double, priority int, updated_at date"
    register = load_register(spark, spark.createDataFrame(rows, schema))
    ev = spark.createDataFrame([("https://a.example/section999/x", None, None)], "url string, cms_page_type string, lookup_page_type string")
    ev = ev.withColumn("lookup_topic", F.lit(None).cast("string")).withColumn("lookup_intent_weight", F.lit(None).cast("double"))
    assert taxonomy_pattern(ev, register).first()["matched_pattern"] == "/section999/"
