"""DuckDB reference SQL for the warehouse build, used to test the Spark jobs.

``scored_sessions.sql`` defines the shared CTEs; each entry of ``FINAL_SELECTS``
is the final ``SELECT`` of one reference query over them. The tables are
registered in DuckDB as views named after the Parquet tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

FINAL_SELECTS = {
    "hits_flatten": """
        SELECT event_date, user_pseudo_id, event_name, event_time, session_id, url, engagement_time_msec,
               scroll_percent, traffic_source_group, cms_page_type, cms_page_topic, cms_intent_weight, element_role,
               element_weight FROM flat""",
    "taxonomy_register_load": "SELECT * FROM reg",
    "taxonomy_exact": """
        SELECT user_pseudo_id, session_id, event_name, event_time, url, path, lookup_page_type, lookup_topic,
               lookup_intent_weight FROM exact""",
    "taxonomy_pattern": """
        SELECT user_pseudo_id, session_id, event_name, event_time, url, path, lookup_page_type, lookup_topic,
               lookup_intent_weight, matched_pattern FROM looked""",
    "resolve_taxonomy": """
        SELECT user_pseudo_id, session_id, event_name, event_time, url, page_type, topic_cluster, intent_weight,
               tag_origin FROM resolved""",
    "event_weights": """
        SELECT user_pseudo_id, session_id, event_name, event_time, url, effective_weight,
               CAST(contribution AS DOUBLE) AS contribution FROM weighted""",
    "signal_scores": "SELECT * FROM signal_scores",
    "classified_sessions": "SELECT * FROM classified_sessions",
    "state_sanity": """
        SELECT state, count(*) AS sessions,
               (2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0 AS pct,
               (2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0 > 60 AS collapsed
        FROM classified_sessions GROUP BY state""",
    "friction_coverage": """
        SELECT friction_level, count(*) AS sessions,
               (2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0 AS pct
        FROM (SELECT CASE WHEN rage_clicks >= 3 OR dead_clicks >= 2 OR form_errors >= 2 OR high_layout_shifts > 0
                          THEN 'friction'
                          WHEN rage_clicks > 0 OR dead_clicks > 0 OR form_errors > 0 OR high_layout_shifts > 0
                          THEN 'below_threshold' ELSE 'none' END AS friction_level FROM signal_scores)
        GROUP BY friction_level""",
    "untagged_pages": """
        SELECT path, cms_page_topic, cms_page_type, count(*) AS views,
               CASE WHEN (cms_page_topic IS NULL OR cms_page_topic = 'General') AND count(*) >= 100 THEN 'urgent'
                    WHEN cms_page_topic IS NULL OR cms_page_topic = 'General' THEN 'untagged'
                    ELSE 'tagged' END AS status
        FROM ev WHERE event_name = 'page_view' GROUP BY path, cms_page_topic, cms_page_type""",
    "taxonomy_health": """
        SELECT count(*) AS total_pages, count(*) FILTER (WHERE tagged) AS tagged_pages,
               sum(views) AS total_views, coalesce(sum(views) FILTER (WHERE tagged), 0) AS tagged_views,
               (2000 * count(*) FILTER (WHERE tagged) + count(*)) // (2 * count(*)) / 10.0 AS page_coverage_pct,
               (2000 * coalesce(sum(views) FILTER (WHERE tagged), 0) + sum(views)) // (2 * sum(views)) / 10.0
                 AS view_coverage_pct,
               count(*) FILTER (WHERE NOT tagged AND views >= 100) AS busy_untagged_pages
        FROM (SELECT path, cms_page_topic, count(*) AS views,
                     cms_page_topic IS NOT NULL AND cms_page_topic <> 'General' AS tagged
              FROM ev WHERE event_name = 'page_view' GROUP BY path, cms_page_topic)""",
}

def _pct(num: str, den: str) -> str:
    """100 * num / den rounded half up to 1 decimal, in integer arithmetic (NULL on 0)."""
    return f"CASE WHEN ({den}) > 0 THEN (2000 * ({num}) + ({den})) // (2 * ({den})) / 10.0 END"


def _avg(x: str, scale: int = 1) -> str:
    """Mean of a non-negative integer expression rounded half up to ``scale`` decimals."""
    f = 10 ** scale
    return (f"CASE WHEN count({x}) > 0 THEN (2 * {f} * sum({x}) + count({x})) // (2 * count({x})) / {float(f)} END")


REPORT_SELECTS = {
    "temporal_analysis": "SELECT * FROM temporal_analysis",
    "combined_sessions": """
        SELECT user_pseudo_id, session_id, session_date, traffic_source_group, state, confidence_score,
               effective_state, effective_phase, effective_confidence, effective_band, conversions FROM comb""",
    "state_distribution": f"""
        SELECT session_date, effective_state AS state, effective_phase AS phase, effective_band AS band,
               traffic_source_group, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
               {_avg("confidence_score")} AS avg_confidence, {_avg("breadth_score")} AS avg_breadth,
               {_avg("depth_score")} AS avg_depth, {_avg("progression_score")} AS avg_progression,
               {_avg("clustering_score")} AS avg_clustering,
               {_pct("count(*)", "sum(count(*)) OVER (PARTITION BY session_date)")} AS pct_of_day
        FROM comb GROUP BY session_date, effective_state, effective_phase, effective_band, traffic_source_group""",
    "conversion_by_state": f"""
        SELECT effective_state AS state, effective_phase AS phase, effective_band AS band, traffic_source_group,
               count(*) AS sessions, {_pct("count(*) FILTER (WHERE conversions > 0)", "count(*)")} AS conversion_rate,
               {_avg("CASE WHEN conversions > 0 THEN depth_score END")} AS avg_depth_converted,
               {_avg("CASE WHEN conversions = 0 THEN depth_score END")} AS avg_depth_not_converted,
               {_avg("CASE WHEN conversions > 0 THEN confidence_score END")} AS avg_confidence_converted
        FROM comb GROUP BY ALL HAVING count(*) >= 30""",
    "source_quality": f"""
        SELECT traffic_source_group, effective_state AS state, effective_band AS band, count(*) AS sessions,
               {_pct("count(*)", "sum(count(*)) OVER (PARTITION BY traffic_source_group)")} AS pct_of_source,
               CASE WHEN effective_state = 'Mismatch' THEN 100.0 ELSE 0.0 END AS mismatch_rate_in_group,
               {_pct("sum(CASE WHEN effective_state = 'Mismatch' THEN count(*) ELSE 0 END) OVER "
                     "(PARTITION BY traffic_source_group)",
                     "sum(count(*)) OVER (PARTITION BY traffic_source_group)")} AS source_mismatch_rate,
               {_avg("effective_confidence")} AS avg_confidence
        FROM comb GROUP BY traffic_source_group, effective_state, effective_band""",
    "confidence_distribution": f"""
        SELECT effective_state AS state, effective_band AS band, effective_confidence AS confidence,
               count(*) AS sessions, {_pct("count(*)", "sum(count(*)) OVER (PARTITION BY effective_state)")}
                 AS pct_of_state,
               {_avg("breadth_score")} AS avg_breadth, {_avg("depth_score")} AS avg_depth,
               {_avg("progression_score")} AS avg_progression, {_avg("clustering_score")} AS avg_clustering
        FROM comb GROUP BY effective_state, effective_band, effective_confidence""",
    "problem_view": f"""
        SELECT CASE WHEN effective_state IN ('Mismatch', 'Scanner') THEN 'low engagement'
                    WHEN effective_state IN ('Explorer', 'Stalled', 'Stalled (Friction)') THEN 'weak progression'
                    WHEN effective_state IN ('Comparator', 'Evaluator', 'Hesitant') THEN 'weak conversion'
                    WHEN effective_state = 'Returning Evaluator' THEN 'repeat visits without action'
                    WHEN effective_state = 'Engaged' THEN 'converted' ELSE 'other' END AS business_problem,
               effective_state AS state, effective_phase AS phase, count(*) AS sessions,
               count(DISTINCT user_pseudo_id) AS users, {_avg("effective_confidence")} AS avg_confidence,
               count(*) FILTER (WHERE conversions > 0) AS conversions,
               {_pct("count(*) FILTER (WHERE conversions > 0)", "count(*)")} AS conversion_rate
        FROM comb GROUP BY ALL""",
    "kpi_scorecards": f"""
        SELECT session_date, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
               {_avg("effective_confidence")} AS avg_confidence,
               {_pct("count(*) FILTER (WHERE effective_state = 'Mismatch')", "count(*)")} AS mismatch_rate,
               {_pct("count(*) FILTER (WHERE effective_phase IN ('evaluation', 'retention'))", "count(*)")}
                 AS evaluator_plus_rate,
               {_pct("count(*) FILTER (WHERE effective_band = 'low')", "count(*)")} AS low_confidence_rate,
               {_pct("count(*) FILTER (WHERE effective_phase = 'acquisition')", "count(*)")} AS acquisition_pct,
               {_pct("count(*) FILTER (WHERE effective_phase = 'evaluation')", "count(*)")} AS evaluation_pct,
               {_pct("count(*) FILTER (WHERE effective_phase = 'retention')", "count(*)")} AS retention_pct
        FROM comb GROUP BY ROLLUP (session_date)""",
    "state_transitions": f"""
        SELECT from_state, to_state, transitions, users, avg_confidence,
               {_pct("transitions", "sum(transitions) OVER (PARTITION BY from_state)")} AS pct_of_origin
        FROM (SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT user_pseudo_id) AS users,
                     {_avg("conf")} AS avg_confidence
              FROM (SELECT user_pseudo_id, effective_state AS to_state, effective_confidence AS conf,
                           lag(effective_state) OVER (PARTITION BY user_pseudo_id ORDER BY session_start, session_id)
                             AS from_state FROM comb)
              WHERE from_state IS NOT NULL AND from_state <> to_state
              GROUP BY from_state, to_state HAVING count(*) >= 5)""",
    "source_bias_impact": f"""
        SELECT traffic_source_group, count(*) AS sessions,
               {_avg("least(10, greatest(0, CAST(round(raw_progression_sum) AS BIGINT)))", 2)} AS avg_unbiased,
               {_avg("progression_score", 2)} AS avg_biased
        FROM signal_scores GROUP BY traffic_source_group""",
    "taxonomy_coverage": f"""
        SELECT count(*) AS total_pages, count(*) FILTER (WHERE status = 'tagged') AS tagged_pages,
               coalesce(sum(views), 0) AS total_views, coalesce(sum(views) FILTER (WHERE status = 'tagged'), 0)
                 AS tagged_views,
               {_pct("count(*) FILTER (WHERE status = 'tagged')", "count(*)")} AS page_coverage_pct,
               {_pct("coalesce(sum(views) FILTER (WHERE status = 'tagged'), 0)", "coalesce(sum(views), 0)")}
                 AS view_coverage_pct
        FROM (SELECT path, cms_page_topic, cms_page_type, count(*) AS views,
                     CASE WHEN cms_page_topic IS NULL OR cms_page_topic = 'General' THEN 'untagged'
                          ELSE 'tagged' END AS status
              FROM ev WHERE event_name = 'page_view' GROUP BY path, cms_page_topic, cms_page_type)""",
    "topic_distribution": f"""
        SELECT cms_page_topic, count(DISTINCT path) AS pages, count(*) AS views,
               {_pct("count(*)", "sum(count(*)) OVER ()")} AS view_share_pct
        FROM ev WHERE event_name = 'page_view' GROUP BY cms_page_topic""",
    "metadata_coverage": f"""
        SELECT tag_origin, count(*) AS views, {_pct("count(*)", "sum(count(*)) OVER ()")} AS pct
        FROM resolved WHERE event_name = 'page_view' AND event_date BETWEEN DATE '2026-03-24' AND DATE '2026-03-31'
        GROUP BY tag_origin""",
    "element_weight_impact": f"""
        SELECT coalesce(u.uses, false) AS uses_element_metadata, count(*) AS sessions,
               {_avg("c.progression_score")} AS avg_progression, {_avg("c.depth_score")} AS avg_depth,
               {_avg("c.confidence_score")} AS avg_confidence
        FROM classified_sessions c LEFT JOIN (
          SELECT user_pseudo_id, session_id, bool_or(element_weight IS NOT NULL OR element_role IS NOT NULL) AS uses
          FROM flat WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL) u
        USING (user_pseudo_id, session_id) GROUP BY ALL""",
    "automation_readiness": f"""
        SELECT month, sessions,
               CASE WHEN sessions < 100 THEN 'insufficient' WHEN sessions < 500 THEN 'low_confidence_only'
                    WHEN sessions < 1000 THEN 'medium' WHEN sessions < 2000 THEN 'temporal_states'
                    ELSE 'automation' END AS tier,
               {_pct("conf", "sessions")} AS confident_pct, {_pct("ident", "sessions")} AS identified_pct,
               sessions >= 2000 AND {_pct("conf", "sessions")} >= 30 AS ready
        FROM (SELECT date_trunc('month', session_date)::DATE AS month, count(*) AS sessions,
                     count(*) FILTER (WHERE confidence_band IN ('medium', 'high')) AS conf,
                     count(*) FILTER (WHERE n_user > 1) AS ident
              FROM (SELECT *, count(*) OVER (PARTITION BY user_pseudo_id) AS n_user FROM classified_sessions)
              GROUP BY 1)""",
    "percentile_bounds": """
        SELECT segment, metric, count(v) AS n, quantile_cont(v, 0.10) AS p10, quantile_cont(v, 0.25) AS p25,
               quantile_cont(v, 0.50) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.90) AS p90,
               quantile_cont(v, 0.95) AS p95
        FROM (SELECT seg AS segment, m.metric AS metric, m.v AS v FROM signal_scores s,
                     unnest([{'metric': 'unique_pages', 'v': unique_pages::DOUBLE},
                             {'metric': 'engagement_time_seconds', 'v': engagement_time_seconds::DOUBLE},
                             {'metric': 'raw_progression_sum', 'v': raw_progression_sum::DOUBLE},
                             {'metric': 'dominant_topic_share_x10', 'v': dominant_topic_share * 10}]) AS t(m),
                     unnest(['all', s.traffic_source_group]) AS u(seg)
              WHERE m.v IS NOT NULL)
        GROUP BY segment, metric""",
    "eligible_hits": """
        SELECT event_date, user_pseudo_id, event_name, event_time, session_id, url, engagement_time_msec,
               scroll_percent, traffic_source_group, cms_page_type, cms_page_topic, cms_intent_weight, element_role,
               element_weight
        FROM flat
        WHERE coalesce(lower(analytics_storage) <> 'no', true)
          AND (user_pseudo_id IS NULL OR user_pseudo_id NOT IN (SELECT user_pseudo_id FROM exclusions
                                                             WHERE user_pseudo_id IS NOT NULL))""",
}


def shared_ctes() -> str:
    return (_HERE / "scored_sessions.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Complete DuckDB queries, one per job name."""
    prefix = shared_ctes()
    selects = {**FINAL_SELECTS, **REPORT_SELECTS}
    return {name: prefix + "\n" + select for name, select in selects.items()}
