-- DuckDB reference for the warehouse build over the tables `hits` and `taxonomy_register`:
-- flat events of the 2026-03-01..2026-03-31 shards, the normalised register, resolved tags,
-- weights, per-session metrics and the four scores. Other reference queries select from
-- the CTEs defined here (`flat`, `reg`, `resolved`, `weighted`, `signal_scores`, `classified`).
WITH params AS (
  SELECT event_date, user_pseudo_id, event_name, event_timestamp, privacy_info,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1] AS p_sid,
         list_filter(event_params, lambda p: p.key = 'page_location')[1] AS p_url,
         list_filter(event_params, lambda p: p.key = 'page_referrer')[1] AS p_ref,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1] AS p_eng,
         list_filter(event_params, lambda p: p.key = 'percent_scrolled')[1] AS p_scroll,
         list_filter(event_params, lambda p: p.key = 'traffic_source_group')[1] AS p_src,
         list_filter(event_params, lambda p: p.key = 'page_type')[1] AS p_type,
         list_filter(event_params, lambda p: p.key = 'page_topic')[1] AS p_topic,
         list_filter(event_params, lambda p: p.key = 'intent_weight')[1] AS p_iw,
         list_filter(event_params, lambda p: p.key = 'element_role')[1] AS p_role,
         list_filter(event_params, lambda p: p.key = 'element_weight')[1] AS p_ew
  FROM hits
  WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
),
flat AS (
  SELECT event_date, user_pseudo_id, event_name,
         make_timestamp(event_timestamp) AS event_time,
         p_sid.value.int_value AS session_id,
         p_url.value.string_value AS url,
         p_eng.value.int_value AS engagement_time_msec,
         p_scroll.value.int_value AS scroll_percent,
         coalesce(p_src.value.string_value, 'unknown') AS traffic_source_group,
         p_type.value.string_value AS cms_page_type,
         p_topic.value.string_value AS cms_page_topic,
         coalesce(p_iw.value.float_value, p_iw.value.int_value::DOUBLE, p_iw.value.double_value) AS cms_intent_weight,
         p_role.value.string_value AS element_role,
         coalesce(p_ew.value.float_value, p_ew.value.int_value::DOUBLE, p_ew.value.double_value) AS element_weight,
         p_ref.value.string_value AS page_referrer,
         privacy_info.analytics_storage AS analytics_storage
  FROM params
),
reg_raw AS (
  SELECT CASE WHEN url_path IS NOT NULL THEN 'path' ELSE 'pattern' END AS kind,
         CASE WHEN url_path IS NOT NULL THEN url_path
              WHEN contains(url_pattern, '*') THEN array_to_string(list_transform(string_split(url_pattern, '*'),
                   lambda s: CASE WHEN s = '' THEN '' ELSE '\Q' || replace(s, '\E', '\E\\E\Q') || '\E' END), '.*')
              ELSE url_pattern END AS match,
         nullif(lower(trim(page_type)), '') AS page_type,
         nullif(lower(trim(topic_cluster)), '') AS topic_cluster,
         intent_weight::DOUBLE AS intent_weight, priority::INTEGER AS priority, updated_at
  FROM taxonomy_register
  WHERE url_path IS NOT NULL OR url_pattern IS NOT NULL
),
reg AS (
  SELECT kind, match, page_type, topic_cluster, intent_weight, priority, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, match ORDER BY priority ASC NULLS LAST,
             updated_at DESC NULLS LAST, page_type ASC NULLS LAST, topic_cluster ASC NULLS LAST,
             intent_weight ASC NULLS LAST) AS rn
    FROM reg_raw WHERE kind = 'path' OR try(regexp_matches('', match)) IS NOT NULL)
  WHERE rn = 1
),
ev AS (
  SELECT row_number() OVER () AS eid, f.*,
         CASE WHEN url IS NOT NULL THEN nullif(regexp_extract(url, '(?s)^https?://[^/]+(/.*)$', 1), '') END AS path
  FROM flat f
),
exact AS (
  SELECT e.*, r.page_type AS lookup_page_type, r.topic_cluster AS lookup_topic,
         r.intent_weight AS lookup_intent_weight
  FROM ev e LEFT JOIN reg r ON r.kind = 'path' AND e.cms_page_type IS NULL AND e.path = r.match
),
pattern_win AS (
  SELECT eid, match, page_type, topic_cluster, intent_weight FROM (
    SELECT x.eid, r.match, r.page_type, r.topic_cluster, r.intent_weight,
           row_number() OVER (PARTITION BY x.eid ORDER BY r.priority ASC NULLS LAST, length(r.match) DESC,
                              r.match ASC) AS rn
    FROM exact x JOIN reg r ON r.kind = 'pattern' AND regexp_matches(x.url, r.match)
    WHERE x.cms_page_type IS NULL AND x.lookup_page_type IS NULL)
  WHERE rn = 1
),
looked AS (
  SELECT x.* EXCLUDE (lookup_page_type, lookup_topic, lookup_intent_weight),
         CASE WHEN w.eid IS NOT NULL THEN w.page_type ELSE x.lookup_page_type END AS lookup_page_type,
         CASE WHEN w.eid IS NOT NULL THEN w.topic_cluster ELSE x.lookup_topic END AS lookup_topic,
         CASE WHEN w.eid IS NOT NULL THEN w.intent_weight ELSE x.lookup_intent_weight END AS lookup_intent_weight,
         w.match AS matched_pattern
  FROM exact x LEFT JOIN pattern_win w ON w.eid = x.eid
),
resolved AS (
  SELECT *,
         coalesce(cms_page_type, lookup_page_type, 'Unknown') AS page_type,
         coalesce(cms_page_topic, lookup_topic, 'General') AS topic_cluster,
         coalesce(cms_intent_weight, lookup_intent_weight, 0.5) AS intent_weight,
         CASE WHEN cms_page_type IS NOT NULL THEN 'cms' WHEN lookup_page_type IS NOT NULL THEN 'register'
              ELSE 'default' END AS tag_origin
  FROM looked
),
weighted AS (
  SELECT *,
         coalesce(try_cast(effective_weight AS DECIMAL(20,9)), 0::DECIMAL(20,9)) * CAST(CASE event_name
           WHEN 'cta_click' THEN 1.0 WHEN 'form_start' THEN 1.5 WHEN 'booking_click' THEN 1.5
           WHEN 'form_submit' THEN 2.0 WHEN 'conversion_complete' THEN 2.0 ELSE 0 END AS DECIMAL(4,2)) AS contribution
  FROM (SELECT *, coalesce(element_weight, CASE element_role WHEN 'progression' THEN 2.0 WHEN 'tool_use' THEN 0.8
                 WHEN 'depth' THEN 0.5 WHEN 'navigation' THEN 0.3 WHEN 'social' THEN 0.3 END,
                 intent_weight) AS effective_weight FROM resolved)
),
keyed AS (
  SELECT * FROM weighted WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
),
pv AS (
  SELECT user_pseudo_id, session_id, topic_cluster,
         lag(topic_cluster) OVER (PARTITION BY user_pseudo_id, session_id
                                  ORDER BY event_time ASC NULLS FIRST, url ASC NULLS FIRST,
                                           topic_cluster ASC NULLS FIRST) AS prev_topic,
         count(*) OVER (PARTITION BY user_pseudo_id, session_id, topic_cluster) AS cluster_views,
         count(*) OVER (PARTITION BY user_pseudo_id, session_id) AS total_views
  FROM keyed WHERE event_name = 'page_view'
),
cm AS (
  SELECT user_pseudo_id, session_id, max(cluster_views) AS top_views, max(total_views) AS total_page_views,
         count(*) FILTER (WHERE prev_topic IS NOT NULL AND topic_cluster <> prev_topic) AS topic_switch_count
  FROM pv GROUP BY user_pseudo_id, session_id
),
sm AS (
  SELECT user_pseudo_id, session_id, min(event_time) AS session_start,
         min({'t': event_time, 's': traffic_source_group}).s AS traffic_source_group,
         count(DISTINCT url) FILTER (WHERE event_name = 'page_view') AS unique_pages,
         count(DISTINCT page_type) FILTER (WHERE event_name = 'page_view') AS unique_page_types,
         count(DISTINCT topic_cluster) FILTER (WHERE event_name = 'page_view') AS unique_topics,
         coalesce(sum(engagement_time_msec), 0) / 1000.0 AS engagement_time_seconds,
         avg(scroll_percent) AS avg_scroll_percent,
         count(*) FILTER (WHERE event_name IN ('resource_download', 'video_start')) AS deep_engagement_events,
         CAST(sum(contribution) AS DECIMAL(38,9)) AS raw_progression_sum,
         count(*) FILTER (WHERE event_name = 'form_start') AS form_starts,
         count(*) FILTER (WHERE event_name = 'form_submit') AS form_submits,
         count(*) FILTER (WHERE event_name = 'conversion_complete') AS conversions,
         count(*) FILTER (WHERE event_name = 'rage_click') AS rage_clicks,
         count(*) FILTER (WHERE event_name = 'dead_click') AS dead_clicks,
         count(*) FILTER (WHERE event_name = 'form_error') AS form_errors,
         count(*) FILTER (WHERE event_name = 'high_layout_shift') AS high_layout_shifts
  FROM keyed GROUP BY user_pseudo_id, session_id
),
metrics AS (
  SELECT sm.*, cm.top_views, cm.total_page_views, cm.topic_switch_count,
         CASE WHEN cm.total_page_views < 4 THEN 0 ELSE least(cm.topic_switch_count, 5) END AS penalty,
         least(greatest(cm.top_views - 2, 0), 3) AS bonus
  FROM sm JOIN cm USING (user_pseudo_id, session_id)
),
signal_scores AS (
  SELECT user_pseudo_id, session_id, session_start, CAST(session_start AS DATE) AS session_date,
         traffic_source_group,
         CASE WHEN unique_pages <= 1 THEN 1 WHEN unique_pages <= 3 AND unique_page_types <= 2 THEN 3
              WHEN unique_pages <= 5 THEN 5 WHEN unique_pages <= 8 AND unique_page_types >= 3 THEN 7
              WHEN unique_pages <= 8 THEN 5 ELSE 9 END AS breadth_score,
         least(10, greatest(0,
           CASE WHEN engagement_time_seconds <= 10 THEN 1 WHEN engagement_time_seconds <= 30 THEN 3
                WHEN engagement_time_seconds <= 90 THEN 5 WHEN engagement_time_seconds <= 180 THEN 7 ELSE 9 END
           + CASE WHEN coalesce(avg_scroll_percent, 0) >= 75 THEN 1 ELSE 0 END
           + CASE WHEN deep_engagement_events > 0 THEN 1 ELSE 0 END
           + CASE WHEN traffic_source_group = 'referral' THEN 1 ELSE 0 END)) AS depth_score,
         least(10, greatest(0, CAST(round(coalesce(raw_progression_sum, 0)) AS BIGINT)
           + CASE traffic_source_group WHEN 'direct' THEN 1 WHEN 'paid_search' THEN 1
                                       WHEN 'social_media' THEN -1 ELSE 0 END)) AS progression_score,
         CASE WHEN 10 * top_views - (penalty - bonus) * total_page_views <= 0 THEN 0
              WHEN 10 * top_views - (penalty - bonus) * total_page_views >= 10 * total_page_views THEN 10
              ELSE (2 * (10 * top_views - (penalty - bonus) * total_page_views) + total_page_views)
                   // (2 * total_page_views) END AS clustering_score,
         unique_pages, unique_page_types, unique_topics, engagement_time_seconds, avg_scroll_percent,
         deep_engagement_events, top_views / total_page_views AS dominant_topic_share, topic_switch_count,
         total_page_views, top_views - 1 AS repeat_cluster_visits, raw_progression_sum, form_starts, form_submits,
         conversions, rage_clicks, dead_clicks, form_errors, high_layout_shifts
  FROM metrics
),
classified AS (
  SELECT s.*,
         CASE WHEN progression_score >= 8 THEN 'Engaged'
              WHEN progression_score >= 6 AND depth_score >= 4 AND conversions = 0 THEN 'Hesitant'
              WHEN breadth_score BETWEEN 2 AND 4 AND depth_score >= 7 AND clustering_score >= 7
                   AND progression_score >= 6 THEN 'Focused Evaluator'
              WHEN depth_score >= 6 AND clustering_score >= 5 AND progression_score BETWEEN 4 AND 6 THEN 'Evaluator'
              WHEN breadth_score BETWEEN 4 AND 7 AND depth_score BETWEEN 3 AND 5 AND clustering_score >= 5
                   AND progression_score BETWEEN 3 AND 5 THEN 'Comparator'
              WHEN breadth_score BETWEEN 3 AND 6 AND depth_score BETWEEN 4 AND 6 AND progression_score <= 3
                   AND (rage_clicks >= 3 OR dead_clicks >= 2 OR form_errors >= 2 OR high_layout_shifts > 0)
                   THEN 'Stalled (Friction)'
              WHEN breadth_score BETWEEN 3 AND 6 AND depth_score BETWEEN 4 AND 6 AND progression_score <= 3
                   THEN 'Stalled'
              WHEN breadth_score >= 6 AND depth_score <= 3 AND clustering_score <= 3 THEN 'Scanner'
              WHEN breadth_score BETWEEN 4 AND 7 AND depth_score BETWEEN 3 AND 6 THEN 'Explorer'
              WHEN breadth_score <= 2 AND depth_score <= 2 AND progression_score = 0 THEN 'Mismatch'
              ELSE 'Unclassified' END AS state,
         CASE WHEN progression_score >= 8 THEN 'retention'
              WHEN progression_score >= 6 AND conversions = 0 THEN 'evaluation'
              WHEN breadth_score BETWEEN 2 AND 4 AND depth_score >= 7 THEN 'evaluation'
              WHEN depth_score >= 6 AND clustering_score >= 5 THEN 'evaluation'
              WHEN breadth_score BETWEEN 4 AND 7 AND clustering_score >= 5 THEN 'evaluation'
              WHEN breadth_score BETWEEN 3 AND 6 AND depth_score BETWEEN 4 AND 6 THEN 'evaluation'
              ELSE 'acquisition' END AS lifecycle_phase,
         (CASE WHEN unique_pages > 0 THEN 1 ELSE 0 END + CASE WHEN coalesce(avg_scroll_percent, 0) > 0 THEN 1 ELSE 0 END
          + CASE WHEN form_starts > 0 THEN 1 ELSE 0 END + CASE WHEN form_submits > 0 THEN 1 ELSE 0 END
          + CASE WHEN deep_engagement_events > 0 THEN 1 ELSE 0 END + CASE WHEN conversions > 0 THEN 1 ELSE 0 END)
           AS n_signals
  FROM signal_scores s
),
classified_sessions AS (
  SELECT user_pseudo_id, session_id, session_start, session_date, traffic_source_group, state, lifecycle_phase,
         least(10, f_signal_count + f_signal_strength + f_state_clarity + f_session_depth) AS confidence_score,
         CASE WHEN least(10, f_signal_count + f_signal_strength + f_state_clarity + f_session_depth) <= 3 THEN 'low'
              WHEN least(10, f_signal_count + f_signal_strength + f_state_clarity + f_session_depth) <= 6
                THEN 'medium' ELSE 'high' END AS confidence_band,
         breadth_score, depth_score, progression_score, clustering_score, f_signal_count, f_signal_strength,
         f_state_clarity, f_session_depth, 0 AS f_temporal_consistency, unique_pages, unique_page_types,
         engagement_time_seconds, form_starts, form_submits, conversions
  FROM (SELECT *,
          CASE WHEN n_signals >= 5 THEN 2 WHEN n_signals >= 3 THEN 1 ELSE 0 END AS f_signal_count,
          CASE WHEN form_starts > 0 OR form_submits > 0 OR conversions > 0 THEN 2
               WHEN raw_progression_sum > 0 AND form_starts = 0 THEN 1 ELSE 0 END AS f_signal_strength,
          CASE WHEN state <> 'Unclassified' AND progression_score >= 8 THEN 2
               WHEN state <> 'Unclassified' THEN 1 ELSE 0 END AS f_state_clarity,
          CASE WHEN engagement_time_seconds > 120 AND unique_pages >= 5 THEN 2
               WHEN engagement_time_seconds >= 30 AND unique_pages >= 3 THEN 1 ELSE 0 END AS f_session_depth
        FROM classified)
),
-- Per-user snapshot as of 2026-03-31 (now = end of that day), then sessions joined to it.
tsess AS (
  SELECT * FROM classified_sessions WHERE session_start <= TIMESTAMP '2026-03-31 23:59:59.999999'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY session_start DESC, session_id DESC) AS rk
  FROM tsess
),
date_gaps AS (
  SELECT user_pseudo_id, max(gap) AS max_gap FROM (
    SELECT user_pseudo_id, d - lag(d) OVER (PARTITION BY user_pseudo_id ORDER BY d) AS gap
    FROM (SELECT DISTINCT user_pseudo_id, CAST(session_start AS DATE) AS d FROM tsess))
  GROUP BY user_pseudo_id
),
tm AS (
  SELECT user_pseudo_id, count(*) AS total_sessions,
         count(*) FILTER (WHERE session_start >= TIMESTAMP '2026-03-24 23:59:59.999999') AS sessions_7d,
         count(*) FILTER (WHERE session_start >= TIMESTAMP '2026-03-01 23:59:59.999999') AS sessions_30d,
         DATE '2026-03-31' - CAST(max(session_start) AS DATE) AS days_since_last_session,
         max(CASE WHEN rk = 1 THEN state END) AS latest_state,
         max(CASE WHEN rk = 1 THEN breadth_score END) AS latest_breadth,
         max(CASE WHEN rk = 1 THEN depth_score END) AS latest_depth,
         max(CASE WHEN rk = 1 THEN progression_score END) AS latest_progression,
         max(CASE WHEN rk = 1 THEN clustering_score END) AS latest_clustering,
         max(CASE WHEN rk = 1 THEN traffic_source_group END) AS traffic_source_group,
         max(CASE WHEN rk = 2 THEN progression_score END) AS pp, max(CASE WHEN rk = 2 THEN depth_score END) AS pd,
         max(CASE WHEN rk = 3 THEN progression_score END) AS tp, max(CASE WHEN rk = 3 THEN depth_score END) AS td,
         max(CASE WHEN conversions > 0 THEN 1 ELSE 0 END) AS has_conversion,
         count(*) FILTER (WHERE state = 'Hesitant' AND session_start >= TIMESTAMP '2026-03-17 23:59:59.999999')
           AS hesitant_sessions_14d,
         count(*) FILTER (WHERE state IN ('Stalled', 'Stalled (Friction)')
                          AND session_start >= TIMESTAMP '2026-03-01 23:59:59.999999') AS stalled_sessions_30d
  FROM ranked GROUP BY user_pseudo_id
),
trended AS (
  SELECT tm.*, CASE WHEN total_sessions > 1 THEN coalesce(g.max_gap, 0) END AS max_session_gap_days,
         CASE WHEN total_sessions < 2 THEN 'insufficient'
              WHEN latest_progression >= coalesce(pp, latest_progression) AND latest_depth >= coalesce(pd, latest_depth)
                   AND coalesce(pp, latest_progression) >= coalesce(tp, pp, latest_progression)
                   AND coalesce(pd, latest_depth) >= coalesce(td, pd, latest_depth) THEN 'reinforcing'
              WHEN latest_progression >= coalesce(pp, latest_progression)
                   OR latest_depth >= coalesce(pd, latest_depth) THEN 'increasing'
              WHEN latest_progression < coalesce(pp, latest_progression) THEN 'decaying'
              ELSE 'consistent' END AS trend_direction
  FROM tm LEFT JOIN date_gaps g USING (user_pseudo_id)
),
temporal_analysis AS (
  SELECT user_pseudo_id, total_sessions, sessions_7d, sessions_30d, days_since_last_session, max_session_gap_days,
         latest_state, latest_breadth, latest_depth, latest_progression, latest_clustering, traffic_source_group,
         trend_direction,
         CASE WHEN days_since_last_session <= 2 THEN 'highly_recent' WHEN days_since_last_session <= 7
              THEN 'active_consideration' WHEN days_since_last_session <= 30 THEN 'delayed_return'
              ELSE 'dormant' END AS recency_band,
         has_conversion, hesitant_sessions_14d, stalled_sessions_30d,
         CASE WHEN max_session_gap_days >= 30 AND days_since_last_session <= 7 AND latest_clustering >= 5
                   AND latest_progression >= 4 THEN 'Re-engaged Prospect'
              WHEN (sessions_7d >= 2 OR sessions_30d >= 3) AND trend_direction IN ('increasing', 'reinforcing')
                   AND has_conversion = 0 THEN 'Returning Evaluator'
              WHEN hesitant_sessions_14d >= 2 THEN 'Persistent Hesitation'
              WHEN stalled_sessions_30d >= 3 AND trend_direction NOT IN ('increasing', 'reinforcing')
                   THEN 'Chronic Stall' END AS temporal_state,
         CASE WHEN has_conversion = 1 THEN 'retention'
              WHEN (sessions_7d >= 2 OR sessions_30d >= 3) AND has_conversion = 0 THEN 'retention'
              WHEN latest_state IN ('Comparator', 'Evaluator', 'Focused Evaluator', 'Hesitant', 'Stalled',
                                    'Stalled (Friction)') THEN 'evaluation'
              ELSE 'acquisition' END AS temporal_lifecycle_phase,
         CASE WHEN total_sessions = 1 AND latest_progression >= 6 THEN 'high'
              WHEN total_sessions <= 3 AND trend_direction IN ('increasing', 'reinforcing') THEN 'medium'
              ELSE 'low' END AS velocity,
         CASE WHEN (sessions_7d >= 3 OR sessions_30d >= 3) AND trend_direction = 'reinforcing' THEN 2
              WHEN sessions_7d >= 2 AND trend_direction IN ('consistent', 'reinforcing') THEN 1
              ELSE 0 END AS temporal_confidence_bonus
  FROM trended
),
comb AS (
  SELECT c.*, coalesce(t.temporal_state, c.state) AS effective_state,
         coalesce(t.temporal_lifecycle_phase, c.lifecycle_phase) AS effective_phase,
         least(c.confidence_score + coalesce(t.temporal_confidence_bonus, 0), 10) AS effective_confidence,
         CASE WHEN least(c.confidence_score + coalesce(t.temporal_confidence_bonus, 0), 10) <= 3 THEN 'low'
              WHEN least(c.confidence_score + coalesce(t.temporal_confidence_bonus, 0), 10) <= 6 THEN 'medium'
              ELSE 'high' END AS effective_band
  FROM classified_sessions c LEFT JOIN temporal_analysis t USING (user_pseudo_id)
)
