"""Warehouse jobs against hand-written DuckDB SQL over the same tables."""

import pytest

from trailsight.plans import jobs
from trailsight.sql import reference_sql

from compare import assert_same, duck

JOBS = {
    "hits_flatten": jobs.flatten_window,
    "taxonomy_register_load": jobs.load_site_register,
    "taxonomy_exact": jobs.exact_taxonomy,
    "taxonomy_pattern": jobs.pattern_taxonomy,
    "resolve_taxonomy": jobs.resolved_taxonomy,
    "event_weights": jobs.weighted_events,
    "signal_scores": jobs.build_signal_scores,
    "classified_sessions": jobs.build_classified_sessions,
    "state_sanity": jobs.audit_state_sanity,
    "friction_coverage": jobs.audit_friction_coverage,
    "untagged_pages": jobs.audit_untagged_pages,
    "taxonomy_health": jobs.report_taxonomy_health,
    "temporal_analysis": jobs.build_temporal_analysis,
    "combined_sessions": jobs.build_combined_sessions,
    "state_distribution": jobs.report_state_distribution,
    "conversion_by_state": jobs.report_conversion_by_state,
    "source_quality": jobs.report_source_quality,
    "confidence_distribution": jobs.report_confidence_distribution,
    "problem_view": jobs.report_problem_view,
    "kpi_scorecards": jobs.report_kpi_scorecards,
    "state_transitions": jobs.report_state_transitions,
    "source_bias_impact": jobs.audit_source_bias_impact,
    "taxonomy_coverage": jobs.audit_taxonomy_coverage,
    "topic_distribution": jobs.audit_topic_distribution,
    "metadata_coverage": jobs.audit_metadata_coverage,
    "element_weight_impact": jobs.audit_element_weight_impact,
    "automation_readiness": jobs.readiness,
    "percentile_bounds": jobs.bounds_exact,
    "eligible_hits": jobs.eligible,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, name, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), reference_sql()[name])
