"""Stored tables, the builds that write them and the daily upserts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from trailsight.plans import builds
from trailsight.plans.jobs import Site

TABLES = ("signal_scores", "classified_sessions", "temporal_analysis")


def rows(df) -> Counter:
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_detected_friction_changes_only_friction_counts(spark):
    # made-up detections: one is among the hits already, one belongs to a session without scores
    counts = "rage_clicks long, dead_clicks long, form_errors long, high_layout_shifts long"
    signals = spark.createDataFrame([("u", 1, 5, 1, 0, 0, 0), ("v", 2, 6, 0, 0, 0, 0)], f"user_pseudo_id string, session_id long, unique_pages int, {counts}")
    schema = "user_pseudo_id string, session_id long, event_name string, event_time long"
    hits = spark.createDataFrame([("u", 1, "rage_click", 10), ("u", 1, "rage_click", 10), ("u", 1, "page_view", 11)], schema)
    found = spark.createDataFrame([("u", 1, "rage_click", 10), ("u", 1, "rage_click", 12), ("u", 1, "form_error", 12), ("w", 3, "dead_click", 1)], schema)
    out = builds.add_detected_friction(signals, found, hits)
    assert sorted(map(tuple, out.collect())) == [("u", 1, 5, 2, 0, 1, 0), ("v", 2, 6, 0, 0, 0, 0)]
