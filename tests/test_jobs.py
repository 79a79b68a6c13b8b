"""How jobs share the tables they write."""

from pyspark.sql import functions as F

from trailsight.plans import jobs


def test_visitor_confidence_scores_hits_once(spark, sf0001, monkeypatch):
    used, context_base = [], jobs.temporal.context_base
    monkeypatch.setattr(jobs.temporal, "context_base", lambda sess, rules: used.append(sess) or context_base(sess, rules))
    jobs.confidence_of_visitors(spark, sf0001)
    files = used[0].inputFiles()
    assert files and all("session_evidence" in f for f in files)


def test_hits_of_one_row_group_are_dealt_to_many_tasks(spark, sf0001):
    own = spark.newSession()
    site = jobs.Site(own, sf0001)
    own.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or so few hits are joined again
    resolved = site.resolved()
    assert resolved.select(F.spark_partition_id().alias("task")).distinct().count() > 50
    assert resolved.count() == site.window_hits().count()
