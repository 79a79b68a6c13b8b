"""Options every job runs with."""

from pyspark.sql import functions as F

from trailsight.session import apply_engine_conf


def test_joined_shuffle_partitions_stay_small(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "64")
    # without this, small shuffles are spread over all cores and the size does not show
    own.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    apply_engine_conf(own)
    rows = own.range(500_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))  # between 32 and 64 MB
    assert rows.groupBy("text").agg(F.max("id")).rdd.getNumPartitions() >= 3


def test_large_shuffles_are_split_beyond_the_usual_number_of_partitions(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "2")
    own.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    apply_engine_conf(own)
    rows = own.range(500_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))  # between 32 and 64 MB
    assert rows.groupBy("text").agg(F.max("id")).rdd.getNumPartitions() >= 3


def test_large_files_are_read_by_several_tasks(spark, tmp_path):
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", "1")  # without this, small files are spread over all cores and the size does not show
    apply_engine_conf(own)
    rows = own.range(500_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))  # more than 32 MB
    rows.coalesce(1).write.parquet(f"file://{tmp_path}/rows")
    assert own.read.parquet(f"file://{tmp_path}/rows").rdd.getNumPartitions() >= 2
