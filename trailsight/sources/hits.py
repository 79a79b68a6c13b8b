"""Raw hit export: declared schema, shard-pruned scan and parameter flattening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])
HITS_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]))),
    T.StructField("privacy_info", T.StructType([
        T.StructField("analytics_storage", T.StringType()),
        T.StructField("ads_storage", T.StringType()),
    ])),
])

FLAT_COLUMNS = (
    "event_date", "user_pseudo_id", "event_name", "event_time", "session_id", "url", "engagement_time_msec",
    "scroll_percent", "traffic_source_group", "cms_page_type", "cms_page_topic", "cms_intent_weight",
    "element_role", "element_weight",
)

#: Spark's default limit (``spark.shuffle.sort.bypassMergeThreshold``) for shuffles that write rows without sorting them.
DEALT_PARTITIONS = 200


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def window_bounds(as_of: str | dt.date, days: int) -> tuple[dt.date, dt.date]:
    """Shard dates ``[as_of - days, as_of]``, both inclusive."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export with its declared schema (no inference)."""
    return spark.read.schema(HITS_SCHEMA).parquet(path)


def scan_hits(raw: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Keep the shards of the scan window; the literal bounds prune files and row groups."""
    start, end = window_bounds(as_of, days)
    return raw.filter((F.col("event_date") >= F.lit(start)) & (F.col("event_date") <= F.lit(end)))


def scan_day(raw: DataFrame, day: str | dt.date, lookback_days: int = 0) -> DataFrame:
    """Shards from ``day - lookback_days`` through ``day``."""
    return scan_hits(raw, day, lookback_days)


def _number(param: Column) -> Column:
    v = param["value"]
    return F.coalesce(v["float_value"], v["int_value"].cast("double"), v["double_value"])


def flatten_hits(raw: DataFrame, extra: bool = True) -> DataFrame:
    """Lift the typed event parameters into flat columns, one row per hit.

    The first entry of each key is used, a missing key gives NULL, and a NULL
    source becomes 'unknown'. Weights read the float slot, then the int slot,
    then the double slot. With ``extra`` the referrer and the consent flag are
    kept too, for source classification and eligibility.
    """
    # One pass extracts the key list; each parameter is then found by position
    # (first occurrence), so the parameter array is scanned by native code only.
    keyed = raw.withColumn("_param_keys", F.transform("event_params", lambda x: x["key"]))

    def param(k: str):
        return F.get(F.col("event_params"), F.array_position(F.col("_param_keys"), k) - 1)

    p = {k: param(k) for k in (
        "ga_session_id", "page_location", "page_referrer", "engagement_time_msec", "percent_scrolled",
        "traffic_source_group", "page_type", "page_topic", "intent_weight", "element_role", "element_weight")}
    cols = [
        F.col("event_date"),
        F.col("user_pseudo_id"),
        F.col("event_name"),
        F.timestamp_micros(F.col("event_timestamp")).alias("event_time"),
        p["ga_session_id"]["value"]["int_value"].alias("session_id"),
        p["page_location"]["value"]["string_value"].alias("url"),
        p["engagement_time_msec"]["value"]["int_value"].alias("engagement_time_msec"),
        p["percent_scrolled"]["value"]["int_value"].alias("scroll_percent"),
        F.coalesce(p["traffic_source_group"]["value"]["string_value"], F.lit("unknown")).alias("traffic_source_group"),
        p["page_type"]["value"]["string_value"].alias("cms_page_type"),
        p["page_topic"]["value"]["string_value"].alias("cms_page_topic"),
        _number(p["intent_weight"]).alias("cms_intent_weight"),
        p["element_role"]["value"]["string_value"].alias("element_role"),
        _number(p["element_weight"]).alias("element_weight"),
    ]
    if extra:
        cols += [
            p["page_referrer"]["value"]["string_value"].alias("page_referrer"),
            F.col("privacy_info")["analytics_storage"].alias("analytics_storage"),
        ]
    return keyed.select(*cols)


def deal_evenly(events: DataFrame) -> DataFrame:
    """Deal flat events out to tasks of bounded size.

    One task reads a whole Parquet row group, and before a shuffle into many partitions it would hold all of its rows in memory.
    A shuffle into at most 200 partitions is written without holding rows; adaptive execution then splits or joins them.
    """
    return events.hint("rebalance", DEALT_PARTITIONS, "user_pseudo_id", "session_id", "event_time")


def flat_events(spark: SparkSession, hits_path: str, as_of: str | dt.date, days: int = 30,
                extra: bool = True) -> DataFrame:
    """Read, prune and flatten in one call."""
    return flatten_hits(scan_hits(read_hits(spark, hits_path), as_of, days), extra=extra)
