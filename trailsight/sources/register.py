"""Fallback taxonomy register: load, normalise and validate."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_register(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _label(c: str) -> Column:
    t = F.lower(F.trim(F.col(c)))
    return F.when(t != "", t)


def glob_to_regex(pattern: Column) -> Column:
    """Convert a glob ('*' = any text, everything else literal) to a Java regex."""
    parts = F.split(pattern, r"\*", -1)
    quoted = F.transform(parts, lambda s: F.when(s == "", F.lit("")).otherwise(
        F.concat(F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))))
    return F.array_join(quoted, ".*")


def _valid_regex(spark: SparkSession, patterns: list[str]) -> set[str]:
    """The patterns that compile as Java regular expressions (the dialect ``rlike`` uses)."""
    ok = set()
    jvm = getattr(spark.sparkContext, "_jvm", None)
    for p in patterns:
        try:
            if jvm is not None:
                jvm.java.util.regex.Pattern.compile(p)
            else:
                re.compile(p)
            ok.add(p)
        except Exception:
            continue
    return ok


def load_register(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One winning row per exact path plus one per valid pattern.

    Labels are trimmed and lower-cased (empty becomes NULL); globs become
    regexes; invalid regexes are dropped. Among rows with the same match text
    the lowest priority wins (NULL last), then the latest ``updated_at``, then
    the smallest page type.
    """
    base = raw.select(
        F.when(F.col("url_path").isNotNull(), F.lit("path"))
         .when(F.col("url_pattern").isNotNull(), F.lit("pattern")).alias("kind"),
        F.when(F.col("url_path").isNotNull(), F.col("url_path"))
         .when(F.col("url_pattern").contains("*"), glob_to_regex(F.col("url_pattern")))
         .otherwise(F.col("url_pattern")).alias("match"),
        _label("page_type").alias("page_type"),
        _label("topic_cluster").alias("topic_cluster"),
        F.col("intent_weight").cast("double").alias("intent_weight"),
        F.col("priority").cast("int").alias("priority"),
        F.col("updated_at"),
    ).filter(F.col("kind").isNotNull())

    candidates = [r["match"] for r in base.filter(F.col("kind") == "pattern").select("match").distinct().collect()]
    valid = sorted(_valid_regex(spark, candidates))
    base = base.filter((F.col("kind") == "path") | F.col("match").isin(valid))

    w = Window.partitionBy("kind", "match").orderBy(
        F.col("priority").asc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.col("page_type").asc_nulls_last(), F.col("topic_cluster").asc_nulls_last(),
        F.col("intent_weight").asc_nulls_last())
    return (base.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))


def register_patterns(register: DataFrame) -> list[dict]:
    """Pattern rows in winning order: lowest priority (NULL last), longest, then by text.

    The register is configuration that analysts write by hand and does not grow with
    the hits. A glob counts with its own length, not that of the regex made from it.
    """
    rows = (register.filter(F.col("kind") == "pattern")
            .select("match", "page_type", "topic_cluster", "intent_weight", "priority").collect())
    out = [r.asDict() for r in rows]
    out.sort(key=lambda r: (r["priority"] is None, r["priority"] if r["priority"] is not None else 0,
                            -len(re.sub(r"\\[QE]", "", r["match"])), r["match"]))
    return out
