"""Page taxonomy for events: CMS tags first, then the register (exact path, then
pattern), then defaults.

The exact match is an equi-join against the small, fixed register. A short list
of patterns is compiled into a ``CASE`` chain of ``rlike`` tests in winning order,
a narrow projection without join or shuffle that only untagged events evaluate.
A long list is looked up once per distinct URL, through an index of the patterns'
fixed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.functions.common import url_path
from trailsight.functions.joins import broadcast_if_small
from trailsight.operators.pattern_index import first_match, winning_patterns
from trailsight.rules import Rules, WAREHOUSE
from trailsight.sources.register import register_patterns

# Up to this many patterns, testing each on every untagged event is cheaper than a lookup by URL.
FEW_PATTERNS = 100


def taxonomy_exact(ev: DataFrame, register: DataFrame) -> DataFrame:
    """Attach register tags by exact path to events without a CMS page type.

    Adds ``path``, ``lookup_page_type``, ``lookup_topic`` and ``lookup_intent_weight``.
    The register holds one row per path, so no event is duplicated.
    """
    paths = register.filter(F.col("kind") == "path").select(
        F.col("match").alias("_reg_path"),
        F.col("page_type").alias("lookup_page_type"),
        F.col("topic_cluster").alias("lookup_topic"),
        F.col("intent_weight").alias("lookup_intent_weight"),
    )
    with_path = ev.withColumn("path", url_path("url"))
    cond = (F.col("path") == F.col("_reg_path")) & F.col("cms_page_type").isNull()
    return with_path.join(broadcast_if_small(paths), cond, "left").drop("_reg_path")


def taxonomy_pattern(ev: DataFrame, register: DataFrame) -> DataFrame:
    """Fill the lookup columns by the winning regex pattern for still-untagged events.

    Candidates are patterns found anywhere in the URL. The winner has the lowest
    priority (NULL last), then the longest pattern, then the smallest text.
    Adds ``matched_pattern``; the row count never changes.
    """
    patterns = register_patterns(register)
    needs = F.col("cms_page_type").isNull() & F.col("lookup_page_type").isNull()
    if not patterns:
        return ev.withColumn("matched_pattern", F.lit(None).cast("string"))
    rows = [(i, (p["match"], p["page_type"], p["topic_cluster"], p["intent_weight"])) for i, p in enumerate(patterns)]
    values = ev.sparkSession.createDataFrame(rows, "_place int, _m struct<pattern:string, page_type:string, topic:string, weight:double>")
    if len(patterns) <= FEW_PATTERNS:
        placed = ev.withColumn("_place", F.when(needs, first_match(F.col("url"), [(i, p["match"]) for i, p in enumerate(patterns)])))
    else:
        winners = winning_patterns(ev.where(needs), [p["match"] for p in patterns]).toDF("_url", "_place")
        placed = ev.join(broadcast_if_small(winners), needs & (F.col("url") == F.col("_url")), "left").drop("_url")
    out = placed.join(broadcast_if_small(values), "_place", "left")
    return out.select(
        *[c for c in ev.columns if c not in ("lookup_page_type", "lookup_topic", "lookup_intent_weight")],
        F.when(F.col("_m").isNotNull(), F.col("_m.page_type")).otherwise(F.col("lookup_page_type"))
         .alias("lookup_page_type"),
        F.when(F.col("_m").isNotNull(), F.col("_m.topic")).otherwise(F.col("lookup_topic")).alias("lookup_topic"),
        F.when(F.col("_m").isNotNull(), F.col("_m.weight")).otherwise(F.col("lookup_intent_weight"))
         .alias("lookup_intent_weight"),
        F.col("_m.pattern").alias("matched_pattern"),
    )


def resolve_taxonomy(ev: DataFrame, register: DataFrame, rules: Rules = WAREHOUSE) -> DataFrame:
    """Resolve page type, topic and intent weight per event and record the tag origin.

    CMS value, else register value, else the rule defaults. Values are taken as
    given (no case folding). ``tag_origin`` is 'cms', 'register' or 'default'.
    """
    looked = taxonomy_pattern(taxonomy_exact(ev, register), register)
    lookup_cols = ("lookup_page_type", "lookup_topic", "lookup_intent_weight", "matched_pattern", "path")
    return looked.select(
        *[c for c in looked.columns if c not in lookup_cols],
        F.coalesce(F.col("cms_page_type"), F.col("lookup_page_type"), F.lit(rules.default_page_type))
         .alias("page_type"),
        F.coalesce(F.col("cms_page_topic"), F.col("lookup_topic"), F.lit(rules.default_topic)).alias("topic_cluster"),
        F.coalesce(F.col("cms_intent_weight"), F.col("lookup_intent_weight"), F.lit(rules.default_intent_weight))
         .alias("intent_weight"),
        F.coalesce(F.col("cms_intent_weight"), F.col("lookup_intent_weight")).alias("tagged_intent_weight"),
        F.when(F.col("cms_page_type").isNotNull(), F.lit("cms"))
         .when(F.col("lookup_page_type").isNotNull(), F.lit("register"))
         .otherwise(F.lit("default")).alias("tag_origin"),
        F.col("path"),
    )
