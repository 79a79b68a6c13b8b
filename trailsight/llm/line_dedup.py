"""Drop lines that many documents share: boilerplate, licence lines, navigation.

Every row of the input counts as one document. Lines are exploded and hashed, the documents of each hash are counted,
and each text is put together again from its remaining lines by position. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions.joins import broadcast_if_small
from trailsight.llm.columns import SPACES, free_name, lower_ascii
from trailsight.session import cut_lineage


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without surrounding white space, with A-Z lower-cased."""
    return lower_ascii(F.trim(line, F.lit(SPACES)))


def _hashes(key: Column) -> tuple[Column, Column]:
    # two seeds: 128 bits tell lines apart at any corpus size
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def common_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Hashes (h1, h2) of the line keys of at least ``min_chars`` characters found in ``min_docs`` documents or more."""
    keys = F.array_distinct(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), line_key))
    h1, h2 = _hashes(F.col("key"))
    return (docs.select(F.explode(keys).alias("key")).where(F.char_length("key") >= min_chars)
            .groupBy(h1.alias("h1"), h2.alias("h2")).agg(F.count("*").alias("n_docs"))
            .where(F.col("n_docs") >= min_docs).select("h1", "h2"))


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """``docs`` with every line removed whose key ``min_docs`` documents or more contain.

    All columns stay; the text is the remaining lines joined by newlines. Two columns are added: ``n_lines`` before
    dropping and ``n_dropped`` (with underscores appended if ``docs`` has such columns). A null or empty text is one
    empty line, and comes back empty. Repeated rows and ids are documents of their own and are all returned.

    A line that a third of all documents share is counted by partial sums. The common lines are broadcast if they are
    few; otherwise adaptive execution splits the join's large partitions.
    """
    common = broadcast_if_small(cut_lineage(common_lines(docs, text, min_docs, min_chars)))
    whole = F.coalesce(F.col(text), F.lit(""))
    # lines to drop depend on the text alone, so equal rows may share a key
    row = [F.col(doc_id).alias("row_id"), F.xxhash64(whole).alias("row_hash")]
    h1, h2 = _hashes(line_key(F.col("line")))
    lines = docs.select(*row, F.posexplode(F.split(whole, "\n", -1)).alias("pos", "line"))
    marked = (lines.select("*", h1.alias("h1"), h2.alias("h2"))
              .join(common.withColumn("common", F.lit(True)), ["h1", "h2"], "left"))
    left = F.collect_set(F.when(F.col("common").isNull(), F.struct("pos", "line")))
    texts = marked.groupBy("row_id", "row_hash").agg(
        (F.max("pos") + 1).cast("long").alias("all_lines"),
        F.array_sort(left).alias("left"),
    ).select(F.struct("row_id", "row_hash").alias("row"), "all_lines", F.size("left").alias("n_left"),
             F.array_join(F.transform("left", lambda x: x["line"]), "\n").alias("kept"))
    key, n_lines, n_dropped = (free_name(docs, c) for c in ("row_key", "n_lines", "n_dropped"))
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.struct(*row).alias(key))
    joined = rest.join(texts, rest[key].eqNullSafe(texts["row"]))
    return joined.select(*[texts["kept"].alias(text) if c == text else rest[f"`{c}`"] for c in docs.columns],
                         texts["all_lines"].alias(n_lines), (texts["all_lines"] - texts["n_left"]).alias(n_dropped))
