"""Quality rules whose limits adapt to each language and source.

Counts are taken from whole texts. Mergeable quantile sketches of their ratios are kept per language and source, and a
document is dropped when a ratio lies far outside what is usual there. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions.joins import broadcast_if_small
from trailsight.llm.columns import SPACES, let
from trailsight.session import cut_lineage

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _covered(starts: Column) -> Column:
    """Number of words in the windows that begin at the given sorted positions."""
    steps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda a, x: a + x)


def _repeat_words(hashes: Column) -> Column:
    """Words in windows whose hash occurs twice or more among the text's window hashes."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False)) | F.coalesce(
            x["h"] == F.get(ordered, i + 1)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["at"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                  let(ordered, lambda s: let(repeated(s), _covered))).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a whole text.

    A null text has no words. n_lines counts lines with a word, n_dup_lines those equal to an earlier line.
    """
    def counts(t: Column) -> Column:
        words = F.filter(F.split(t, "[ \\t-\\r]+"), lambda w: w != "")
        lines = F.filter(F.split(t, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
        windows = lambda w: F.when(F.size(w) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))
        repeats = lambda w: F.coalesce(let(windows(w), _repeat_words), F.lit(0))
        from_words = let(words, lambda w: F.struct(F.size(w).alias("n"), repeats(w).alias("repeats")))
        from_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
        return let(F.struct(from_words.alias("w"), from_lines.alias("l")), lambda x: F.struct(
            x["w"]["n"].cast("long").alias("n_words"),
            F.char_length(F.translate(t, SPACES, "")).cast("long").alias("word_chars"),
            (F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            x["l"]["n"].cast("long").alias("n_lines"),
            (x["l"]["n"] - x["l"]["distinct"]).cast("long").alias("n_dup_lines"),
            x["w"]["repeats"].cast("long").alias("n_repeat_words")))

    return let(F.coalesce(text, F.lit("")), counts)


#: Ratio: (what it is, the least distance from the usual range that counts as far outside).
RATIOS = {
    "symbol_ratio": (lambda: F.col("n_symbols") / F.col("n_words"), 0.1),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 4.0),
    "dup_line_ratio": (lambda: F.col("n_dup_lines") / F.col("n_lines"), 0.5),
}


def _limits(sketched: DataFrame, spread: float) -> list[Column]:
    """For each ratio, the upper quartile plus ``spread`` interquartile ranges, or plus the least distance."""
    out = []
    for name, (_, least) in RATIOS.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        out.append((high + F.greatest(F.lit(least), spread * (high - low))).alias(f"{name}_limit"))
    return out


def adaptive_limits(measured: DataFrame, groups: tuple[str, str] = ("lang", "source"), language_docs: int = 100,
                    spread: float = 3.0) -> DataFrame:
    """Upper limits of every ratio for each (language, source) of ``measured``.

    One quantile sketch per ratio and group covers all its documents. A group's limits are the mean of its own and those of
    its language's merged sketches, which weigh as much as ``language_docs`` documents of the group: the fewer documents a
    group has, the more it follows its language.
    """
    lang, source = groups
    sketches = cut_lineage(measured.where(F.col("n_words") > 0).groupBy(lang, source).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(ratio()).alias(name) for name, (ratio, _) in RATIOS.items()]))
    own = sketches.select(lang, source, "n", F.struct(*_limits(sketches, spread)).alias("own"))
    merged = sketches.groupBy(F.col(lang).alias("of_lang")).agg(*[F.kll_merge_agg_double(r).alias(r) for r in RATIOS])
    wide = merged.select("of_lang", F.struct(*_limits(merged, spread)).alias("wide"))
    blended = [((F.col("n") * F.col("own")[c] + language_docs * F.col("wide")[c]) / (F.col("n") + language_docs)).alias(c)
               for c in (f"{name}_limit" for name in RATIOS)]
    return own.join(wide, own[lang].eqNullSafe(wide["of_lang"])).select(lang, source, F.struct(*blended).alias("limits"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source", min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per input row: the id, the counts of ``text_counts``, ``base_failed`` and ``kept``.

    A text of fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of its words in repeated
    windows, fails outright. Others are kept unless a ratio exceeds the limit of their language and source. Null
    languages and sources form groups of their own; repeated rows are judged one by one.
    """
    measured = cut_lineage(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
        text_counts(F.col(text)).alias("counts")).select("doc_id", "lang", "source", "counts.*"))
    limits = adaptive_limits(measured).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    outside = F.lit(False)
    for name, (ratio, _) in RATIOS.items():
        outside = outside | F.coalesce(ratio() > F.col("limits")[f"{name}_limit"], F.lit(False))
    joined = measured.join(broadcast_if_small(cut_lineage(limits)), measured["lang"].eqNullSafe(F.col("of_lang"))
                           & measured["source"].eqNullSafe(F.col("of_source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~outside).alias("kept"))
