"""Find the winning pattern of each URL among thousands, with a few regex tests per URL.

Most patterns hold some fixed text that every match must contain. A short piece of it is the pattern's key; only patterns
whose key occurs in a URL are tested on it.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.functions.joins import broadcast_if_small

#: Characters in a key.
KEY_LENGTH = 5
#: Tests in one CASE expression, so that expressions do not nest too deeply.
BLOCK = 200

_TOKEN = re.compile(r"""\\Q(?P<quoted>.*?)(?:\\E|\Z) | \\(?P<escaped>.) | (?P<set>\[\^?(?:\\.|[^\]\[\\&])+\])
                        | (?P<repeat>[?*]|\{\d*,?\d*\}) | (?P<sign>[.^$+()|\[\]{}]) | (?P<plain>.)""", re.S | re.X)


def fixed_text(pattern: str) -> str:
    """The longest text outside groups that every match of a Java regular expression contains; '' if none is certain."""
    runs, depth = [""], 0
    for token in _TOKEN.finditer(pattern):
        kind, text = token.lastgroup, token[token.lastgroup]
        if kind == "sign" and (text in "[]{}" or text == "|" and not depth
                               or text == "(" and re.match(r"\?[^:]", pattern[token.end():])):
            return ""
        if kind == "escaped" and text.isalnum() and text not in "bBdDsSwW":
            return ""
        if text in ("(", ")") and kind == "sign":
            depth += 1 if text == "(" else -1
        if kind == "repeat":
            runs[-1] = runs[-1][:-1]  # the character before may be missing
        if not depth and (kind in ("quoted", "plain") or kind == "escaped" and not text.isalnum()):
            runs[-1] += text
        else:
            runs.append("")
    return max(runs, key=len)


def _keys(patterns: list[str]) -> list[str | None]:
    """A key for each pattern: the piece of its fixed text that the fewest patterns have; None if the text is too short."""
    texts = [fixed_text(p) for p in patterns]
    pieces = [{t[i:i + KEY_LENGTH] for i in range(len(t) - KEY_LENGTH + 1)} for t in texts]
    common = Counter(p for found in pieces for p in found)
    return [min(found, key=lambda p: (common[p], p)) if found else None for found in pieces]


def first_match(url: Column, patterns: list[tuple[int, str]]) -> Column:
    """The number of the first of some numbered patterns that is found in the URL, tested one after the other."""
    blocks = []
    for i in range(0, len(patterns), BLOCK):
        chain = F
        for number, pattern in patterns[i:i + BLOCK]:
            chain = chain.when(url.rlike(pattern), number)
        blocks.append(chain)
    return F.coalesce(*blocks) if blocks else F.lit(None).cast("int")


def winning_patterns(urls: DataFrame, patterns: list[str]) -> DataFrame:
    """For each distinct URL in column ``url`` the place of the first pattern in the list that is found in it.

    URLs without a match are left out. Patterns without a key are tested on every URL.
    """
    spark, keys = urls.sparkSession, _keys(patterns)
    keyed = [(i, p, k) for i, (p, k) in enumerate(zip(patterns, keys)) if k]
    index = broadcast_if_small(spark.createDataFrame(keyed, "place int, pattern string, key string"))
    distinct = urls.where(F.col("url").isNotNull()).select("url").distinct()
    length = F.char_length("url")
    pieces = F.when(length >= KEY_LENGTH, F.transform(F.sequence(F.lit(1), length - KEY_LENGTH + 1), lambda i: F.substring(F.col("url"), i, F.lit(KEY_LENGTH))))
    asked = distinct.select("url", F.explode(F.array_distinct(pieces)).alias("key"))
    found = asked.join(index, "key").where(F.expr("url rlike pattern")).select("url", "place")
    others = distinct.select("url", first_match(F.col("url"), [(i, p) for i, (p, k) in enumerate(zip(patterns, keys)) if not k]).alias("place"))
    return found.union(others.where(F.col("place").isNotNull())).groupBy("url").agg(F.min("place").alias("place"))
