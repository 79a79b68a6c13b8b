"""Score texts for toxicity after undoing the tricks that hide words from filters.

A noisy channel explains what is written: letters may appear as look-alike digits and signs, be repeated, or stand apart.
Every suspicious stretch becomes a lattice of possible letters, and the Viterbi path under a character model trained on
the corpus restores it. The restored text is scored by markers (words and word beginnings) learned from labels.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.session import cut_lineage

#: What a digit or sign can stand for, besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_LETTER = r"[^\W\d_]"
_SUSPICIOUS = re.compile(
    rf"(?<!\w){_LETTER}(?:[ .*_-]{_LETTER}(?!\w)){{3,}}"  # single letters, four or more, each apart from the next
    rf"|(?<={_LETTER})[0-9@$!|+]+(?={_LETTER})|(?<![\w@$!|+])[0-9@$!|+]+(?={_LETTER}{{2}})"  # signs inside or before a word
    rf"|({_LETTER})\1\1+")  # a letter three times or more
_WORD_LIKE = re.compile(r"[\w@$!|+]+")
_WORDS = re.compile(rf"{_LETTER}+")
_LONGEST = 60


class CharacterModel:
    """Log-probability of a letter after the two before it, backing off to one letter and to none."""

    def __init__(self, counts: dict[str, int]):
        self.counts, self.before = Counter(), Counter()
        for gram, n in counts.items():
            for k in range(3):
                self.counts[gram[k:]] += n
                self.before[gram[k:-1]] += n
        self.known: dict[str, float] = {}

    def cost(self, gram: str) -> float:
        """Minus the log-probability of the last of three characters."""
        if gram not in self.known:
            p = 1e-4
            for k in (2, 1, 0):
                p = (self.counts[gram[k:]] + 2 * p) / (self.before[gram[k:-1]] + 2)
            self.known[gram] = -math.log(p)
        return self.known[gram]


def _choices(text: str) -> list[list[tuple[str, float]]]:
    """For each character, what may have been meant, and the cost of writing it that way."""
    out = []
    for i, c in enumerate(text):
        if c in LOOKALIKES:
            out.append([(c, 4.0), *((x, 1.0) for x in LOOKALIKES[c])])
        elif not c.isalnum():
            out.append([("", 0.5), (" ", 1.0)])
        elif i and text[i - 1] == c:
            out.append([(c, 0.5), ("", 0.5)])
        else:
            out.append([(c, 0.0)])
    return out


def restore(text: str, model: CharacterModel) -> str:
    """The most likely intended form of a stretch of lower-case text."""
    best = {"  ": (0.0, "")}
    for choices in [*_choices(text), [(" ", 0.0)]]:
        step: dict[str, tuple[float, str]] = {}
        for state, (cost, path) in best.items():
            for char, price in choices:
                to = (state + char)[-2:]
                total = cost + price + (model.cost(state + char) if char else 0.0)
                if to not in step or total < step[to][0]:
                    step[to] = (total, path + char)
        best = step
    return min(best.values())[1].strip()


def deobfuscate(text: str, model: CharacterModel, known: dict[str, str]) -> str:
    """``text`` in lower case with every suspicious stretch restored; ``known`` keeps earlier results."""
    text, out, done = text.lower(), [], 0
    for found in _SUSPICIOUS.finditer(text):
        begin, end = found.span()
        if begin < done:
            continue
        if not found[0][1:2] or found[0][1] not in " .*_-":  # part of a word: take all of it
            while begin > done and _WORD_LIKE.fullmatch(text[begin - 1]):
                begin -= 1
            end = _WORD_LIKE.match(text, begin).end()
        stretch = text[begin:end]
        if stretch not in known:
            if len(known) > 200_000:
                known.clear()
            # long strings of letters and digits are keys and addresses; they are restored in parts
            known[stretch] = "".join(restore(stretch[i:i + _LONGEST], model) for i in range(0, len(stretch), _LONGEST))
        out += [text[done:begin], known[stretch]]
        done = end
    return "".join([*out, text[done:]])


class ToxicityModel(NamedTuple):
    letters: dict[str, int]
    markers: list[tuple[str, bool, float]]  # text, whether it is a whole word, share of toxic texts among those with it
    rest: float  # share of toxic texts among those without a marker

    def score(self, restored: str) -> float:
        """Probability that a restored text is toxic, taking its markers as independent evidence."""
        clean, seen = 1.0, False
        for marker, whole, share in self.markers:
            at = restored.find(marker)
            while at >= 0:
                end = at + len(marker)
                if not restored[at - 1:at].isalpha() and not (whole and restored[end:end + 1].isalpha()):
                    clean, seen = clean * (1 - share), True
                    break
                at = restored.find(marker, at + 1)
        return 1 - clean if seen else self.rest


def _packed(texts: pa.Array) -> pa.Array:
    """Compressed texts, as all of them are moved and stored once."""
    return pa.array([zlib.compress(t.as_py(), 1) for t in texts], pa.binary())


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    for packed, toxic in zip(batch["packed"], batch["toxic"]):
        yield zlib.decompress(packed.as_py()).decode(errors="replace"), toxic.as_py()


def _sums(found: Iterator[tuple[Iterable[str], int]]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each string is, summed up for as many texts as fit in memory."""
    counts = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        keys = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "n1": pa.array([counts[1][k] for k in keys], pa.int64()),
                                           "n0": pa.array([counts[0][k] for k in keys], pa.int64())})

    for strings, toxic in found:
        counts[toxic].update(strings)
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield rows()
            counts = Counter(), Counter()
    yield rows()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _sums((set(_WORDS.findall(text.lower())), toxic) for batch in batches for text, toxic in _unpacked(batch))


def _candidates(text: str, model: CharacterModel, known: dict[str, str]) -> set[str]:
    """Words and word beginnings of three letters and more; '=' marks whole words."""
    words = {w for w in _WORDS.findall(deobfuscate(text, model, known)) if len(w) > 2}
    return {"=" + w for w in words} | {w[:n] for w in words for n in range(3, 9) if len(w) >= n}


def _count_candidates(letters):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = CharacterModel(letters.value), {}
        yield from _sums((_candidates(text, model, known), toxic) for batch in batches for text, toxic in _unpacked(batch))
    return count


def _find_candidates(letters, strong):
    """The candidates among ``strong`` of each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = CharacterModel(letters.value), {}
        for batch in batches:
            found = [sorted(_candidates(text, model, known) & strong.value) for text, _ in _unpacked(batch)]
            yield pa.RecordBatch.from_pydict({"found": pa.array(found, pa.list_(pa.string()))})
    return find


def _first_by(ranks):
    def first(found: pa.Array) -> pa.Array:
        return pa.array([max((c for c in cs if c in ranks.value), key=ranks.value.get, default=None) for cs in found.to_pylist()], pa.string())
    return first


def _choose_markers(texts: DataFrame, n_texts: int, strong: dict[str, int], least: int) -> list[str]:
    """Candidates in a fiftieth of the toxic texts or more; then whichever explain the texts that have none of these.

    A word beginning gives way to a longer candidate that is in nearly as many texts. ``texts`` has the candidates ``found``
    together in ``n`` texts. Of those left, the most frequent candidate comes next, again and again. A candidate that comes
    first in each of its texts cannot lose any of them to another, so all such candidates are taken at once.
    """
    plain = {c: c.lstrip("=") for c in strong}
    common = [c for c in strong if strong[c] >= max(least, n_texts / 50)]
    chosen = [c for c in common if c[0] == "=" or not any(
        d != c and plain[d].startswith(c) and strong[d] >= 0.95 * strong[c] for d in common)]
    chosen = [c for c in chosen if not any(d != c and d[0] != "=" and plain[c].startswith(d) for d in chosen)]
    while True:
        left = texts.where(~F.arrays_overlap("found", _strings(chosen)))
        counts = {r["c"]: r["n"] for r in left.select(F.explode("found").alias("c"), "n").groupBy("c").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= least).collect()}
        if not counts:
            return chosen
        ranks = texts.sparkSession.sparkContext.broadcast({c: (n, c[0] == "=", len(c), c) for c, n in counts.items()})
        firsts = left.select(F.arrow_udf(_first_by(ranks), "string")("found").alias("c"), "n").groupBy("c").agg(F.sum("n").alias("n")).collect()
        chosen += sorted(r["c"] for r in firsts if r["c"] is not None and r["n"] == counts[r["c"]])


def _strings(values: list[str]) -> Column:
    return F.lit(values) if values else F.array().cast("array<string>")


def _distinct_texts(docs: DataFrame, labels: DataFrame | None, text: str, toxic: str, doc_id: str) -> DataFrame:
    """Each labelled text once, compressed; it is toxic if any of its copies is."""
    label, key = F.col(toxic).cast("int").alias("toxic"), F.xxhash64(text).alias("hash")
    docs = docs.where(F.col(text).isNotNull())
    if labels is None:
        labelled = docs.select(key, label)
    else:
        labelled = docs.select(key, F.col(doc_id).alias("labelled")).join(labels.select(F.col(doc_id).alias("labelled"), label), "labelled")
    labelled = labelled.where(F.col("toxic").isin(0, 1)).groupBy("hash").agg(F.max("toxic").alias("toxic"))
    packed = docs.select(key, F.arrow_udf(_packed, "binary")(F.col(text).cast("binary")).alias("packed"))
    return packed.groupBy("hash").agg(F.first("packed").alias("packed")).join(labelled, "hash").select("packed", "toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame | None = None, text: str = "text", toxic: str = "toxic",
                   doc_id: str = "doc_id") -> ToxicityModel:
    """Learn from every text labelled 1 (toxic) or 0 (not).

    Labels may stand beside the texts or in a table of their own, which has them by ``doc_id``. Copies of a text count once.
    Without toxic texts every score is 0.
    """
    texts = cut_lineage(_distinct_texts(docs, labels, text, toxic, doc_id))
    context, counted = texts.sparkSession.sparkContext, "key string, n1 long, n0 long"
    sums = F.sum("n1").alias("n1"), F.sum("n0").alias("n0")
    words = cut_lineage(texts.mapInArrow(_count_words, counted).groupBy("key").agg(*sums))
    runs = F.expr("transform(sequence(1, length(key) + 1), i -> substring(concat('  ', key, ' '), i, 3))")
    letters = {r[0]: r[1] for r in words.select(F.explode(runs).alias("run"), (F.col("n1") + F.col("n0")).alias("n")).groupBy("run").agg(F.sum("n")).collect()}
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not n.get(1):
        return ToxicityModel(letters, [], 0.0)
    # among as many candidates as the words have, fewer texts than that could all be toxic by chance
    beginnings = F.expr("transform(sequence(3, least(8, length(key))), i -> left(key, i))")
    tried = words.where(F.length("key") > 2).select(F.explode(F.concat(F.array(F.concat(F.lit("="), "key")), beginnings)).alias("c")) \
        .agg(F.approx_count_distinct("c")).first()[0]
    share = n[1] / (n[1] + n.get(0, 0))
    least = math.ceil(math.log(10 * max(1, tried)) / -math.log(min(share, 0.5)))
    shared = context.broadcast(letters)
    rows = texts.mapInArrow(_count_candidates(shared), counted).groupBy("key").agg(*sums).where(
        (F.col("n1") >= least) & (F.col("n1") > 4 * F.col("n0"))).collect()
    shares = {r["key"]: (r["n1"] + 0.5) / (r["n1"] + r["n0"] + 1) for r in rows}
    found = texts.where("toxic = 1").mapInArrow(_find_candidates(shared, context.broadcast(set(shares))), "found array<string>")
    found = cut_lineage(found.groupBy("found").agg(F.count("*").alias("n")))
    markers = _choose_markers(found, n[1], {r["key"]: r["n1"] for r in rows}, least)
    missed = found.where(~F.arrays_overlap("found", _strings(markers))).agg(F.sum("n")).first()[0] or 0
    rest = min(0.4, missed / max(1, missed + n.get(0, 0)))
    return ToxicityModel(letters, [(m.lstrip("="), m[0] == "=", shares[m]) for m in markers], rest)


def toxicity(spark, model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1; a null or empty text scores as any text without a marker."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model, known = shared.value, {}
        letters = CharacterModel(model.letters)
        return pa.array([model.score(deobfuscate(t.as_py() or "", letters, known)) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)
