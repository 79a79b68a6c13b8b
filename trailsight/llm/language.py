"""Language identification in two steps: the language family first, then the language within it.

Both steps vote among linear support vector machines, one for each pair of classes, so closely related languages are told
apart by machines trained on nothing but the two. Features are hashed letter sequences of the whole text.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.llm.textbytes import pieces
from trailsight.session import cut_lineage

#: ISO 639-1 codes by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sk", "sl", "hr", "sr", "be", "mk", "bs"),
}
DIMENSIONS = 2048
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

#: ASCII letters and all bytes of other characters stay; the rest separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _vector(data: np.ndarray) -> np.ndarray:
    """Square roots of the shares of all runs of two to four bytes, hashed into DIMENSIONS places."""
    letters = np.concatenate([[32], _LETTERS[data], [32]]).astype(np.uint32)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
    places, run = [], letters
    for size in (2, 3, 4):
        run = (run[:-1] << np.uint32(8)) | letters[size - 1:]
        places.append((run * np.uint32(2654435761)) >> np.uint32(21))
    counts = np.bincount(np.concatenate(places), minlength=DIMENSIONS).astype(np.float32)
    return np.sqrt(counts / max(1.0, counts.sum()))


def _vectors(texts: pa.Array):
    for piece in pieces(pc.utf8_lower(texts)):
        for i in range(piece.rows):
            yield _vector(piece.data[piece.bounds[i]:piece.bounds[i + 1]])


def features(texts: pa.Array) -> pa.Array:
    values = np.empty((len(texts), DIMENSIONS), np.float32)
    for row, vector in zip(values, _vectors(texts)):
        row[:] = vector
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, DIMENSIONS), pa.int32()), pa.array(values.ravel()))


class Machines(NamedTuple):
    """One linear machine per pair of classes: positive for the first of the pair."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def vote(self, vector: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, equal votes going to the larger margins; and how sure its closest win is."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights @ vector + self.offsets
        votes, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), m in zip(self.pairs, margins):
            votes[a if m >= 0 else b] += 1
            votes[[a, b]] += np.tanh([m, -m]) / (2 * len(self.pairs))
            least[[a, b]] = np.minimum(least[[a, b]], [m, -m])
        best = int(np.argmax(votes))
        return self.classes[best], float(1 / (1 + np.exp(-3 * np.clip(least[best], -9, 9))))


class LanguageModel(NamedTuple):
    families: Machines
    languages: dict[str, Machines]

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        family, sure = self.families.vote(vector)
        language, surer = self.languages[family].vote(vector)
        return language, sure * surer


def _train(sample: DataFrame, label: str, classes: list[str]) -> Machines:
    pairs, weights, offsets = list(combinations(range(len(classes)), 2)), [], []
    for a, b in pairs:
        two = sample.where(F.col(label).isin(classes[a], classes[b])).select(
            "features", (F.col(label) == classes[a]).cast("double").alias("label"))
        machine = LinearSVC(maxIter=12, regParam=1e-4, standardization=False).fit(two)
        weights.append(machine.coefficients.toArray())
        offsets.append(machine.intercept)
    return Machines(classes, pairs, np.array(weights, np.float32), np.array(offsets, np.float32))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on about ``per_language`` texts of each language, drawn at random; None without labelled texts.

    Rows without a text with a letter or without a language are ignored.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    of = {code: family.get(code, code) for code in sorted(counts)}
    drawn = usable.sampleBy("lang", {c: min(1.0, per_language / n) for c, n in counts.items()}, seed=1)
    names = F.create_map(*[F.lit(x) for pair in of.items() for x in pair])
    sample = cut_lineage(drawn.coalesce(6).select("lang", names[F.col("lang")].alias("family"), array_to_vector(
        F.arrow_udf(features, "array<float>")("text")).alias("features")))
    families = sorted(set(of.values()))
    return LanguageModel(_train(sample, "family", families), {
        f: _train(sample, "lang", [c for c in of if of[c] == f]) for f in families})


def predict_language(spark, model: LanguageModel | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for a text that is null or has no letter."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(v) for v in _vectors(texts)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang", "score"])

    # texts without a letter reach the function as null, so it need not look at them
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    # marked as not deterministic, so that a filter on the result does not predict every text a second time
    found = F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(text)
    return F.when(lettered, found).otherwise(unknown)
