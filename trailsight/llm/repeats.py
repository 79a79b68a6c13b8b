"""Remove passages that an earlier document already has, byte for byte.

A repeated passage is a common prefix of two suffixes. Sorting every suffix of a large corpus moves many times its size, so,
as in induced sorting, only a sample is sorted and the rest follows from it. Every string of ``length`` bytes chooses the
suffix among its own that begins with the smallest hash; equal strings choose alike, so about one suffix in fourteen is
ever chosen. Three rounds of external sorting decide which strings an earlier document has:

1. the chosen suffixes, by their first bytes. If all that begin alike were chosen by the same stretch of text, that settles
   every string in it;
2. otherwise, the stretches as wholes;
3. where only part of a stretch is repeated, its strings one by one.

Each round sends distinct hashes only, once per batch of documents, and gets one byte back for each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.llm.exchange import BATCH_BYTES, deal_batches, pack_integers, range_bounds, unpack_integers
from trailsight.llm.textbytes import Piece, SpanHashes, mix, pieces, repeat_ranges

#: Bytes at the start of a suffix that choose it.
SEED = 24
_PLACE = np.uint64((1 << 34) - 1)


class Stretches(NamedTuple):
    """Runs of string starts ``first`` to ``last`` in a piece that chose the same suffix."""

    piece: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray
    whole: np.ndarray


def _stretches(number: int, piece: Piece, length: int) -> Stretches:
    seed = min(SEED, length)
    if len(piece.data) < length:
        return Stretches(*[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 2)
    spans = SpanHashes(piece.data)
    seeds = spans.grams(seed)
    # the upper hash bits, then the place: of equal seeds the first is chosen
    least = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
    width, size = length - seed + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    within = np.ones(len(least), bool)
    ends = piece.bounds[1:]
    over = np.maximum(piece.bounds[:-1], ends - length + 1)
    outside = repeat_ranges(over, ends - over)
    within[outside[outside < len(within)]] = False
    starts = np.flatnonzero(within)
    chosen = (least[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])) if len(chosen) else np.zeros(0, np.int64)
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts
    doc = np.searchsorted(piece.bounds, first, "right") - 1 + piece.first
    # the chosen hashes are small ones; mixed again, they fall evenly into the ranges that tasks answer
    return Stretches(np.full(len(first), number), doc, first, last, mix(seeds[chosen[new]]),
                     mix(spans.of(first, last + length) + (last - first).astype(np.uint64)))


class Question:
    """Distinct hashes of a batch, each with the smallest document that has it and the stretch around it (0: several)."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray, wholes: np.ndarray):
        order = np.lexsort((docs, hashes))
        ordered, around = hashes[order], wholes[order]
        new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        self.hashes, self.owners, self.docs = ordered[new], docs[order][new], docs
        counts = np.diff(np.append(new, len(ordered)))
        self.which = np.empty(len(hashes), np.int64)
        self.which[order] = np.repeat(np.arange(len(new)), counts)
        self.wholes = around[new]
        if len(new):
            self.wholes[np.logical_or.reduceat(around != np.repeat(around[new], counts), new)] = 0

    def earlier(self, answer: np.ndarray) -> np.ndarray:
        """Whether a smaller document has each of the hashes, given whether one outside the batch beats the owner."""
        return (self.docs > self.owners[self.which]) | (answer[self.which] & 1 == 1)

    def several(self, answer: np.ndarray) -> np.ndarray:
        """Whether different stretches surround each of the hashes."""
        return answer[self.which] & 2 == 2


def _strings(stretches: Stretches, texts: list[Piece], at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The single strings of some stretches: which stretch, start and hash."""
    n = stretches.last[at] - stretches.first[at] + 1
    which, start = np.repeat(at, n), repeat_ranges(stretches.first[at], n)
    hashes = np.zeros(len(start), np.uint64)
    for i in np.unique(stretches.piece[at]):
        here = np.flatnonzero(stretches.piece[which] == i)
        hashes[here] = SpanHashes(texts[i].data).of(start[here], start[here] + length)
    return which, start, hashes


def _examine(docs: pa.Table, answers: list[np.ndarray], length: int):
    """The next question of a batch; after three answers, its pieces with the spans to remove from each."""
    texts = list(pieces(docs["text"].combine_chunks()))
    found = [_stretches(i, p, length) for i, p in enumerate(texts)] or [_stretches(0, Piece(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)), length)]
    runs = Stretches(*map(np.concatenate, zip(*found)))
    ids = docs["doc_id"].to_numpy()[runs.doc] if len(runs.doc) else np.zeros(0, np.int64)
    seeds = Question(runs.seed, ids, (runs.whole >> np.uint64(32)).astype("<u4") | 1)
    if not answers:
        return seeds
    mixed = seeds.several(answers[0])
    settled, open_ = np.flatnonzero(~mixed & seeds.earlier(answers[0])), np.flatnonzero(mixed)
    wholes = Question(runs.whole[open_], ids[open_], np.zeros(len(open_), "<u4"))
    if len(answers) == 1:
        return wholes
    repeated = wholes.earlier(answers[1])
    which, start, hashes = _strings(runs, texts, open_[~repeated], length)
    strings = Question(hashes, ids[which], np.zeros(len(which), "<u4"))
    if len(answers) == 2:
        return strings
    single, full = strings.earlier(answers[2]), np.concatenate([settled, open_[repeated]])
    piece = np.concatenate([runs.piece[full], runs.piece[which[single]]])
    begin = np.concatenate([runs.first[full], start[single]])
    end = np.concatenate([runs.last[full], start[single]]) + length
    return [(p, begin[piece == i], end[piece == i]) for i, p in enumerate(texts)]


_MESSAGE = "batch int, part int, round int, hashes binary, owners binary, wholes binary"
_ANSWER = "batch int, part int, round int, bits binary"


def _read_answers(table: pa.Table | None, rounds: int) -> list[np.ndarray]:
    rows = table.sort_by([("round", "ascending"), ("part", "ascending")]).to_pylist() if rounds else []
    return [np.frombuffer(b"".join(r["bits"] for r in rows if r["round"] == i), np.uint8) for i in range(rounds)]


def _asker(rounds: int, ranges: int, length: int):
    """Send the question of a round; answers of earlier rounds travel along in a message to the batch itself."""
    def ask(batch: int, docs, table) -> pa.Table:
        answers = _read_answers(table, rounds)
        question = _examine(docs, answers, length)
        bounds = range_bounds(question.hashes, ranges)
        rows = [(batch, part, rounds, question.hashes[a:b].tobytes(), pack_integers(question.owners[a:b]),
                 question.wholes[a:b].tobytes() if not rounds else b"")
                for part, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if b > a]
        rows += [(batch, -1 - batch, i, a.tobytes(), b"", b"") for i, a in enumerate(answers)]
        schema = pa.schema([("batch", pa.int32()), ("part", pa.int32()), ("round", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary()),
                            ("wholes", pa.binary())])
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)], schema=schema)

    if rounds:
        return lambda key, docs, table: ask(key[0].as_py(), docs, table)
    return lambda key, docs: ask(key[0].as_py(), docs, None)


def _first_owner(key, table):
    """For each message of a range, whether another batch has a smaller owner for each hash."""
    if key[0].as_py() < 0:
        return table.select(["batch", "part", "round", "hashes"]).rename_columns(["batch", "part", "round", "bits"])
    hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    owners = np.concatenate([unpack_integers(x) for x in table["owners"].to_pylist()])
    wholes = np.frombuffer(b"".join(table["wholes"].to_pylist()), "<u4") if table["round"][0].as_py() == 0 else np.ones(len(owners), "<u4")
    asked = Question(np.concatenate(hashes), owners, wholes)
    codes = (owners > asked.owners[asked.which]) + 2 * (asked.wholes[asked.which] == 0).astype(np.uint8)
    beaten = np.split(codes.astype(np.uint8), np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"batch": table["batch"], "part": table["part"], "round": table["round"],
                     "bits": pa.array([b.tobytes() for b in beaten], pa.binary())})


def _remover(length: int):
    def remove(key, docs, table):
        spans, sizes, kept = [], [], []
        for piece, begin, end in _examine(docs, _read_answers(table, 3), length):
            size = len(piece.data) + 1
            gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
            for a, b in zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist()):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist()
                spans.append([{"begin": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                sizes.append(b - a)
                kept.append((piece.data[a:b][~own] if edges else piece.data[a:b]).tobytes())
        return pa.table({"row": docs["row"], "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(
            spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})
    return remove


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Cut from every document the bytes covered by a string of ``length`` bytes that starts in a smaller document.

    Columns: doc_id, n_bytes, removed (spans of UTF-8 bytes) and kept (the remaining bytes; a cut can fall within a
    character). Strings are judged on the input, never across documents. Ids are integers; a document without an id is
    larger than all others, and rows with the same id take nothing from each other. A null text is empty.
    """
    last = F.lit(2**63 - 1)
    dealt, n = deal_batches(docs.select(F.coalesce(F.col(doc_id).cast("long"), last).alias("doc_id"), F.col(doc_id).cast("long").alias("row"),
                                        F.coalesce(F.col(text), F.lit("")).alias("text")), "text", "doc_id", batch_bytes)
    by_batch = dealt.groupBy("batch")
    asked = by_batch.applyInArrow(_asker(0, n, length), _MESSAGE)
    for rounds in (1, 2, 3):
        # A number of its own keeps adaptive execution from joining the ranges into tasks that grow with the corpus.
        answers = by_batch.cogroup(asked.repartition(n, "part").groupBy("part").applyInArrow(_first_owner, _ANSWER).groupBy("batch"))
        if rounds < 3:
            asked = answers.applyInArrow(_asker(rounds, n, length), _MESSAGE)
    return answers.applyInArrow(_remover(length), "row long, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary"
                                ).withColumnRenamed("row", "doc_id")
