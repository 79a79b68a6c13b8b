"""Score texts with a smoothed n-gram model that falls back to shorter contexts.

The scores are those of a weighted backoff automaton: a state for the words just read, an arc for every word that followed
them in training, and a failure arc to the state of one word less, whose weight pays for all words that never followed.

The automaton of a large corpus fits no single machine, so no table of states is built. Each batch of documents fetches the
counts of just the n-grams in its own texts, and works out from them the weight of the arcs taken at each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.llm.exchange import BATCH_BYTES, deal_batches, pack_integers, range_bounds, unpack_integers
from trailsight.llm.textbytes import LOWER, NOT_SPACE, SpanHashes, mix, pieces, words

#: Bits of a longer n-gram's hash that are used. Fewer bits move fewer bytes; of 10 billion n-grams, one in 7 million shares its count.
_LONGER = np.uint64(2**64 - 2**8)
#: The token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and then its end; and the number of tokens of each text."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in pieces(texts.combine_chunks()):
        data = LOWER[piece.data]
        begin, end, first = words(piece, NOT_SPACE, data)
        hashes.append(np.insert(SpanHashes(data).of(begin, end), first[1:], END))
        counts.append(np.diff(first) + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def _ngrams(tokens: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to ``order``, the hash of the n-gram that ends at each token; 0 where the text is too short for it."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = [tokens]
    for n in range(2, order + 1):
        longer = np.zeros_like(tokens)
        longer[1:] = mix(out[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:])
        longer[place < n - 1] = 0
        out.append(longer)
    return [tokens, *(grams & _LONGER for grams in out[1:])]


def _pack(values: np.ndarray) -> bytes:
    """Compressed integers. Bytes of equal significance form a block, as small counts and random bits need different codes."""
    packed, out = memoryview(pack_integers(values)), zstandard.ZstdCompressor(level=1).compressobj()
    n = max(len(values), 1)
    return b"".join(x for i in range(0, len(packed), n) for x in (
        out.compress(packed[i:i + n]), out.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))) + out.flush()


def _unpack(data: bytes) -> np.ndarray:
    return unpack_integers(zstandard.ZstdDecompressor().decompressobj().decompress(data))


def _pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the steps between them, which are smaller numbers."""
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data).view(np.uint64), dtype=np.uint64)


def _ask(order: int, ranges: int):
    def run(key, table):
        tokens, counts = _tokens(table["text"])
        learn = np.repeat(table["learn"].to_numpy(), counts)
        rows = {"batch": [], "part": [], "n": [], "hashes": [], "counts": []}
        for n, grams in enumerate(_ngrams(tokens, counts, order), 1):
            asked = np.unique(grams[grams != 0])
            learned, times = np.unique(grams[learn & (grams != 0)], return_counts=True)
            own = np.zeros(len(asked), np.int64)
            own[np.searchsorted(asked, learned)] = times
            bounds = range_bounds(asked, ranges)
            # every range is asked about single tokens, as its answer also says how many it has
            for part in range(ranges) if n == 1 else np.flatnonzero(np.diff(bounds)).tolist():
                at = slice(bounds[part], bounds[part + 1])
                for name, value in zip(rows, (key[0].as_py(), part, n, _pack_sorted(asked[at]), _pack(own[at]))):
                    rows[name].append(value)
        return pa.table(rows, schema=pa.schema([("batch", pa.int32()), ("part", pa.int32()), ("n", pa.int32()),
                                                ("hashes", pa.binary()), ("counts", pa.binary())]))
    return run


def _answer(key, table):
    """Total counts for every message of a range, and its numbers of tokens and of distinct tokens."""
    asked = [_unpack_sorted(x) for x in table["hashes"].to_pylist()]
    known, which = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([_unpack(x) for x in table["counts"].to_pylist()])
    totals = np.bincount(which, counts, len(known)).astype(np.int64)
    answers = np.split(totals[which], np.cumsum([len(x) for x in asked])[:-1])
    n = len(asked)
    return pa.table({"batch": table["batch"], "part": table["part"], "n": table["n"],
                     "totals": pa.array([_pack(a) for a in answers], pa.binary()),
                     "tokens": pa.array([int(totals.sum())] * n, pa.int64()), "types": pa.array([int((totals > 0).sum())] * n, pa.int64())})


def _read_texts(order: int, strength: float):
    def run(key, docs, answers):
        answers = answers.sort_by([("n", "ascending"), ("part", "ascending")])
        tokens, counts = _tokens(docs["text"])
        all_tokens, all_types = (sum(answers.filter(pc.equal(answers["n"], 1))[c].to_pylist()) for c in ("tokens", "types"))
        begins = np.cumsum(counts) - counts
        shares, before, base, known = None, None, None, None
        for n, grams in enumerate(_ngrams(tokens, counts, order), 1):
            totals = np.concatenate([np.zeros(0, np.int64), *map(_unpack, answers.filter(pc.equal(answers["n"], n))["totals"].to_pylist())])
            present = np.flatnonzero(grams)
            seen = np.zeros(len(grams))
            seen[present] = totals[np.unique(grams[present], return_inverse=True)[1]]
            if n == 1:
                shares = (seen + 1) / (all_tokens + all_types + 1)
                base, known = np.log10(shares), seen > 0
            else:
                # the arc, if any, plus the failure arc of the state before: both weigh by how often that state was seen
                state = np.where(grams != 0, np.append(0, before[:-1]), 0)
                shares = (seen + strength * shares) / (state + strength)
            before = seen
        total = lambda x: np.add.reduceat(x, begins)
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": counts, "n_known": total(known.astype(np.int64)),
                         "train_tokens": np.full(len(counts), all_tokens), "base_score": total(base), "score": total(np.log10(shares))})
    return run


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", order: int = 3,
                strength: float = 20.0, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``learn`` holds.

    Tokens are words between white space, with A-Z lower-cased, and one end per text; a null or empty text is its end
    alone. Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (single tokens with one
    added to each count) and score (n-grams up to ``order``, each smoothed by ``strength`` occurrences of the shorter).
    Every row is a text of its own.
    """
    kind = dict(docs.dtypes)[doc_id]
    dealt, n = deal_batches(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                                        F.coalesce(learn, F.lit(False)).alias("learn")), "text", "doc_id", batch_bytes)
    asked = dealt.groupBy("batch").applyInArrow(_ask(order, n), "batch int, part int, n int, hashes binary, counts binary")
    answers = asked.groupBy("part", "n").applyInArrow(_answer, "batch int, part int, n int, totals binary, tokens long, types long")
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _read_texts(order, strength), f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
