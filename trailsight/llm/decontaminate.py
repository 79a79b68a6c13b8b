"""Find benchmark passages in training documents with suffix arrays, and drop the documents they contaminate.

The documents are the shards: each piece of a few megabytes gets a suffix array of its word sequence, in which every
benchmark suffix is looked up by binary search. Suffixes that begin with a word no benchmark item has cannot match and
are left out of the array. The benchmark travels to the documents, in blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsight.llm.columns import free_name
from trailsight.llm.textbytes import LOWER, SpanHashes, pieces, repeat_ranges, words

#: Words are runs of digits, letters and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

BLOCK_BYTES = 8 << 20
FOUND = "struct<n_words:bigint,matches:array<struct<item_id:string,item_start:int,doc_start:int,length:int>>>"
_ARROW = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([
    ("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())])))])


def _word_hashes(piece) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[piece.data]
    begin, end, first = words(piece, WORD_BYTES, data)
    return SpanHashes(data).of(begin, end), first


class Suffixes(NamedTuple):
    """The benchmark's suffixes, each cut to one window, as sortable strings of word numbers."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus one
    maybe: np.ndarray  # whether any vocabulary hash has these top 20 bits
    names: list[str]
    keys: np.ndarray  # distinct windows
    lengths: np.ndarray  # their words
    first: np.ndarray  # where each window's places begin in the next two
    item: np.ndarray
    start: np.ndarray
    window: int


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray, maybe: np.ndarray) -> np.ndarray:
    """The number of each word; 0 for words that the benchmark does not have."""
    out = np.zeros(len(hashes), ">u4")
    at = np.flatnonzero(maybe[(hashes >> np.uint64(44)).astype(np.int64)])
    place = np.searchsorted(vocabulary, hashes[at])
    known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes[at]
    out[at[known]] = place[known] + 1
    return out


def _keys(numbers: np.ndarray, at: np.ndarray, left: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` words from each position on as one string; words beyond the ``left`` ones are 0."""
    padded = np.concatenate([numbers, np.zeros(window, ">u4")])
    table = padded[at[:, None] + np.arange(window)]
    table[np.arange(window) >= left[:, None]] = 0
    return np.ascontiguousarray(table).view(f"S{4 * window}").ravel()


def prepare_benchmark(items: pa.Table, window: int) -> Suffixes:
    """Every window of a block of items (columns item_id and text)."""
    hashes, item, start, left = [np.zeros(0, np.uint64)], *([np.zeros(0, np.int64)] for _ in range(3))
    for piece in pieces(items["text"].combine_chunks()):
        own, first = _word_hashes(piece)
        n = np.diff(first)
        hashes.append(own)
        item.append(np.repeat(np.arange(piece.rows) + piece.first, n))
        start.append(np.arange(len(own)) - np.repeat(first[:-1], n))
        left.append(np.repeat(n, n) - start[-1])
    hashes, item, start, left = map(np.concatenate, (hashes, item, start, left))
    vocabulary = np.unique(hashes)
    maybe = np.zeros(1 << 20, bool)
    maybe[(vocabulary >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero((left >= window) | (start == 0))
    keys = _keys(_numbers(hashes, vocabulary, maybe), at, left[at], window)
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    at = at[order]
    return Suffixes(vocabulary, maybe, [str(x) for x in items["item_id"].to_pylist()], keys,
                    np.minimum(left[at[first]], window), np.append(first, len(at)), item[at], start[at], window)


def find_in_piece(piece, bench: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Words per document, and the longest matches as rows (document, item, item_start, doc_start, length)."""
    hashes, first = _word_hashes(piece)
    n_words = np.diff(first)
    numbers = _numbers(hashes, bench.vocabulary, bench.maybe)
    # known words in a row from each position on, up to the document's end
    stop = np.zeros(len(numbers) + 1, bool)
    stop[np.flatnonzero(numbers == 0)] = True
    stop[first] = True
    stops = np.flatnonzero(stop)
    places = np.arange(len(numbers))
    run = np.where(numbers == 0, 0, stops[np.minimum(np.searchsorted(stops, places, "right"), len(stops) - 1)] - places)
    at = np.flatnonzero(run >= bench.lengths.min(initial=bench.window))
    if not len(at):
        return n_words, np.zeros((0, 5), np.int64)
    keys = _keys(numbers, at, run[at], bench.window)
    order = np.argsort(keys, kind="stable")
    suffixes, at = keys[order], at[order]
    low = np.searchsorted(suffixes, bench.keys, "left")
    padding = np.where(np.arange(bench.window) >= bench.lengths[:, None], 0xFFFFFFFF, 0).astype(">u4")
    tops = (np.ascontiguousarray(bench.keys).view(">u4").reshape(-1, bench.window) | padding).astype(">u4")
    high = np.searchsorted(suffixes, tops.view(f"S{4 * bench.window}").ravel(), "right")
    found = np.flatnonzero(high > low)
    if not len(found):
        return n_words, np.zeros((0, 5), np.int64)
    # every occurrence of every found window with each of its places in the benchmark
    hits = high[found] - low[found]
    where, which = at[repeat_ranges(low[found], hits)], np.repeat(found, hits)
    times = np.diff(bench.first)[which]
    place = repeat_ranges(bench.first[which], times)
    where, which = np.repeat(where, times), np.repeat(which, times)
    item, item_start = bench.item[place], bench.start[place]
    # occurrences that go on in step are one longer match
    order = np.lexsort((where, where - item_start, item))
    where, which, item, item_start = where[order], which[order], item[order], item_start[order]
    doc = np.searchsorted(first, where, "right") - 1
    new = np.ones(len(where), bool)
    new[1:] = (np.diff(where) != 1) | (np.diff(item_start) != 1) | (np.diff(item) != 0) | (np.diff(doc) != 0)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(where)) - 1
    length = where[ends] - where[begins] + bench.lengths[which[ends]]
    out = np.stack([doc[begins], item[begins], item_start[begins], where[begins] - first[doc[begins]], length], 1)
    return n_words, out[np.argsort(out[:, 0], kind="stable")]


def _matches_column(texts: pa.Array, bench: Suffixes) -> pa.Array:
    n_words, found = [np.zeros(0, np.int64)], [np.zeros((0, 5), np.int64)]
    for piece in pieces(texts):
        n, rows = find_in_piece(piece, bench)
        n_words.append(n)
        found.append(rows + [piece.first, 0, 0, 0, 0])
    n_words, found = np.concatenate(n_words), np.concatenate(found)
    spans = pa.StructArray.from_arrays(
        [pa.array(bench.names, pa.string()).take(pa.array(found[:, 1]))] + [pa.array(found[:, i].astype(np.int32)) for i in (2, 3, 4)],
        names=["item_id", "item_start", "doc_start", "length"])
    offsets = np.searchsorted(found[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(n_words), pa.ListArray.from_arrays(pa.array(offsets), spans)], fields=list(_ARROW))


def _benchmark_blocks(items: DataFrame, block_bytes: int):
    """The items as Arrow tables of about ``block_bytes`` each; equal rows share a block."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // block_bytes) + 1
    for i in range(n):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow()


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = 13, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: a struct of n_words and matches.

    ``matches`` are the longest verbatim matches of at least ``window`` words between the document and an item; an item
    of fewer words must occur whole. Null texts have no words; items without an id or a word match nothing.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).dropna()
    name = free_name(docs, "benchmark_matches")
    found = []
    for block in _benchmark_blocks(items, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(prepare_benchmark(block, window))
        found.append(F.arrow_udf(_searcher(shared), FOUND)(F.col(text)))
    blocks = F.col(name)
    joined = F.struct(blocks[0]["n_words"].alias("n_words"), F.flatten(F.transform(blocks, lambda b: b["matches"])).alias("matches"))
    return docs.withColumn(name, F.array(*found)).withColumn(name, joined), name


def _searcher(shared):
    def search(texts: pa.Array) -> pa.Array:
        return _matches_column(texts, shared.value)
    return search


def words_hit(matches: Column) -> Column:
    """Number of document words inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_start"].alias("a"), (m["doc_start"] + m["length"]).alias("b"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    add = lambda acc, s: F.struct(F.greatest(acc["end"], s["b"]).alias("end"), (
        acc["total"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["end"], s["a"]))).alias("total"))
    return F.aggregate(spans, zero, add, lambda acc: acc["total"])


def is_contaminated(found: Column, min_percent: int = 5) -> Column:
    """Whether matches cover at least ``min_percent`` percent of the document's words."""
    hit = words_hit(found["matches"])
    return (hit > 0) & (100 * hit >= min_percent * found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that benchmark passages contaminate; all columns stay as they are."""
    marked, name = match_benchmark(docs, benchmark, **options)
    return marked.where(~is_contaminated(F.col(name))).drop(name)
