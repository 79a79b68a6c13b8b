"""Align the tokens that two tokenizers make of the same text, and count how often their ids meet in the whole corpus.

All work on tokens is done on whole Arrow columns: lists of ids are flattened, running sums of token lengths give the byte
at which each token ends, and a join on these ends finds where both tokenizers cut. Tasks count the pairs of ids of a block
of documents, and Spark adds up the blocks' counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor

from trailsight.llm.bytebpe import ByteTokenizer, WordTokenizer
from trailsight.llm.textbytes import pieces, release_memory
from trailsight.session import run_dir

#: Memory for the links of documents whose pairs of ids are counted together before they are shuffled.
BLOCK_BYTES = 32 << 20
#: Documents that are described at a time.
SLICE_ROWS = 500


class Vocabulary:
    """The bytes of every token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.sizes = pa.array(tokens, pa.large_binary()), pa.array(list(map(len, tokens)), pa.int64())
        #: How ids are stored.
        self.id_type = "<u2" if len(tokens) <= 1 << 16 else "<u4"

    def ends(self, ids: pa.Array) -> pa.Array:
        """The byte at which each token ends, for lists of ids, counted through all documents."""
        return pc.cumulative_sum(self.sizes.take(pc.list_flatten(ids)))

    def join(self, ids: pa.Array) -> tuple[memoryview, list[int]]:
        """The bytes of all tokens end to end, and where those of each list begin; one more entry for the end."""
        data = self.tokens.take(pc.list_flatten(ids)).buffers()[2]
        return memoryview(data or b"").cast("B"), np.append(0, self.ends(ids).to_numpy())[ids.offsets.to_numpy()].tolist()

    def pack(self, ids: pa.Array) -> pa.Array:
        """Lists of ids as binary values."""
        kind = np.dtype(self.id_type)
        data = pc.list_flatten(ids).to_numpy().astype(kind)
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy())) * kind.itemsize
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())

    def unpack(self, data: pa.Array) -> pa.Array:
        """Lists of ids from what ``pack`` gave."""
        kind = np.dtype(self.id_type)
        offsets = np.append(0, np.cumsum(pc.binary_length(data).to_numpy().astype(np.int64))) // kind.itemsize
        return pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(data.to_pylist()), kind).astype(np.uint32))


class PieceTokenizer(WordTokenizer):
    """Gives the ids of ``SentencePieceProcessor.encode(text)`` for texts that have a space put before them.

    Words begin at the first of the spaces before them. The model must have no piece with a space after another character.
    """

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces_ = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("\u2581" in p.lstrip("\u2581") for p in pieces_):
            raise ValueError(f"{path} has pieces that go on after a word's end")
        self.space = self.model.piece_to_id("\u2581")

    def _word_starts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        space = np.frombuffer(data, np.uint8) == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        return np.flatnonzero(begins)

    def _word_ids(self, data: bytes, begin: list[int], end: list[int]) -> list[list[int]]:
        found = self.model.encode([data[a + 1:b].decode() for a, b in zip(begin, end)], num_threads=1)  # the model adds a space
        return [ids or [self.space] for ids in found]


class TokenizerPair:
    """A byte-level BPE, given a space before the text, and a SentencePiece model, which adds that space itself."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first, self.second = ByteTokenizer(byte_file, plain=True), PieceTokenizer(piece_file)
        byte_of = {chr(c): b for b, c in self.first.alphabet.items()}
        names = {i: n for n, i in self.first.tokenizer.get_vocab().items()}
        self.a = Vocabulary([bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)])
        model = self.second.model
        byte, name = model.is_byte, model.id_to_piece
        self.b = Vocabulary([bytes.fromhex(name(i)[3:5]) if byte(i) else name(i).replace("\u2581", " ").encode()
                             for i in range(model.get_piece_size())])
        # every id as it is written before each sign
        a, b = range(len(self.a.tokens)), range(len(self.b.tokens))
        self.written = pa.array([f"{i}{sign}" for ids, sign in ((a, ","), (a, "|"), (b, ","), (b, ";"), (b, "")) for i in ids], pa.large_string())

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        """Runs of documents: the number of the first, and each one's ids by both tokenizers.

        A document has none if it is null or empty, or if the bytes of either's tokens are not the text after a space.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        space, nothing = (pa.scalar(t, pa.large_string()) for t in (" ", ""))
        spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        for piece in pieces(spaced):
            encoded = (t.encode(piece, 0) for t in (self.first, self.second))
            a, b = (pa.LargeListArray.from_arrays(at - np.arange(len(at)), np.delete(ids, at[1:] - 1)) for ids, at in encoded)  # without end ids
            text, at = memoryview(piece.data), piece.bounds.tolist()
            same = np.ones(piece.rows, bool)
            for lists, vocabulary in ((a, self.a), (b, self.b)):
                joined, begin = vocabulary.join(lists)
                same &= [joined[i:j] == text[k:m] for i, j, k, m in zip(begin, begin[1:], at, at[1:])]
            none = pa.scalar([], a.type)
            yield piece.first, *(pc.if_else(pa.array(same), lists, none) for lists in (a, b))


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> TokenizerPair:
    """One pair for all tasks of a worker process."""
    return TokenizerPair(byte_file, piece_file)


class Links(NamedTuple):
    """Overlapping tokens in text order: where the first of both ends, their document's number, their ids, whether both end there."""

    end: np.ndarray
    document: np.ndarray
    a: np.ndarray
    b: np.ndarray
    together: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """Both ids as one number."""
        return self.a << 32 | self.b


def link_tokens(tokenizers: TokenizerPair, a: pa.Array, b: pa.Array) -> Links:
    """All pairs of overlapping tokens, for each document's ids by two tokenizers.

    Between one token end and the next, of either tokenizer, lies one token of each. So every overlap belongs to just one
    end: that at which the first of its two tokens stops. Documents begin and end together, so no overlap crosses them.
    """
    left = pa.table({"end": tokenizers.a.ends(a), "a": pc.list_flatten(a), "document": pc.list_parent_indices(a)})
    right = pa.table({"end": tokenizers.b.ends(b), "b": pc.list_flatten(b)})
    joined = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end")
    together = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"]))
    columns = (pc.fill_null_backward(joined[c]).to_numpy().astype(np.int64) for c in ("end", "document", "a", "b"))
    return Links(*columns, together.to_numpy())


def _counted(pairs: list[np.ndarray]) -> dict[str, pa.Array]:
    """The number of times that each pair occurs."""
    counts = pa.table({"pair": np.concatenate(pairs)}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
    return {"pair": counts["pair"].combine_chunks(), "n": counts["pair_count"].combine_chunks()}


def _count_pairs(byte_file: str, piece_file: str, doc_ids: pa.DataType, block_bytes: int):
    """Each document's tokens, and for each block of documents a row per pair of ids that overlaps in it."""
    schema = pa.schema([("block", pa.int64()), ("doc_id", doc_ids), ("a", pa.binary()), ("b", pa.binary()), ("pair", pa.int64()), ("n", pa.int64())])

    def rows(block: int, **columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = pa.array(np.full(n, block))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def run(batches):
        tokenizers, pairs, size = _tokenizers(byte_file, piece_file), [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, a, b in tokenizers.encode(batch["text"]):
                yield rows(block, doc_id=batch["doc_id"].slice(first, len(a)), a=tokenizers.a.pack(a), b=tokenizers.b.pack(b))
                pairs.append(link_tokens(tokenizers, a, b).pairs)
                size += 8 * len(pairs[-1])
                if size >= block_bytes:
                    yield rows(block, **_counted(pairs))
                    block, pairs, size = block + 1, [], 0
        if pairs:
            yield rows(block, **_counted(pairs))
        release_memory()
    return run


def write_groups(tokenizers: TokenizerPair, a: pa.Array, b: pa.Array, links: Links) -> pa.Array:
    """Each document's groups as text: ids by the first tokenizer, a bar, ids by the second; semicolons between groups."""
    ends_a, ends_b = tokenizers.a.ends(a).to_numpy(), tokenizers.b.ends(b).to_numpy()
    common = links.end[links.together]
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    size_a, size_b = len(tokenizers.a.tokens), len(tokenizers.b.tokens)
    final = np.zeros(len(ends_b), np.int64)
    final[b.offsets.to_numpy()[1:][pc.list_value_length(b).to_numpy() > 0] - 1] = 1
    which = np.zeros(len(ends_a) + len(ends_b), np.int64)
    which[np.arange(len(ends_a)) + np.searchsorted(group_b, group_a)] = pc.list_flatten(a).to_numpy() + size_a * (ends_a == common[group_a])
    which[np.arange(len(ends_b)) + np.searchsorted(group_a, group_b, "right")] = (
        2 * size_a + pc.list_flatten(b).to_numpy() + size_b * ((ends_b == common[group_b]) + final))
    text = tokenizers.written.take(pa.array(which))
    offsets = np.frombuffer(text.buffers()[1], np.int64)[a.offsets.to_numpy() + b.offsets.to_numpy()]
    return pa.LargeStringArray.from_buffers(len(a), pa.py_buffer(offsets), text.buffers()[2])


def _describe(byte_file: str, piece_file: str):
    """Counts and groups of a block's documents, given the corpus counts of the block's pairs."""
    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        tokenizers, out = _tokenizers(byte_file, piece_file), []
        known = counts["pair"].combine_chunks()
        total, best = counts["total"].to_numpy(), counts["best"].to_numpy()
        for first in range(0, docs.num_rows, SLICE_ROWS):
            some = docs.slice(first, SLICE_ROWS)
            a, b = tokenizers.a.unpack(some["a"]), tokenizers.b.unpack(some["b"])
            links = link_tokens(tokenizers, a, b)
            place = pc.index_in(pa.array(links.pairs), known).to_numpy()

            def summed(values: np.ndarray) -> np.ndarray:
                ends = np.searchsorted(links.document, np.arange(some.num_rows + 1))
                return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])

            out.append(pa.table({
                "doc_id": some["doc_id"], "n_a": pc.list_value_length(a).cast(pa.int64()), "n_b": pc.list_value_length(b).cast(pa.int64()),
                "n_groups": summed(links.together), "n_links": summed(np.ones(len(place))), "n_best": summed(best[place]),
                "count_sum": summed(total[place]), "groups": write_groups(tokenizers, a, b, links).cast(pa.string())}))
        release_memory()
        return pa.concat_tables(out)
    return run


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How two tokenizers cut each text, and how usual each meeting of their ids is.

    ``byte_file`` is a byte-level BPE of the tokenizers library and ``piece_file`` a SentencePiece model. Special tokens in a
    text are text. Tokens of both that share bytes are linked, and the ends that both have in common cut a document into
    groups. Columns: doc_id; n_a and n_b, the numbers of tokens; n_groups; n_links; n_best, the links to that id of the first
    tokenizer which the second's id meets most often in all documents (ties included); count_sum, the sum over all links of
    how often the corpus has a link of the same two ids; and ``groups`` as text, such as ``5,7|12;9|3,4``.

    Every row is a document of its own, whatever its id. Texts that are null or empty, or that the tokens of either do not
    spell exactly, have zeros and an empty text. Tokens are written once to the shared folder. Only counts per block of
    documents are shuffled by pair, so a pair that every document has costs one row per block.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    kind = dict(docs.dtypes)[doc_id]
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counted = plain.mapInArrow(_count_pairs(byte_file, piece_file, to_arrow_type(plain.schema["doc_id"].dataType), block_bytes),
                               f"block long, doc_id {kind}, a binary, b binary, pair long, n long")
    counted.write.option("compression", "zstd").parquet(path)
    # read twice, as Spark can't tell apart the columns of one table on both sides of a cogroup
    texts = spark.read.parquet(path).where("pair is null").select("block", "doc_id", "a", "b")
    pairs = spark.read.parquet(path).where("pair is not null").select("block", "pair", "n")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    # one row per id of the second tokenizer at most
    most = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))
    known = totals.join(F.broadcast(most), second == F.col("second")).select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = pairs.join(known, "pair").select("block", "pair", "total", "best")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _describe(byte_file, piece_file),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
