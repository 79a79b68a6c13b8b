"""Write documents as flat files of token ids that training jobs map into memory, and read them back.

A folder of token files holds shards in the order of the documents. A shard is three files: ``.ids``, the unsigned integers
of all its tokens end to end; ``.offsets``, where each document begins, as 64-bit integers counted from the shard's first
token and ended by the number of its tokens; and ``.documents``, the documents' ids as an Arrow file. The table ``shards``
says what comes before each shard, so the place of any token in the whole is one sum.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailsight.llm.bytebpe import shared_tokenizer
from trailsight.llm.textbytes import pieces

#: A shard is closed after the piece of text with which it reaches so many tokens.
SHARD_TOKENS = 64 << 20
#: Tokens that are handed to Spark at a time when shards are read; a single longer document is handed over whole.
SLICE_TOKENS = 1 << 20


class _ShardWriter:
    """The three files of a shard, written as streams."""

    def __init__(self, folder: str, id_type: str, doc_ids: pa.DataType):
        store, path = fs.FileSystem.from_uri(folder)
        # a name of its own for every attempt of a task: only those of finished tasks are listed
        self.name, self.id_type = f"tokens-{uuid.uuid4().hex}", id_type
        self.ids, self.offsets, documents = (store.open_output_stream(f"{path}/{self.name}.{kind}") for kind in ("ids", "offsets", "documents"))
        self.sink, self.documents = documents, pa.ipc.new_file(documents, pa.schema([("doc_id", doc_ids)]))
        self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.ids.write(ids.astype(self.id_type).tobytes())
        self.offsets.write((bounds[:-1] + self.n_tokens).astype("<i8").tobytes())
        self.documents.write_batch(pa.RecordBatch.from_arrays([doc_ids], names=["doc_id"]))
        self.n_tokens, self.n_documents = self.n_tokens + len(ids), self.n_documents + len(doc_ids)

    def close(self) -> tuple[str, int, int]:
        self.offsets.write(np.array([self.n_tokens], "<i8").tobytes())
        self.documents.close()
        for file in (self.ids, self.offsets, self.sink):
            file.close()
        return self.name, self.n_documents, self.n_tokens


def _write(folder: str, tokenizer_file: str, end_id: int, id_type: str, shard_tokens: int):
    def run(batches):
        tokenizer, shard, done = shared_tokenizer(tokenizer_file), None, []
        for batch in batches:
            for piece in pieces(batch["text"]):
                ids, bounds = tokenizer.encode(piece, end_id)
                shard = shard or _ShardWriter(folder, id_type, batch["doc_id"].type)
                shard.add(batch["doc_id"].slice(piece.first, piece.rows), ids, bounds)
                if shard.n_tokens >= shard_tokens:
                    done.append(shard.close())
                    shard = None
        if shard:
            done.append(shard.close())
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"part": part, "place": i, "name": n, "n_documents": d, "n_tokens": t} for i, (n, d, t) in enumerate(done)],
                                         pa.schema([("part", pa.int32()), ("place", pa.int32()), ("name", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the tokens of all documents, each ended by ``end_id``, in ascending order of their ids.

    Ids take two bytes each if the vocabulary allows it, else four. Every row is a document of its own: rows that share an
    id stand together in a fixed order, and those without one come first. A null or empty text is the end id alone. An
    empty table gives a folder without shards. The driver sees one row per shard, from which it sums up what comes before each.
    """
    spark = docs.sparkSession
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    largest = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
    id_type = "<u2" if largest < 1 << 16 else "<u4"
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = plain.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(_write(folder, tokenizer_file, end_id, id_type, shard_tokens),
                                 "part int, place int, name string, n_documents long, n_tokens long").collect()
    shards = sorted(written)
    first_documents, first_tokens = ([0, *accumulate(r[k] for r in shards)] for k in ("n_documents", "n_tokens"))
    rows = [(i, r["name"], id_type, first_documents[i], r["n_documents"], first_tokens[i], r["n_tokens"]) for i, r in enumerate(shards)]
    spark.createDataFrame(rows, "shard int, name string, id_type string, first_document long, n_documents long, first_token long, n_tokens long") \
        .coalesce(1).write.parquet(f"{folder}/shards")


def _map(store: fs.FileSystem, path: str) -> pa.Buffer:
    """A file's content: mapped into memory if the file is local, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


class Shard:
    """One shard: its token ids, where its documents begin, and their ids."""

    def __init__(self, folder: str, name: str, id_type: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.ids = np.frombuffer(_map(store, f"{path}/{name}.ids"), id_type)
        self.offsets = np.frombuffer(_map(store, f"{path}/{name}.offsets"), "<i8")
        self.documents = pa.ipc.open_file(_map(store, f"{path}/{name}.documents")).read_all()["doc_id"]


class TokenFiles:
    """Random access to the tokens of a folder, for training jobs outside Spark. Shards are opened when first used."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.folder, self.open = folder, {}
        self.shards = sorted(pq.read_table(f"{path}/shards", filesystem=store).to_pylist(), key=lambda r: r["shard"])
        last = self.shards[-1] if self.shards else {k: 0 for k in ("first_document", "n_documents", "first_token", "n_tokens")}
        self.n_documents, self.n_tokens = last["first_document"] + last["n_documents"], last["first_token"] + last["n_tokens"]

    def _shard(self, key: str, at: int) -> tuple[dict, Shard]:
        row = self.shards[bisect_right(self.shards, at, key=lambda r: r[key]) - 1]
        if row["shard"] not in self.open:
            self.open[row["shard"]] = Shard(self.folder, row["name"], row["id_type"])
        return row, self.open[row["shard"]]

    def document(self, number: int) -> np.ndarray:
        """The tokens of the document at this place in the order of all, counted from 0."""
        if not 0 <= number < self.n_documents:
            raise IndexError(number)
        row, shard = self._shard("first_document", number)
        begin, end = shard.offsets[number - row["first_document"]:][:2]
        return shard.ids[begin:end]

    def window(self, start: int, length: int) -> np.ndarray:
        """``length`` tokens from any place on, across documents and shards; fewer at the end."""
        if start < 0:
            raise IndexError(start)
        parts, stop = [np.zeros(0, "<u2")], min(start + length, self.n_tokens)
        while start < stop:
            row, shard = self._shard("first_token", start)
            parts.append(shard.ids[start - row["first_token"]:stop - row["first_token"]])
            start += len(parts[-1])
        return np.concatenate(parts) if len(parts) != 2 else parts[1]


def _documents(folder: str):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["name"], row["id_type"])
                first, offsets = 0, shard.offsets
                while first < row["n_documents"]:
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_TOKENS, "right")) - 1)
                    some = offsets[first:last + 1]
                    ids = shard.ids[some[0]:some[-1]].astype("<u4")
                    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer((some - some[0]) * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [shard.documents.slice(first, last - first).combine_chunks(), pa.array(some[:-1] + row["first_token"]), pa.array(np.diff(some)), data.cast(pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    first = last
    return run


def read_token_files(spark: SparkSession, folder: str, doc_id_type: str = "long") -> DataFrame:
    """One row per document: doc_id, start (all tokens before it), n_tokens, and ids as little-endian 32-bit integers."""
    shards = spark.read.parquet(f"{folder}/shards")
    spread = shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(_documents(folder), f"doc_id {doc_id_type}, start long, n_tokens long, ids binary")
