"""Token files against the tokenizer library: odd rows, many shards, random access and an empty table."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trailsight.llm import queries, token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(docs):
    """(doc_id, tokens with the end id 2) by plain calls of the library."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in docs]


@pytest.fixture(scope="module")
def folder(spark, odd_frame):
    path = tempfile.mkdtemp(prefix="token-files-")
    token_files.write_token_files(odd_frame, path, VOCABULARY, end_id=2, shard_tokens=500)
    return path


def test_odd_rows_come_back_in_order(spark, folder, odd_docs):
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    found = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    by_id = [d for d, _ in found]
    assert by_id == sorted(by_id, key=lambda d: (d is not None, d))
    assert sorted(found, key=str) == sorted(encoded(odd_docs), key=str)


def test_random_access_across_shards(spark, folder, odd_docs):
    files = token_files.TokenFiles(folder)
    assert len(files.shards) > 3 and files.n_documents == len(odd_docs)
    whole = np.concatenate([files.document(i) for i in range(files.n_documents)])
    assert len(whole) == files.n_tokens and whole.dtype == np.uint16
    for start, length in ((0, 10), (490, 700), (files.n_tokens - 5, 100), (files.n_tokens, 3), (0, files.n_tokens)):
        assert np.array_equal(files.window(start, length), whole[start:start + length])
    with pytest.raises(IndexError):
        files.document(files.n_documents)


def test_wide_ids_take_four_bytes(spark):
    path = tempfile.mkdtemp(prefix="token-files-")
    token_files.write_token_files(spark.createDataFrame([("a", "one two")], "doc_id string, text string"), path, VOCABULARY, end_id=1 << 20)
    assert token_files.TokenFiles(path).document(0).tolist()[-1] == 1 << 20
    assert token_files.read_token_files(spark, path, "string").first()["doc_id"] == "a"


def test_empty_table(spark, odd_frame):
    path = tempfile.mkdtemp(prefix="token-files-")
    token_files.write_token_files(odd_frame.limit(0), path, VOCABULARY, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert token_files.TokenFiles(path).n_tokens == 0


def test_digests_of_the_job(spark, sf0001):
    docs = sorted(map(tuple, queries.table(spark, sf0001, "documents").select("doc_id", "text").collect()))
    want, start = [], 0
    for doc_id, ids in encoded(docs):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.documents_in_token_files(spark, sf0001).collect())) == want
