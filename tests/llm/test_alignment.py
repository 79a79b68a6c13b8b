"""Token alignment against loops over single tokens: odd texts, special tokens as text, small blocks and an empty table."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trailsight.llm import alignment, queries

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up texts with signs that stand for something in one of the vocabularies.
SIGNS = ["<|endoftext|> is text", "a ▁ b", "<0x41><s></s>", "\x00 \x1f　ﬁ", " ", "  two  spaces  ", "tab\tnew\n\nline"]


def plain_alignment(docs):
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups), token by token."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    bytes_of = {}
    for b in range(256):  # the characters of the vocabulary that stand for single bytes
        plain = 33 <= b < 127 or 161 <= b < 173 or b > 173
        bytes_of[chr(b if plain else 256 + sum(not (33 <= c < 127 or 161 <= c < 173 or c > 173) for c in range(b)))] = b
    read = []
    for doc_id, text in docs:
        text = text or ""
        a = [(i, bytes(bytes_of[c] for c in first.id_to_token(i))) for i in (first.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        if any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
            a = b = []
        links, groups, i, j, end_a, end_b, group = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a) and j < len(b):
            links.append((a[i][0], b[j][0]))
            to_a, to_b = end_a + len(a[i][1]), end_b + len(b[j][1])
            if to_a <= to_b:
                group[0].append(str(a[i][0]))
                i, end_a = i + 1, to_a
            if to_b <= to_a:
                group[1].append(str(b[j][0]))
                j, end_b = j + 1, to_b
            if to_a == to_b:
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        read.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(x for r in read for x in r[4])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(d, a, b, g, len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), t) for d, a, b, g, x, t in read]


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 1])
def test_odd_rows(spark, odd_frame, odd_docs, block_bytes):
    found = alignment.align_tokenizers(odd_frame.repartition(3), *FILES, block_bytes=block_bytes)
    assert Counter(map(tuple, found.collect())) == Counter(plain_alignment(odd_docs))


def test_signs_of_the_vocabularies(spark):
    docs = list(enumerate(SIGNS))
    found = sorted(map(tuple, alignment.align_tokenizers(spark.createDataFrame(docs, "doc_id int, text string"), *FILES).collect()))
    assert found == plain_alignment(docs) and found[1][1:] == (0, 0, 0, 0, 0, 0, "") and found[0][1] > 5


def test_empty_table(odd_frame):
    assert alignment.align_tokenizers(odd_frame.limit(0), *FILES).count() == 0


def test_digests_of_the_job(spark, sf0001):
    docs = [tuple(r) for r in queries.table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    want = {(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in plain_alignment(docs)}
    assert set(map(tuple, queries.tokenizer_alignment(spark, sf0001).collect())) == want
