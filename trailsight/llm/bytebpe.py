"""Byte-level BPE for whole Arrow batches: texts are split into words with numpy, and each distinct word is encoded once."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from trailsight.llm.textbytes import Piece, SpanHashes, repeat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Endings that stay one word with the apostrophe before them.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CACHE_BITS, _CACHE_IDS = 20, 4 << 20


def _character_kinds() -> np.ndarray:
    major = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((major.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    # Python also counts the separators 28 to 31 as white space, Unicode does not
    kinds[[c for c in range(0x3001) if chr(c).isspace() and not 28 <= c < 32]] = _SPACE
    return kinds


def byte_alphabet() -> dict[int, int]:
    """The characters that stand for the bytes 0 to 255 in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return {b: b if b in plain else next(others) for b in range(256)}


class WordTokenizer:
    """Remembers the ids of words. How a text is cut into words, and a word into ids, is up to the tokenizers that derive from it."""

    def __init__(self):
        self._forget()

    def _word_starts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Byte positions at which words begin; no token may cross one."""
        raise NotImplementedError

    def _word_ids(self, data: bytes, begin: list[int], end: list[int]) -> list[list[int]]:
        """The ids of some words, given where each begins and ends."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.hashes = np.zeros(1 << _CACHE_BITS, np.uint64)
        self.place = np.zeros((1 << _CACHE_BITS, 2), np.int32)  # first id and number of ids in the store
        self.store, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, data: bytes, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Encode words that the cache lacks; returns their places in the store."""
        new, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        ids = self._word_ids(data, begin[first].tolist(), end[first].tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros_like(self.store)])
        self.store[self.used:self.used + len(flat)] = flat
        places = np.stack([self.used + np.cumsum(sizes) - sizes, sizes], 1)
        self.used += len(flat)
        slots = (new >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        self.hashes[slots], self.place[slots] = new, places
        return places[which]

    def encode(self, piece: Piece, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the piece's documents, each followed by ``end_id``, and where each document's begin."""
        data = piece.data.tobytes()
        if self.used > _CACHE_IDS:
            self._forget()
        begin = self._word_starts(data, piece.bounds)
        end = np.append(begin[1:], len(data))
        hashes = SpanHashes(piece.data).of(begin, end)
        slots = (hashes >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        places = self.place[slots].astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            places[missing] = self._learn(data, hashes[missing], begin[missing], end[missing])
        ids = self.store[repeat_ranges(places[:, 0], places[:, 1])]
        # room for one end id after each document
        word_ends = np.append(0, np.cumsum(places[:, 1]))
        stops = word_ends[np.searchsorted(begin, piece.bounds)]
        out = np.insert(ids, stops[1:], end_id)
        return out, stops + np.arange(piece.rows + 1)


class ByteTokenizer(WordTokenizer):
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for a byte-level BPE file.

    With ``plain`` a text that spells a special token is text like any other.
    """

    def __init__(self, path: str, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [] if plain else [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = _character_kinds()
        self.alphabet = byte_alphabet()

    def _word_starts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Byte positions at which words begin; a word takes one space before it along."""
        text = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        kinds = self.kinds[text]
        begins = np.zeros(len(text) + 1, bool)
        begins[1:-1] = kinds[1:] != kinds[:-1]
        docs = np.searchsorted(at, bounds)
        begins[docs] = True
        # a word after white space: its last character is cut off, and joins the word if it is a plain space
        first = np.zeros(len(text) + 1, bool)
        first[docs] = True
        after = np.flatnonzero(begins[1:-1] & ~first[1:-1] & (kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE)) + 1
        begins[after - 1] = True
        begins[after[text[after - 1] == 32]] = False
        ends = np.append(docs[1:], len(text))
        for i in np.flatnonzero((text == 39) & begins[:-1]):
            stop = ends[np.searchsorted(docs, i, "right") - 1]
            rest = "".join(map(chr, text[i + 1:min(i + 3, stop)]))
            if tail := next((c for c in _CONTRACTIONS if rest.startswith(c)), ""):
                begins[i + 1] = False
                begins[i + 1 + len(tail)] = True
        return at[np.flatnonzero(begins[:-1])]

    def _word_ids(self, data: bytes, begin: list[int], end: list[int]) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(data[a:b].decode("latin-1").translate(self.alphabet))] for a, b in zip(begin, end)]

    def encode(self, piece: Piece, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        data = piece.data.tobytes()
        if not any(s in data for s in self.special):
            return super().encode(piece, end_id)
        # text that spells a special token: leave it to the library
        ids = [self.tokenizer.encode(data[a:b].decode(), add_special_tokens=False).ids + [end_id]
               for a, b in zip(piece.bounds[:-1].tolist(), piece.bounds[1:].tolist())]
        return np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a worker process, so that they share its cache of words."""
    return ByteTokenizer(path)
