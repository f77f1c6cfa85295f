"""Byte-level BPE ids of whole texts, encoded once per distinct word.

The tokenizer never merges across the start of a word, so a text's ids are the
ids of its words in a row.  Prose repeats its words, and looking them up is
many times faster than encoding each text anew.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTE_BPE = "byte_bpe_50k.json"

# Unicode's White_Space characters beyond ASCII, as the tokenizer's own split pattern sees them.
_WIDE_WHITE = [*"\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
_WIDE_CODES = [int.from_bytes(c.encode()) for c in _WIDE_WHITE]

_CACHED_WORDS = 800_000
_CACHED_LENGTH = 64


def _places(data: bytes, part: bytes) -> list[int]:
    """Where ``part``, which does not overlap itself, stands in ``data``."""
    found, at = [], data.find(part)
    while at >= 0:
        found.append(at)
        at = data.find(part, at + len(part))
    return found


def _wide_white(raw: np.ndarray) -> list[tuple[int, int]]:
    """(place, size) of the white space characters of several bytes."""
    found = []
    for size, leads in ((2, (0xC2,)), (3, (0xE1, 0xE2, 0xE3))):
        at = np.concatenate([np.flatnonzero(raw == lead) for lead in leads])
        codes = sum(raw[at + i].astype(np.int64) << 8 * (size - 1 - i) for i in range(size))
        found += [(place, size) for place in at[np.isin(codes, _WIDE_CODES)].tolist()]
    return found


def word_starts(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 texts, which end at ``ends``, at which a word begins.

    A word takes the space before it.  Other white space is a word up to its last
    character, which is one of its own unless the text ends there.
    """
    raw = np.frombuffer(data, np.uint8)
    space = raw == 32
    white = space | (raw - np.uint8(9) < 5)
    wide = [] if data.isascii() else _wide_white(raw)
    for at, size in wide:
        white[at : at + size] = True
    edge = np.zeros(len(raw) + 1, bool)
    edge[0] = edge[ends] = True
    after = np.concatenate([[False], white[:-1]])
    last = ~np.concatenate([white[1:], [True]]) & ~edge[1:]
    joined = np.concatenate([[False], space[:-1]])
    starts = white & (~after | last) | ~white & after & ~joined | edge[:-1]
    for at, size in wide:
        starts[at] |= last[at + size - 1]
        starts[at + 1 : at + size] = False
    return starts


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a cache of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.line_break = int(self._ids("\n")[0])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode_words(self, new: list[str]) -> dict[str, bytes]:
        """Words in one text, a line each: a line break is a token of its own before a word."""
        alone = [p for p in new if p.isspace() or any(a in p for a in self.added)]
        found = {p: self._ids(p).tobytes() for p in alone}
        if len(alone) < len(new):
            new = [p for p in new if p not in found]
            ids = self._ids("\n".join(new))
            starts = np.flatnonzero(ids == self.line_break) * 4
            raw = ids.tobytes()
            found.update(zip(new, (raw[a:b] for a, b in zip([0, *(starts + 4).tolist()], [*starts.tolist(), len(raw)]))))
        return found

    def _look_up(self, parts: list[str]) -> list[bytes]:
        words = self.words
        found = list(map(words.get, parts))
        if None in found:
            fresh = self._encode_words([p for p, i in zip(parts, found) if i is None])
            found = [fresh[p] if i is None else i for p, i in zip(parts, found)]
            if len(words) < _CACHED_WORDS:
                words.update((p, i) for p, i in fresh.items() if len(p) <= _CACHED_LENGTH)
        return found

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> list[bytes]:
        """The ids of each text as bytes, followed by ``end``; a null text has none of its own."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or bounds[0] == bounds[-1]:
            return [end] * len(texts)
        data = texts.buffers()[2][int(bounds[0]) : int(bounds[-1])].to_pybytes()
        bounds = bounds - bounds[0]
        starts = word_starts(data, bounds[1:])
        # Added tokens may stand anywhere in a text, which is then looked up whole.
        for at in (at for a in self.added for at in _places(data, a.encode())):
            text = np.searchsorted(bounds, at, side="right") - 1
            starts[bounds[text] + 1 : bounds[text + 1]] = False
        places = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(words.indices)
        cuts = np.frombuffer(ids.buffers()[1], np.int32)[np.searchsorted(places, bounds)].tolist()
        raw = ids.buffers()[2].to_pybytes()
        return [raw[a:b] + end for a, b in zip(cuts, cuts[1:])]

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes; a null text has none."""
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python process, so its cache serves all tasks there."""
    return WordEncoder(path)


def tokenizer_file(folder: str | None = None, name: str = BYTE_BPE) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
