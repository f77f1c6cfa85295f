"""Adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes that advance together and share one model, so every step
codes one id per lane.  Three predictions are blended into one distribution over all
ids: how often an id occurred so far, and what followed the last id and the last two.
How much the two contexts have seen picks the weights of the blend, which shift towards
the predictions that proved right.  A block carries all it needs and a checksum, and
starts from an empty model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TCM3"
_HEAD = struct.Struct("<4sIIIII")

_STEPS = 512
_TABLE_BITS = 18
# Following ids that a context remembers, each with a count of up to a byte.
_KEPT = 2
_MOST_SEEN = 255
_TRUST = np.minimum([int(n).bit_length() for n in range(_KEPT * _MOST_SEEN + 1)], 7)
# Counts are halved beyond this total, and a context weighs at most 64 times as much as
# they do, since an interval can be as narrow as 32 bits.
_MOST = 1 << 24
_HEAVIEST = 64
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_ONE = np.uint64(1)


class _Model:
    """One distribution per lane; encoder and decoder update it alike, in whole numbers."""

    def __init__(self, lanes: int, symbols: int):
        self.followers = np.zeros((2, _KEPT, 1 << _TABLE_BITS), dtype=np.uint32)
        self.weights = np.full((64, 3), 16, dtype=np.int64)
        self.counts = np.ones(symbols, dtype=np.int64)
        self.recent: list[np.ndarray] = []
        self.last = np.zeros((2, lanes), dtype=np.uint32)
        self.entries = np.empty((2, _KEPT, lanes), dtype=np.uint32)
        self._total()

    def _total(self) -> None:
        while self.counts.sum() > _MOST:
            self.counts = self.counts + 1 >> 1
        self.below = np.concatenate([[0], np.cumsum(self.counts)])
        plain = self.below[-1]
        self.share = np.minimum(plain * self.weights[:, 1:] // self.weights[:, :1], plain * _HEAVIEST).T.astype(np.float64)

    def predict(self) -> np.ndarray:
        """Blends the predictions for the next id of each lane and returns their totals."""
        one = self.last[0] * np.uint32(2654435761)
        two = (one ^ one >> np.uint32(15)) * np.uint32(2246822519) + self.last[1] * np.uint32(3266489917)
        self.slots = [(h >> np.uint32(32 - _TABLE_BITS)).astype(np.intp) for h in (one, two)]
        for tables, at, entries in zip(self.followers, self.slots, self.entries):
            for table, entry in zip(tables, entries):
                table.take(at, out=entry, mode="clip")
        self.ids, self.seen = self.entries >> np.uint32(8), self.entries & np.uint32(_MOST_SEEN)
        seen = self.seen[:, 0] + self.seen[:, 1]
        trust = _TRUST.take(seen)
        self.kind = trust[0] * 8 + trust[1]
        each = (self.share.take(self.kind, axis=1) / np.maximum(seen, 1)).astype(np.uint32)
        self.extra = self.seen * each[:, None]
        return self.below[-1] + self._sum(self.extra)

    def _sum(self, parts: np.ndarray) -> np.ndarray:
        """Sums over contexts and what they remember, which stay below 2**32."""
        return (parts[0, 0] + parts[0, 1] + parts[1, 0] + parts[1, 1]).astype(np.int64)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of ``symbols`` in the blend."""
        self.symbols = symbols.astype(np.uint32)
        self.right = self.ids == self.symbols
        self.parts = self.extra * self.right
        self.size = self.counts.take(symbols) + self._sum(self.parts)
        return self.below.take(symbols) + self._sum(self.extra * (self.ids < self.symbols)), self.size

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``values``."""
        order = (self.ids.astype(np.int64) << 32 | self.extra).reshape(2 * _KEPT, -1)
        for turn in range(len(order)):  # Sorts the few remembered ids of every lane at once.
            a, b = order[turn % 2 : -1 : 2], order[turn % 2 + 1 :: 2]
            a = a[: len(b)]
            a[:], b[:] = np.minimum(a, b), np.maximum(a, b)
        passed, least = np.zeros_like(values), np.zeros_like(values)
        for entry in order:
            ids, extra = entry >> 32, entry & 0xFFFFFFFF
            begun = self.below.take(ids) + passed <= values
            # Later ids begin later still, so what a lane has not begun adds nothing to it.
            passed += extra * begun
            np.maximum(least, ids * begun, out=least)
        return np.maximum(np.searchsorted(self.below, values - passed, side="right") - 1, least)

    def learn(self, symbols: np.ndarray) -> None:
        seen = self.seen + (self.right.view(np.uint8) << 1)
        seen >>= (np.maximum(seen[:, 0], seen[:, 1]) > _MOST_SEEN)[:, None]
        # An id that is new here wears down the rarer one and then takes its place.
        second = seen[:, 1] <= seen[:, 0]
        new = ~(self.right[:, 0] | self.right[:, 1])
        rarer = np.stack([new & ~second, new & second], axis=1)
        taken = rarer & (seen < 3)
        seen = np.where(taken, np.uint32(2), seen - rarer)
        entries = np.where(taken, self.symbols, self.ids) << np.uint32(8) | seen
        for tables, at, pair in zip(self.followers, self.slots, entries):
            for table, entry in zip(tables, pair):
                table[at] = entry
        self.last = np.stack([self.symbols, self.last[0]])
        self.recent.append(symbols)
        if len(self.recent) == 4:
            credit = ((self.parts[:, 0] + self.parts[:, 1]) * 16.0 / self.size).astype(np.int64)
            for order, part in enumerate([16 - credit.sum(axis=0), *credit]):
                self.weights[:, order] += np.bincount(self.kind, part, minlength=64).astype(np.int64)
            self.counts += 24 * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            self._total()


def _shift(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Which intervals are ready to leave a word behind; cuts those that straddle too finely."""
    same = (low ^ (low + width - _ONE)) <= _LOW
    fine = ~same & (width <= _LOW)
    width[fine] = (~low[fine] + _ONE) & _LOW
    np.minimum(width, _LOW, out=width, where=same)
    return np.flatnonzero(same | fine)


def encode_ids(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned, below 2**24) as a self-contained payload."""
    n = len(ids)
    lanes = max(1, -(-n // _STEPS))
    steps = -(-n // lanes) if n else 0
    symbols = int(ids.max()) + 1 if n else 1
    grid = np.zeros(lanes * steps, dtype=np.int64)
    grid[:n] = ids
    model = _Model(lanes, symbols)
    low, width = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    owners, words = [], []
    for row in np.ascontiguousarray(grid.reshape(lanes, steps).T):
        width //= model.predict().astype(np.uint64)
        start, size = model.interval(row)
        low += width * start.astype(np.uint64)
        width *= size.astype(np.uint64)
        out = _shift(low, width)
        owners.append(out)
        words.append((low[out] >> _WORD).astype(np.uint32))
        low[out] <<= _WORD
        width[out] <<= _WORD
        model.learn(row)
    every = np.arange(lanes)
    owners += [every, every]
    words += [(low >> _WORD).astype(np.uint32), (low & _LOW).astype(np.uint32)]
    owner, word = np.concatenate(owners), np.concatenate(words)
    per_lane = np.bincount(owner, minlength=lanes).astype("<u4")
    body = word[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
    return struct.pack("<III", n, lanes, symbols) + per_lane.tobytes() + body


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    n, lanes, symbols = struct.unpack_from("<III", payload)
    steps = -(-n // lanes) if n else 0
    per_lane = np.frombuffer(payload, "<u4", lanes, 12).astype(np.int64)
    words = np.concatenate([np.frombuffer(payload, "<u4", offset=12 + 4 * lanes).astype(np.uint64), np.zeros(2, np.uint64)])
    at_word = np.cumsum(per_lane) - per_lane
    code = words[at_word] << _WORD | words[at_word + 1]
    at_word += 2
    model = _Model(lanes, symbols)
    low, width = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2**64 - 1, dtype=np.uint64)
    grid = np.zeros((steps, lanes), dtype=np.int64)
    for row in grid:
        total = model.predict().astype(np.uint64)
        width //= total
        row[:] = model.find(np.minimum((code - low) // width, total - _ONE).astype(np.int64))
        start, size = model.interval(row)
        low += width * start.astype(np.uint64)
        width *= size.astype(np.uint64)
        out = _shift(low, width)
        low[out] <<= _WORD
        width[out] <<= _WORD
        code[out] = code[out] << _WORD | words[np.minimum(at_word[out], len(words) - 1)]
        at_word[out] += 1
        model.learn(row)
    return grid.T.reshape(-1)[:n].astype(np.uint32)


def pack_block(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A block of whole documents: magic, sizes, checksum, documents and coded ids."""
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    names = np.array([d or 0 for d in doc_ids], dtype="<i8")
    table = zlib.compress(known.tobytes() + names.tobytes() + np.array(lengths, dtype="<i8").tobytes(), 1)
    body = table + encode_ids(ids)
    return _HEAD.pack(MAGIC, len(doc_ids), len(ids), len(table), len(body), zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(doc ids, lengths, ids) of a block; a damaged one is an error."""
    magic, docs, n, table, size, checksum = _HEAD.unpack_from(block)
    body = block[_HEAD.size :]
    if magic != MAGIC or len(body) != size or zlib.crc32(body) != checksum:
        raise ValueError("damaged block of token ids")
    raw = zlib.decompress(body[:table])
    names = np.frombuffer(raw, "<i8", docs, docs).tolist()
    lengths = np.frombuffer(raw, "<i8", docs, docs * 9)
    ids = decode_ids(body[table:])
    if len(ids) != n:
        raise ValueError("damaged block of token ids")
    return [d if k else None for d, k in zip(names, raw[:docs])], lengths, ids
