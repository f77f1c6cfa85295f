"""Removes every byte of a long string that occurs more than once in a corpus.

Suffixes that start at content-chosen anchors are indexed, so each repeated string
holds an anchor whose suffix recurs with it.  New documents get an array of suffixes
of their own, ordered by a hash of their first bytes, and are scanned against the
arrays kept so far.  Arrays of equal size are merged, which keeps their number
logarithmic.  What recurs is then settled string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.tables import stored

LENGTH = 400

_GRAM = 16
_FACTOR = 0x9E3779B97F4A7C15
_SUFFIX = "key long, context long, doc long, first int, last int"


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(9).integers(0, 2**64, 256, dtype=np.uint64)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, for texts of up to 2**bits bytes."""
    up = np.full(1 << bits, _FACTOR, dtype=np.uint64)
    down = np.full(1 << bits, pow(_FACTOR, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """Hashes of any substring of a text in constant time each."""

    def __init__(self, text: bytes):
        up, self.down = _powers(max(16, len(text).bit_length()))
        terms = _letters()[np.frombuffer(text, np.uint8)] * up[: len(text)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.down[start]
        found ^= found >> np.uint64(32)
        return found * np.uint64(_FACTOR)


def anchored_suffixes(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(key, context, first, last) of each anchor of ``text``.

    Every string of ``length`` bytes belongs to the anchor with the least hash in its
    first half; ``first`` to ``last`` are the starts of an anchor's strings.  The key
    hashes the half length of bytes from the anchor on, which all of them hold, and
    the context all bytes that they cover.
    """
    if len(text) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    half = length // 2
    span = length - half + 1
    hashes = Hashes(text)
    starts = np.arange(len(text) - half + 1)
    ranks = hashes.of(starts, starts + min(_GRAM, half)) & np.uint64(0xFFFFFFFF << 32) | starts.astype(np.uint64)
    blocks = np.full(-(-len(ranks) // span) * span, np.iinfo(np.uint64).max)
    blocks[: len(ranks)] = ranks
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    count = len(text) - length + 1
    anchors = (np.minimum(ahead[:count], behind[span - 1 : span - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:], [count]]) - 1
    at = anchors[first]
    key = hashes.of(at, at + half)
    context = hashes.of(first, last + length) + (at - first).astype(np.uint64) * np.uint64(_FACTOR)
    return key.view(np.int64), context.view(np.int64), first, last


def with_own_ids(docs: DataFrame) -> DataFrame:
    """(doc, doc_id, text) of every row, where ``doc`` differs between rows of different content.

    That is the doc_id, or a hash of id and text where the id is null or repeats.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    own = F.xxhash64("doc_id", "text")
    again = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("_again")), "repeated-ids")
    if again.isEmpty():
        return docs.select(F.coalesce("doc_id", own).alias("doc"), "doc_id", "text")
    marked = docs.join(again, F.col("doc_id") == F.col("_again"), "left")
    return marked.select(F.when(F.col("_again").isNull() & F.col("doc_id").isNotNull(), F.col("doc_id")).otherwise(own).alias("doc"), "doc_id", "text")


class SuffixFamily:
    """Suffix arrays of all documents added so far, at most one of each size."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: DataFrame | None = None

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        length = self.length

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    rows = [anchored_suffixes(t.as_py() or b"", length) for t in part.column(1)]
                    key, context, first, last = (np.concatenate(c) for c in zip(*rows))
                    docs = np.repeat(part.column(0).to_numpy(), [len(r[0]) for r in rows])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(context), pa.array(docs), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                        names=["key", "context", "doc", "first", "last"],
                    )

        return stored(docs.select("doc", "text").mapInArrow(run, _SUFFIX).sortWithinPartitions("key"), "suffixes")

    def add(self, docs: DataFrame) -> None:
        """Indexes ``docs`` and notes the suffixes that they share with each other or with earlier ones."""
        new = self._suffix_array(docs)
        counts = new.groupBy("key").agg(F.count("*").alias("n"))
        found = counts.where("n > 1").select("key")
        for _, level in self.levels:
            found = found.unionByName(counts.join(level.select("key").distinct(), "key", "left_semi").select("key"))
        found = stored(found.distinct(), "suffixes-repeated")
        self.repeated = found if self.repeated is None else self.repeated.unionByName(found)
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, a.unionByName(b)))

    def matches(self) -> DataFrame:
        """The suffixes of all documents whose key occurs more than once."""
        every = self.levels[0][1]
        for _, level in self.levels[1:]:
            every = every.unionByName(level)
        return every.join(self.repeated, "key", "left_semi")


def repeated_starts(docs: DataFrame, matches: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, first, last): starts of all strings of ``length`` bytes that occur elsewhere too.

    Strings whose whole surroundings recur are settled by those.  Of the others, and
    of one example of each recurring surrounding that they may share a string with,
    every string is hashed and counted.
    """
    matches = stored(matches, "suffix-matches")
    contexts = matches.groupBy("key", "context").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one"))
    contexts = stored(contexts, "suffix-contexts")
    whole = matches.join(contexts.where("n > 1").select("key", "context"), ["key", "context"], "left_semi")
    mixed = contexts.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    # Stored, because Spark splits a frequent key only between inputs that it need not aggregate first.
    mixed = stored(mixed.select("key"), "suffix-mixed")
    open_ones = contexts.join(mixed, "key", "left_semi").select("one.*", (F.col("n") > 1).alias("known"))
    by_doc = open_ones.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "known")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*batch.columns):
                hashes = Hashes(text.as_py())
                spans = runs.values.flatten()
                first, last, known = (s.to_numpy(zero_copy_only=False) for s in spans)
                sizes = last.astype(np.int64) - first + 1
                starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                keys = hashes.of(starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), doc.as_py())), pa.array(starts.astype(np.int32)), pa.array(np.repeat(known, sizes))],
                    names=["string", "doc", "first", "known"],
                )

    texts = docs.select("doc", "text")
    strings = stored(texts.join(by_doc, "doc").mapInArrow(run, "string long, doc long, first int, known boolean"), "suffix-strings")
    again = strings.groupBy("string").agg(F.count("*").alias("n"), F.max("known").alias("any_known")).where("n > 1 or any_known")
    again = stored(again.select("string"), "suffix-again")
    single = strings.where("not known").join(again, "string", "left_semi").select("doc", "first", F.col("first").alias("last"))
    return whole.select("doc", "first", "last").unionByName(single)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, batches: int = 2) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``.

    ``kept`` is the UTF-8 text without the bytes covered by a string of ``length``
    bytes that also starts anywhere else, in the same document or another, before
    anything is removed.  ``n_spans`` counts the gaps.  Null texts are empty.  Every row is a
    document of its own, also where doc_ids are null or repeat.
    """
    docs = with_own_ids(docs)
    family = SuffixFamily(length)
    for batch in range(batches):
        family.add(docs.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == batch))
    starts = repeated_starts(docs, family.matches(), length)
    covered = stored(starts.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "suffix-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or b""
                if not runs.is_valid:
                    rows.append((len(text), 0, 0, text))
                    continue
                first, last = (s.to_numpy().astype(np.int64) for s in runs.values.flatten())
                edges = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + length, minlength=len(text) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = docs.join(covered, "doc", "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
