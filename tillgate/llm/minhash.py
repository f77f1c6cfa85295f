"""Document fingerprints by one-permutation MinHash.

Each shingle hash falls into one bin, and a bin keeps its smallest hash.  Empty
bins take the value of an occupied one in an order of their own, the same for all
texts.  Only the low bits are stored, and likeness is corrected for chance matches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.shingles import shingle_hashes

SHINGLE_WORDS = 5
BINS = 512
BITS = 4

_ROWS = 5_000


@cache
def _detours() -> tuple[np.ndarray, np.ndarray]:
    """Which bin an empty bin b tries at step i, as [i, b]; and the step at which b tries bin j, as [b, j]."""
    order = np.random.default_rng(20).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
    return np.ascontiguousarray(order.T), np.argsort(order, axis=1).astype(np.int16)


def _fill(low: np.ndarray, held: np.ndarray) -> None:
    """Gives every empty bin the value of the first occupied one that it tries."""
    tries, steps = _detours()
    full = np.zeros(BINS, dtype=bool)
    full[held] = True
    empty = np.flatnonzero(~full)
    if len(held) < BINS // 8:
        low[empty] = low[held[steps[:, held][empty].argmin(axis=1)]]
        return
    for options in tries:
        if not len(empty):
            return
        to = options[empty]
        found = full[to]
        low[empty[found]] = low[to[found]]
        empty = empty[~found]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> bytes:
    """``BINS`` values of ``BITS`` bits; all zero for a text without words."""
    hashes = np.sort(shingle_hashes(text, words))
    if not len(hashes):
        return bytes(BINS * BITS // 8)
    bins = (hashes >> np.uint64(65 - BINS.bit_length())).view(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    held = bins[first]
    low = np.zeros(BINS, dtype=np.uint8)
    low[held] = hashes[first] & np.uint64((1 << BITS) - 1)
    if len(held) < BINS:
        _fill(low, held)
    return (low[::2] << BITS | low[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of shingles in common, 0 to 1."""
    if a == b:
        return 1.0
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    matches = np.count_nonzero(differ >> BITS == 0) + np.count_nonzero(differ & (1 << BITS) - 1 == 0)
    chance = 2.0**-BITS
    return float(max(0.0, (matches / BINS - chance) / (1 - chance)))


def with_following(docs: DataFrame) -> DataFrame:
    """(part, place, text, doc_id, follows): runs of ``docs`` in ascending doc_id.

    Every ``part`` lies in one partition and is in order.  Its last row has
    ``follows`` set and repeats the first row of the next part, so that each row's
    successor is at hand; the last part is followed by the first row of all.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    parts = rows.count() // _ROWS + 1
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("place", shares or [0.5], 10 * parts + 100)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(rows).withColumn("follows", F.lit(False))
    heads = bucketed.groupBy("part").agg(F.min("place").alias("place")).orderBy("part").collect()
    before = {h["place"]: heads[i - 1]["part"] for i, h in enumerate(heads)}
    if not before:
        return bucketed
    schema = "place long, part double"
    table = docs.sparkSession.createDataFrame(list(before.items()), schema)
    first = rows.join(F.broadcast(table), "place").groupBy("place", "part").agg(F.min(F.struct("text", "doc_id")).alias("row"))
    ends = first.select("row.doc_id", "row.text", "place", "part", F.lit(True).alias("follows"))
    return (
        bucketed.unionByName(ends).repartition(parts, "part").sortWithinPartitions("part", "follows", "place", "text")
    )


def compare_with_edits(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edit replaces the last quarter of a text by the start of the next document's,
    in ascending doc_id, null ids first and the first document following the last.
    Null texts are empty.  Rows that repeat a doc_id are in order of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc, text, part, follows in zip(*(batch.column(i) for i in range(4))):
                doc, text, part, follows = doc.as_py(), text.as_py() or "", part.as_py(), follows.as_py()
                own = fingerprint(text, words)
                if held and held[2] == part:
                    out.append(_compare(held, text, own, words))
                held = None if follows else (doc, text, part, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], names=_COLUMNS)

    ordered = with_following(docs).select(F.col("doc_id").cast("long"), "text", "part", "follows")
    return ordered.mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compare(held: tuple, following: str, next_print: bytes, words: int) -> tuple:
    doc, text, _, own = held
    cut = len(text) // 4
    edited = text[: len(text) - cut] + following[:cut]
    other = own if edited == text else fingerprint(edited, words)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc, len(text), digest, own.hex(), other.hex(), likeness(own, other), likeness(own, next_print)
