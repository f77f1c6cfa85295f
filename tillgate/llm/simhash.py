"""SimHash fingerprints and exact linking of those that differ in few bits.

Vantage points split the fingerprints by Hamming distance.  Whatever lies close
enough to a split to have a partner beyond it goes to both sides, so by the
triangle inequality every close pair meets in some shard.  The first splits come
from a bounded sample and deal fingerprints to tasks; tasks go on splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.graph import connected_components
from tillgate.llm.shingles import shingle_hashes
from tillgate.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 2

_SHARD = 4096
_BLOCK = 512
_SAMPLE = 60_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; a bit is 1 when most shingle hashes have it."""
    hashes = shingle_hashes(text, words)
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; a text that is null or has no word gets 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _split(prints: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius, of a few tried, with the smallest larger side."""
    best, found = len(prints) * 0.9, None
    for point in prints[np.linspace(0, len(prints) - 1, 6).astype(int)]:
        at = np.bincount(np.bitwise_count(prints ^ point), minlength=65).cumsum()
        for radius in range(64):
            beyond = len(prints) - (at[radius - max_bits] if radius >= max_bits else 0)
            larger = max(at[radius], beyond)
            if larger < best:
                best, found = larger, (point, radius)
    return found


def _sides(prints: np.ndarray, point: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(prints ^ point)
    return distance <= radius, distance > radius - max_bits


def plan_shards(sample: np.ndarray, shards: float, max_bits: int) -> tuple | None:
    """Nested (point, radius, inside, beyond) splits; None is a shard."""
    if shards <= 1 or len(sample) < 16 or not (split := _split(sample, max_bits)):
        return None
    inside, beyond = _sides(sample, *split, max_bits)
    share = shards / len(sample)
    return (*split, plan_shards(sample[inside], share * inside.sum(), max_bits), plan_shards(sample[beyond], share * beyond.sum(), max_bits))


def deal(prints: np.ndarray, tree: tuple | None, max_bits: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, fingerprints) for every shard that some of ``prints`` belong to."""
    if not len(prints):
        return
    if tree is None:
        yield shard, prints
        return
    point, radius, near, far = tree
    inside, beyond = _sides(prints, point, radius, max_bits)
    yield from deal(prints[inside], near, max_bits, shard * 2)
    yield from deal(prints[beyond], far, max_bits, shard * 2 + 1)


def close_links(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Pairs that connect all of ``prints`` within ``max_bits`` steps, fewer than there are prints."""
    links, todo = [], [prints]
    while todo:
        prints = todo.pop()
        if len(prints) > _BLOCK and (split := _split(prints, max_bits)):
            todo += [prints[side] for side in _sides(prints, *split, max_bits)]
            continue
        label = np.arange(len(prints))
        near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= max_bits) for p in prints]
        if all(len(n) == 1 for n in near):
            continue
        changed = True
        while changed:
            before = label.copy()
            for n in near:
                if len(n) > 1:
                    label[n] = label[n].min()
            changed = bool((label != before).any())
        linked = label != np.arange(len(prints))
        links.append(np.stack([prints[linked], prints[label[linked]]], axis=1))
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect distinct ``fingerprint`` values within ``max_bits`` bits.

    Every pair that close is connected, directly or through others; no pair further
    apart than that is linked unless a chain joins it.
    """
    size = prints.count()
    shards = size / _SHARD
    sample = np.empty(0, dtype=np.int64)
    if shards > 1:
        share = min(1.0, _SAMPLE / size)
        part = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
        sample = np.array([r[0] for r in part.collect()], dtype=np.int64)
    tree = plan_shards(np.sort(sample).view(np.uint64), shards, max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part in deal(batch.column(0).to_numpy().view(np.uint64), tree, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(shard)] * len(part)), pa.array(part.view(np.int64))], names=["shard", "fingerprint"]
                )

    def link(part: pd.DataFrame) -> pd.DataFrame:
        links = close_links(np.sort(part["fingerprint"].to_numpy()).view(np.uint64), max_bits)
        pairs = np.concatenate([np.empty((0, 2), np.uint64), *links]).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = prints.select("fingerprint").mapInArrow(spread, "shard string, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    differing bits reach, the row's own included.  Texts without words share the
    fingerprint 0 and link like any other.  Rows that repeat a doc_id count as
    that document; null ids never become a component's id unless it has no other.
    """
    marked = stored(fingerprints(docs, words), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of the smallest doc_id, null last."""
    # Stored, so that a row has the same key each time it is read.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "simhash-rows")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words, max_bits)
    named = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = named.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)
