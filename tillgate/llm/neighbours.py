"""Exact nearest neighbours of a set of queries by a blocked matrix join.

Tiles of 8-bit products bound each cosine from above.  Only pairs whose bound
reaches the best found so far are computed again from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.llm.tables import stored

#: Queries per pass over the table, and rows that give a first bound for them.
BLOCK = 8192
SEEDS = 4096

_TILE = 2048


@dataclass
class Rows:
    """Vectors with their norms, and their 8-bit directions with scale and error."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    quantised: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Rows:
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        unit = vectors / norms[:, None]
        scales = np.abs(unit).max(axis=1, initial=0) / 127
        quantised = np.rint(unit / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit - quantised * scales[:, None], axis=1) + 1e-12
        return cls(ids, vectors, norms, quantised, scales, errors)

    def __getitem__(self, part) -> Rows:
        return Rows(*(getattr(self, f)[part] for f in self.__dataclass_fields__))


def read_vectors(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable rows by dimension: not null, not zero, and without null or non-finite components."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = pa.array(np.flatnonzero(sizes == size))
        flat = vectors.take(rows).flatten().cast(pa.float64())
        block = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(over="ignore", invalid="ignore"):
            squares = np.einsum("ij,ij->i", block, block)
        good = np.isfinite(squares) & (squares > 0)
        found[size] = ids.take(rows).to_numpy(zero_copy_only=False)[good], block[good]
    return found


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` largest scores; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


class Search:
    """The ``k`` nearest rows so far of each query in a block."""

    def __init__(self, queries: Rows, k: int, floor: np.ndarray | None = None):
        self.queries, self.k = queries, k
        self.floor = np.full(len(queries.ids), -np.inf) if floor is None else floor.copy()
        self.at = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int64)
        self.scores = np.empty(0)

    def add(self, rows: Rows) -> None:
        q = self.queries
        # Whole numbers this small are exact in single precision, which has fast products.
        kind = np.float32 if q.vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64
        left = q.quantised.astype(kind)
        for start in range(0, len(rows.ids), _TILE):
            tile = rows[start : start + _TILE]
            near = (left @ tile.quantised.astype(kind).T).astype(np.float64)
            near *= q.scales[:, None]
            near *= tile.scales
            near += q.errors[:, None] + (1 + q.errors[:, None]) * tile.errors
            at, other = np.nonzero((near >= self.floor[:, None]) & (q.ids[:, None] != tile.ids))
            if not len(at):
                continue
            for part in range(0, len(at), 1 << 18):
                a, b = at[part : part + (1 << 18)], other[part : part + (1 << 18)]
                scores = np.einsum("ij,ij->i", q.vectors[a], tile.vectors[b]) / (q.norms[a] * tile.norms[b])
                keep = scores >= self.floor[a]
                self._merge(a[keep], tile.ids[b[keep]], scores[keep])

    def _merge(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        at, ids, scores = (np.concatenate(x) for x in ((self.at, at), (self.ids, ids), (self.scores, scores)))
        best = _best(at, ids, scores, self.k)
        self.at, self.ids, self.scores = at[best], ids[best], scores[best]
        last = np.flatnonzero(np.bincount(self.at, minlength=len(self.floor)) == self.k)
        ends = np.searchsorted(self.at, last, side="right") - 1
        self.floor[last] = np.maximum(self.floor[last], self.scores[ends])


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest cosine for each query.

    Both tables have ``vec_id`` and ``embedding``; a row is no neighbour of a query
    with its own vec_id.  Scores are cosines of the original vectors in double
    precision, and ties go to the smaller vec_id.  Vectors that are null, zero, or
    hold null or non-finite components take no part, and only vectors of equal length
    are compared.  Rows that repeat a vec_id are candidates each.  Queries are taken
    in blocks of bounded size, each compared with all candidates where they lie.
    """
    spark = queries.sparkSession
    queries = queries.where("vec_id is not null").select("vec_id", "embedding").dropDuplicates(["vec_id"])
    candidates = candidates.where("vec_id is not null").select("vec_id", "embedding")
    total = candidates.count()
    share = min(1.0, SEEDS / max(total, 1))
    sampled = candidates.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow()
    seeds = {d: Rows.of(*v) for d, v in _columns(sampled).items()}
    blocks = queries.count() // BLOCK + 1
    found = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)) == block).toArrow()
        searches = {}
        for size, rows in _columns(chosen).items():
            first = Search(Rows.of(*rows), k)
            if size in seeds:
                first.add(seeds[size])
            searches[size] = Search(first.queries, k, first.floor)
        shared = spark.sparkContext.broadcast(searches)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = {d: Search(s.queries, k, s.floor) for d, s in shared.value.items()}
            for batch in batches:
                for size, rows in read_vectors(*batch.columns).items():
                    if size in own and len(rows[0]):
                        own[size].add(Rows.of(*rows))
            for s in own.values():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.queries.ids[s.at]), pa.array(s.ids), pa.array(s.scores)], names=["query_id", "vec_id", "score"]
                )

        part = stored(candidates.mapInArrow(search, "query_id long, vec_id long, score double"), "neighbours")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _columns(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    table = table.combine_chunks()
    if not table.num_rows:
        return {}
    return read_vectors(table.column(0).chunk(0), table.column(1).chunk(0))
