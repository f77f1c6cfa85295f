"""Selects documents by importance resampling towards a labelled target.

Two generative models over hashed n-grams, one of good documents and one of the
whole corpus, give each document the log-ratio of its likelihoods.  Adding Gumbel
noise and keeping the largest sums draws documents in proportion to that ratio,
without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.tables import stored, text_slices

#: Labelled documents used at most: half fit the target model, half the sample size.
MAX_LABELS = 20_000
#: Hashed n-grams per model, as a power of two.
BUCKET_BITS = 13
#: Weight of the belief that a bucket is as frequent in the target as in the corpus: n-grams at least, and a share of the target's.
PRIOR = (50_000, 0.02)

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: str | None, bits: int = BUCKET_BITS) -> np.ndarray:
    """Buckets of the words, punctuation runs and pairs of them in ``text``.

    A word followed by itself is the same pair for every word, so that repetition
    shows even where the word is rare.
    """
    tokens = _TOKEN.findall((text or "").encode("utf-8", "surrogatepass"))
    one = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    two = one[:-1] * _MIX + one[1:]
    two[one[:-1] == one[1:]] = 1
    return (np.concatenate([one, two]) * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def labelled_sample(labels: DataFrame, limit: int = MAX_LABELS) -> dict[int, int]:
    """Up to ``limit`` labelled ids with their quality, chosen by hash; null labels are left out."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    return {r[0]: r[1] for r in known.orderBy(F.xxhash64("doc_id"), "quality").limit(limit).collect()}


def _held_out(doc: int | None) -> bool:
    """Whether a labelled document sets the sample size rather than the model, which would favour it."""
    return zlib.crc32(str(doc).encode()) % 2 == 1


def log_weights(docs: DataFrame, quality: dict[int, int], bits: int = BUCKET_BITS) -> np.ndarray:
    """Per bucket, the log of its target frequency over its frequency in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros((2, 1 << bits), dtype=np.int64)
        for batch in text_slices(batches):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.bincount(ngram_buckets(text.as_py(), bits), minlength=1 << bits)
                every += found
                if quality.get(doc) == 1 and not _held_out(doc):
                    target += found
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(every[seen]), pa.array(target[seen])], names=["bucket", "n", "good"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "bucket long, n long, good long")
    # One row a bucket, whatever the size of the corpus.
    rows = np.array([tuple(r) for r in counts.groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect()], dtype=np.int64)
    every, target = np.ones(1 << bits), np.zeros(1 << bits)
    if len(rows):
        every[rows[:, 0]] += rows[:, 1]
        target[rows[:, 0]] += rows[:, 2]
    every /= every.sum()
    prior = max(PRIOR[0], PRIOR[1] * target.sum())
    return np.log((target + prior * every) / (target.sum() + prior) / every)


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value, found by narrowing a histogram."""
    low, high = table.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / 4096
        inside = table.where(F.col(column).between(low, high))
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(4095)).alias("place")
        bins = sorted(inside.groupBy(place).agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True)
        for _, n, low, high in bins:
            if k <= n:
                break
            k -= n
        if n <= 4096:
            return sorted((r[0] for r in table.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def _cutoff(scored: list[tuple[float, int]]) -> float:
    """The log-ratio that splits labelled documents best; a lost good one counts tenfold."""
    scored = sorted(scored)
    values = np.array([s for s, _ in scored])
    good = np.array([q == 1 for _, q in scored])
    if good.all() or not good.any():
        return -np.inf
    cost = np.concatenate([[0], np.cumsum(good * 10)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    at = int(np.argmin(cost))
    return -np.inf if at == 0 else (values[at - 1] + values[min(at, len(values) - 1)]) / 2


def resample_quality(docs: DataFrame, labels: DataFrame, keep: int | None = None) -> DataFrame:
    """(doc_id, log_ratio, gumbel_key) of the documents drawn from ``docs``.

    ``keep`` is the number to draw; by default as many as have a log-ratio on the
    good side of the labelled documents.  The noise is a hash of doc_id, so reruns
    agree and rows that repeat a doc_id and text stay or go together, even where
    that exceeds ``keep``.  A null or empty text has a log-ratio of 0.  Without
    labels of both kinds every document stays.
    """
    quality = labelled_sample(labels)
    weights = log_weights(docs, quality)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio = [float(weights[ngram_buckets(t.as_py())].sum()) for t in batch.column(1)]
            known = [quality.get(d) if _held_out(d) else None for d in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ratio, pa.float64()), pa.array(known, pa.int32())], names=["doc_id", "log_ratio", "quality"]
            )

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, log_ratio double, quality int")
    scored = stored(scored.withColumn("gumbel_key", F.col("log_ratio") - F.log(-F.log(uniform))), "quality")
    if keep is None:
        known = scored.where("quality is not null").select("log_ratio", "quality").collect()
        keep = scored.where(F.col("log_ratio") >= F.lit(_cutoff([tuple(r) for r in known]))).count()
    drawn = scored.drop("quality")
    if keep <= 0:
        return drawn.limit(0)
    if keep >= scored.count():
        return drawn
    return drawn.where(F.col("gumbel_key") >= kth_largest(scored, "gumbel_key", keep))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws."""
    drawn = resample_quality(docs, labels).select("doc_id").distinct().withColumnRenamed("doc_id", "_drawn")
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")
