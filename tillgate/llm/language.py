"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of character n-grams.  The
models share one sorted array of n-gram hashes per order, with a row of
probabilities by language, so one search serves them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.llm.tables import SLICE_BYTES, stored, text_slices

#: N-grams of each length that the model lists of a language at most, which bounds its size.
MAX_NGRAMS = 1 << 17
ORDER = 4
DISCOUNT = 0.75

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHARPNESS = 10.0


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals such as a half or a circled one are not."""
    return any(map(str.isalpha, text))


def characters(text: str) -> np.ndarray:
    """Lower-case code points; runs of other ASCII than letters become one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), 32, codes)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def ngrams(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the n-gram that ends at each character from the ``order``-th on."""
    total = codes[order - 1 :].copy()
    for back in range(1, order):
        total = total + codes[order - 1 - back : len(codes) - back] * _BASE ** np.uint64(back)
    return total


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModel:
    """Sorted n-gram hashes by order, their probabilities, and those of contexts to back off."""

    languages: list[str]
    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    limits: np.ndarray

    def chance(self, codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
        """Probability by language of the characters at ``ends`` after the ``order`` - 1 before."""
        if order == 0:
            return np.full((len(ends), len(self.languages)), 1 / 0x110000)
        keys = codes[ends].copy()
        for back in range(1, order):
            keys += codes[ends - back] * _BASE ** np.uint64(back)
        at, known = _look_up(self.grams[order - 1], keys)
        found = self.chances[order - 1][at]
        if not known.all():
            new = ends[~known]
            lower = self.chance(codes, new, order - 1)
            found[~known] = lower * self.backoff(codes, new, order)
        return found

    def backoff(self, codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
        keys = np.zeros(len(ends), dtype=np.uint64)
        for back in range(1, order):
            keys += codes[ends - back] * _BASE ** np.uint64(back)
        at, known = _look_up(self.contexts[order - 1], keys)
        return np.where(known[:, None], self.backoffs[order - 1][at], 1.0)

    def entropies(self, text: str) -> np.ndarray:
        """Cross-entropy by language in nats per character."""
        codes = characters(text)
        total, n = np.zeros(len(self.languages)), 0
        for start in range(1, len(codes), 1 << 18):
            ends = np.arange(start, min(start + (1 << 18), len(codes)))
            for order, part in ((o, ends[ends == o]) for o in range(1, ORDER - 1)):
                if len(part):
                    total -= np.log(self.chance(codes, part, order + 1)).sum(axis=0)
            part = ends[ends >= ORDER - 1]
            if len(part):
                total -= np.log(self.chance(codes, part, ORDER)).sum(axis=0)
            n += len(ends)
        return total / max(n, 1)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether the text fits that language).

        A text that is null or has no letter is ``und``.
        """
        if not text or not has_letter(text) or not self.languages:
            return "und", 0.0, False
        entropy = self.entropies(text)
        best = int(entropy.argmin())
        score = 1 / np.exp(_SHARPNESS * (entropy[best] - entropy)).sum()
        return self.languages[best], float(score), bool(entropy[best] <= self.limits[best])


def count_ngrams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The longest n-grams within ``texts``, as strings, and how often each occurs."""
    codes = [np.concatenate([[np.uint64(32)], characters(t)]) for t in texts if has_letter(t)]
    if not codes:
        return np.zeros(0, f"U{ORDER}"), np.zeros(0, np.int64)
    stream, starts = np.concatenate(codes), np.cumsum([0, *map(len, codes[:-1])])
    within = np.ones(len(stream), dtype=bool)
    for place in range(ORDER - 1):
        within[starts + place] = False
    ends = np.flatnonzero(within)
    _, first, n = np.unique(ngrams(stream, ORDER)[ends - ORDER + 1], return_index=True, return_counts=True)
    grams = stream[ends[first][:, None] + np.arange(1 - ORDER, 1)].astype(np.uint32)
    return grams.view(f"U{ORDER}").ravel(), n


def build_model(levels: pd.DataFrame) -> LanguageModel:
    """A model from (lang, gram, n, total), where ``total`` counts all n-grams with the same context.

    What the n-grams of a context that are listed leave of its total goes to shorter ones.
    """
    languages = sorted(set(levels["lang"]))
    model = LanguageModel(languages, [], [], [], [], np.full(len(languages), np.inf))
    lengths = levels["gram"].str.len()
    for order in range(1, ORDER + 1) if languages else ():
        rows = levels[lengths == order]
        # An n-gram that no text has comes first, so that no table is empty.
        grams = np.array(["", *rows["gram"]], dtype=f"U{order}").view(np.uint32).reshape(-1, order).astype(np.uint64)
        owner = np.searchsorted(languages, [languages[0], *rows["lang"]])
        union, first, place = np.unique(ngrams(grams.ravel(), order)[::order], return_index=True, return_inverse=True)
        stream, ends = grams[first].ravel(), np.arange(len(union)) * order + order - 1
        lower = model.chance(stream, ends, order - 1)
        contexts, context = np.unique(union - stream[ends], return_inverse=True)
        counts, totals = np.zeros((len(union), len(languages))), np.zeros((len(contexts), len(languages)))
        counts[place, owner] = [0, *rows["n"]]
        np.maximum.at(totals, (context[place], owner), [0, *rows["total"]])
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[context]
        backoff = np.ones_like(totals)
        np.subtract.at(backoff, context, own)
        model.grams.append(union)
        model.chances.append(own + backoff[context] * lower)
        model.contexts.append(contexts)
        model.backoffs.append(backoff)
    return model


def fit(texts: dict[str, list[str]]) -> LanguageModel:
    """A model of the languages whose texts are given, with no limits on what fits them."""
    counted = [pd.DataFrame(dict(zip(("gram", "n"), count_ngrams(v)))).assign(lang=k) for k, v in texts.items()]
    level, levels = pd.concat(counted), []
    for _ in range(ORDER):
        total = level.groupby(["lang", level["gram"].str[:-1]])["n"].transform("sum")
        levels.append(level.assign(total=total))
        level = level.groupby(["lang", level["gram"].str[1:]]).size().reset_index(name="n")
    return build_model(pd.concat(levels))


def _ngram_counts(known: DataFrame) -> DataFrame:
    """(half, lang, gram, n) over all texts; half 2 is both together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 * SLICE_BYTES):
            texts: dict[tuple[int, str], list[str]] = {}
            for half, lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault((half, lang), []).append(text)
            for (half, lang), group in texts.items():
                grams, n = count_ngrams(group)
                columns = [pa.repeat(pa.scalar(half, pa.int32()), len(n)), pa.repeat(lang, len(n)), pa.array(grams.tolist(), pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["half", "lang", "gram", "n"])

    counts = known.mapInArrow(run, "half int, lang string, gram string, n long")
    in_half = lambda h: F.coalesce(F.sum(F.when(F.col("half") == h, F.col("n"))), F.lit(0))
    sums = counts.groupBy("lang", "gram").agg(in_half(0).alias("a"), in_half(1).alias("b"))
    return sums.selectExpr("lang", "gram", "stack(3, 0, a, 1, b, 2, a + b) as (half, n)").where("n > 0")


def _levels(counts: DataFrame, most: int) -> DataFrame:
    """N-grams of all lengths with the totals of their contexts.

    All but the longest count in how many ways an n-gram continues a shorter one.  Of
    each length and language the ``most`` frequent are listed, ties left out together.
    """
    level, levels = counts, []
    for order in range(ORDER, 0, -1):
        same_context = Window.partitionBy("half", "lang", F.substring("gram", 1, order - 1))
        rows = level.withColumn("total", F.sum("n").over(same_context))
        sizes = level.groupBy("half", "lang", "n").agg(F.count("*").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("half", "lang").orderBy(F.desc("n")))
        least = sizes.withColumn("upto", upto).where(F.col("upto") <= most).groupBy("half", "lang").agg(F.min("n").alias("least"))
        listed = rows.join(F.broadcast(least), ["half", "lang"]).where("n >= least")
        levels.append(listed.select("half", "lang", "gram", "n", "total"))
        level = level.groupBy("half", "lang", F.substring("gram", 2, order - 1).alias("gram")).agg(F.count("*").alias("n"))
    return reduce(DataFrame.unionByName, levels)


def _usual_limits(known: DataFrame, halves: list[LanguageModel]) -> dict[str, float]:
    """Cross-entropy that 99 % of a language's texts stay below, each judged by the half without it."""
    shared = known.sparkSession.sparkContext.broadcast(halves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], []
            for half, lang, text in zip(*batch.columns):
                model, lang, text = shared.value[1 - half.as_py()], lang.as_py(), text.as_py()
                if lang in model.languages and has_letter(text):
                    names.append(lang)
                    found.append(model.entropies(text)[model.languages.index(lang)])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.float64())], names=["lang", "entropy"])

    judged = known.mapInArrow(run, "lang string, entropy double")
    return dict(judged.groupBy("lang").agg(F.percentile_approx("entropy", 0.99)).collect())


def learn_languages(docs: DataFrame, most: int = MAX_NGRAMS) -> LanguageModel:
    """A model fitted on every text with a ``lang``.

    Its limits come from all texts too: each is judged by a model of the half that it is
    not in.  Copies of a text are in one half.  The model lists at most ``most`` n-grams
    of each length and language; the chance of rarer ones goes to their shorter ends.
    """
    known = docs.where("lang is not null and text is not null")
    known = known.select(F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"), "lang", "text")
    levels = stored(_levels(stored(_ngram_counts(known), "ngrams"), most), "levels")
    *halves, model = [build_model(levels.where(F.col("half") == half).toArrow().to_pandas()) for half in range(3)]
    limits = _usual_limits(known, halves)
    model.limits = np.array([1.1 * limits.get(k, np.inf) for k in model.languages])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, fits) of every whole text.

    ``fits`` is false where the text is less likely than nearly all labelled texts of
    the predicted language, as with junk or a language that was not learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "fits"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, fits boolean")
