"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_each_distinct_text(spark):
    passage = "\n".join(words(i, 12) for i in range(5))
    texts = [words(9, 80), f"{passage}\n{words(10, 90)}", f"{words(11, 90)}\n{passage}", words(12, 70), words(12, 70), None]
    docs = spark.createDataFrame([(i, t, "xx", f"s{i % 2}", 7) for i, t in enumerate(texts)], SCHEMA)

    cut = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    got = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    # Only the later copy of the passage goes, and only then is the length counted anew.
    assert cut.columns == docs.columns
    assert got == {i: (t, 7) for i, t in enumerate(texts)} | {2: (words(11, 90), len(words(11, 90)))}

    distinct = corpus_pipeline.drop_near_duplicates(spark, cut, "")
    assert distinct.columns == docs.columns
    assert sorted(r.doc_id for r in distinct.collect()) == [0, 1, 2, 3, 5]

    mixed = corpus_pipeline.mix_sources(spark, distinct, "")
    copies = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and set(copies) <= {0, 1, 2, 3} and max(copies.values()) <= 3

    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert Counter(r.doc_id for r in packed) == copies
    assert all(0 <= r.offset and r.offset + r.length <= 2048 for r in packed)
