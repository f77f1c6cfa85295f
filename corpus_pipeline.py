"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import line_dedup, mixing, packing, quality, simhash
from tillgate.llm.tables import read_documents, stored
from tillgate.llm.tokens import tokenizer_file
from tillgate.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents unlike those labelled good."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts runs of lines that an earlier document holds out of later ones."""
    cleaned = line_dedup.drop_repeated_runs(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    changed = F.when(F.col("n_removed_lines") > 0, length).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each SimHash group."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' token pieces in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file())
    return packing.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents table after all stages."""
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{number}")
    return docs
