"""Runs the corpus operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import (
    centroids,
    language,
    line_dedup,
    manifest,
    minhash,
    mixing,
    neighbours,
    packing,
    personal,
    quality,
    simhash,
    substrings,
    token_files,
)
from tillgate.llm.tables import read_documents, stored
from tillgate.llm.tokens import tokenizer_file
from tillgate.sources.storage import new_workspace
from tillgate.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_documents(spark, data_dir), tokenizer_file())
    return packing.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn towards the labelled good ones, with their log-ratio."""
    return quality.resample_quality(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources to target weights takes from each document."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document holds."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.drop_repeated_runs(documents)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the two thirds that are not held out."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(documents.where(~held_out))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "fits")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and checksum of each document's token ids, read back from compressed files."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(read_documents(spark, data_dir), path, tokenizer_file())
    documents = token_files.read_token_files(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of each document and how it fares under a known edit."""
    return minhash.compare_with_edits(read_documents(spark, data_dir))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings."""
    cleaned = substrings.remove_repeated_strings(read_documents(spark, data_dir))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings, with their inertia and centroids."""
    vectors = stored(centroids.whole_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    found = centroids.cluster_vectors(vectors, centroids.chosen_starts(vectors))
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text, 256).alias("centroid_sha256")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document, checked against a copy in which a seventh was tampered with.

    The copy adds 1 to n_chars where 7 divides the CRC-32 of doc_id.
    """
    docs = read_documents(spark, data_dir)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = lambda n_chars: manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    leaves = docs.select(
        F.col("doc_id").cast("long"),
        "lang",
        leaf(F.col("n_chars")).alias("leaf"),
        F.when(tampered, leaf(F.col("n_chars") + 1)).alias("claimed"),
    )
    leaves = stored(leaves, "leaves").withColumn("claimed", F.coalesce("claimed", "leaf"))
    checked = manifest.check_proofs(manifest.prove(leaves, "lang", ["doc_id"]), "claimed")
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: how much stands there openly, and where all of it is."""
    found = personal.find_personal_data(read_documents(spark, data_dir))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
