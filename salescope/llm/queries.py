"""Corpus jobs over the tables under one base folder: `job(spark, base)` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (
    byte_bpe, filter_audit, html_text, language_model, mixing, neighbours, ngram_join, resampling, secrets, sentencepiece_text, toxicity, vector_dedup,
)


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Copies of every document so that sources weigh 5, 2, 1 in turn, no document above 3 copies."""
    return mixing.mix_sources(read(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def link_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return ngram_join.link_documents(read(spark, base, "documents"))


def extract_page_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, footers and other surroundings."""
    return html_text.extract_text(read(spark, base, "pages"))


def remainder(column: str, n: int) -> Column:
    """crc32 of the column as text, modulo n: a fixed split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def score_document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside a held-out fifth."""
    docs = read(spark, base, "documents")
    labels = read(spark, base, "labels").where(remainder("doc_id", 5) != 0)
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels)).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents after a random forest has removed the false positives."""
    return secrets.scan_secrets(read(spark, base, "documents"))


def encode_document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, with the model file in the folder that TOKENIZER_DIR names."""
    pieces = sentencepiece_text.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_text.encode_documents(read(spark, base, "documents"), pieces)


def resample_quality_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled as good."""
    return resampling.resample(read(spark, base, "documents"), read(spark, base, "labels"))


def search_nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    return neighbours.nearest(read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def link_similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Components of embeddings of one label with a cosine of 0.98 or more."""
    return vector_dedup.link_vectors(read(spark, base, "embeddings"))


def score_document_language(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document, by a language model learned outside a held-out seventh."""
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    scored = language_model.score_texts(read(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encode_document_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to; ranks as in TOKENIZER_DIR."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(read(spark, base, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def audit_document_filters(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit.audit_orders(filter_audit.filter_masks(read(spark, base, "documents")), read(spark, base, "labels"))
