"""Corpus jobs over a folder of tables: one function of (spark, tables_dir) per job."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.byte_model import score_documents
from tabflow.llm.hash_tree import build_manifest, leaf_digest, prove
from tabflow.llm.language import predict_language
from tabflow.llm.mixing import mix_documents
from tabflow.llm.packing import pack_pieces, token_pieces
from tabflow.llm.page_wrappers import extract_main_text
from tabflow.llm.personal_data import find_personal_data
from tabflow.llm.secret_scan import find_secrets
from tabflow.llm.shingle_join import join_similar
from tabflow.llm.source_terms import compare_sources
from tabflow.llm.storage import fold
from tabflow.llm.top_scores import top_scores
from tabflow.llm.toxicity import score_toxicity
from tabflow.llm.vector_links import link_vectors
from tabflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end of each."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link every embedding to those of its label with a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.93)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best integer inner products for every twentieth embedding.

    Components are quantised to ``floor(64 * x)``.  A vector with a null or non-finite
    component takes no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, tables_dir, "embeddings").where(finite)
               .select(F.col("vec_id").alias("id"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
                       .alias("vector")))
    return top_scores(vectors, vectors.where("id % 20 = 0"), k=20)


def document_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a byte model learnt from nine tenths of them."""
    return score_documents(read_table(spark, tables_dir, "documents"), fold("doc_id", 10) != 0)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learnt from two thirds of them."""
    return predict_language(read_table(spark, tables_dir, "documents"), fold("doc_id", 3) != 1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document, learnt from the labels of two thirds of them."""
    return score_toxicity(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
        fold("doc_id", 3) != 1).select("doc_id", "held_out", "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None
                     ) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens.

    ``vocabulary`` is a byte-pair rank file; by default the one in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), vocabulary, 2048)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32")), 2048)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connect documents that share four fifths of their five-word shingles."""
    return join_similar(read_table(spark, tables_dir, "documents"), percent=80, width=5)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document and list where they stand."""
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", find_secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    patterns = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(patterns), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh every document towards smoothed shares of sources, languages and topics."""
    return mix_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "kept")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash all documents to one root and check each against it.

    To show that a change does not go unnoticed, every fifth document is checked with its text
    in lower case.
    """
    docs = read_table(spark, tables_dir, "documents")

    def digest(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select("source", F.col("doc_id").alias("key"), digest(F.col("text")).alias("digest"),
                         F.when(fold("doc_id", 5) == 0, digest(lower)).alias("changed"))
    manifest = build_manifest(leaves)
    return prove(manifest, F.coalesce("changed", "digest")).withColumnRenamed("key", "doc_id")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the words of all sources of each language."""
    return compare_sources(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the personal data of every document and list where it stands."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    sure = F.filter("spans", lambda s: s["sure"])

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
