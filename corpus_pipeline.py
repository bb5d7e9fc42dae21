"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage takes the documents that the one before it
kept, as a table of its own, so a lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.jobs import VOCABULARY
from tabflow.llm.mixing import mix_documents
from tabflow.llm.packing import pack_pieces, token_pieces
from tabflow.llm.secret_scan import redact_secrets
from tabflow.llm.shingle_join import join_similar
from tabflow.llm.storage import saved
from tabflow.llm.toxicity import score_toxicity
from tabflow.sources.tables import read_table

SEQUENCE_LENGTH = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model of all toxicity labels rejects."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, labels, train=F.lit(True))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat both id and text are one document.
    """
    copies = join_similar(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(
        docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts, and count their characters anew."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(
            docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics approach their target shares."""
    return mix_documents(docs).where("kept").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into full sequences, with the token ids of each piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_pieces(token_pieces(docs, vocabulary, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
