"""Turns raw documents into a tokenized, mixed training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet below
the shared folder, and the next stage reads it from there. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.llm import byte_pair_encoding, mixing, personal_data, quality_model, set_join
from repotrace.llm.common import documents, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from ``labels``."""
    model = quality_model.fit_quality_model(documents(spark, folder),
                                            spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_model.drop_low_quality(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return set_join.drop_similar(docs, words_each=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    # the document travels as one column, so none of its columns can clash with the results
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    found = personal_data.find_personal_data(rows, id_col="document").withColumn(
        "text", personal_data.masked(F.col("document.text"), F.col("spans")))
    return found.select(F.col("document").withField("text", F.col("text")).withField(
        "n_chars", F.char_length("text").cast("long")).alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from every source up to its word budget, repeating small sources. The
    document in which a budget ends is cut there."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document and the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pair_encoding.encode_texts(docs, ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.decode("decoded", "UTF-8").alias("decoded_text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
