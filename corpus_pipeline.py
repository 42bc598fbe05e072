"""Prepare a corpus for training: filter, remove duplicates and pack.

Each stage takes (spark, docs, data_dir) and works on all documents that the
one before it kept.  ``run`` applies them to the documents table, with each
result written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.llm.batches import keep_texts, saved
from rentsignal.llm.language_id import train_languages
from rentsignal.llm.minhash import near_duplicates
from rentsignal.llm.packing import pack
from rentsignal.llm.repeats import remove_passages
from rentsignal.llm.repetition import RepetitionLimits, measure
from rentsignal.llm.subwords import tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that are too short or repeat themselves."""
    return keep_texts(docs, lambda texts: measure(texts, RepetitionLimits())["kept"])


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents in no language that the labelled ones are in."""
    model = spark.sparkContext.broadcast(train_languages(docs))
    return keep_texts(docs, lambda texts: model.value.recognises(texts))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; of equal rows, one stays."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without passages of over 50 words that occur more than once.

    Documents of which nothing is left go too.
    """
    others = F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("others")
    done = remove_passages(docs.select(others, "text")).where("length(kept_text) > 0 or n_bytes = 0")
    text = F.col("kept_text").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return done.select(*(new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the documents goes in sequences of 2,048 ids."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near copies", near_copies),
    ("repeated strings", repeated_strings),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
