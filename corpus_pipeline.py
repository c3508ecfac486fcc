"""Turns raw documents into training sequences, stage by stage.

STAGES lists the stages in order. Each takes (spark, docs, root) and returns
the documents that go on, with the columns they came with; the last returns
the packed sequences. run() writes each stage's result as Parquet to the
shared scratch folder and reads it again, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import boilerplate, language, packing, simhash, substrings
from retentio.llm.texts import read_table, staged


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought in line with the text where there is one."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters or in none of the languages that the labelled ones are in."""
    model = language.fit(docs)
    # The whole row goes along in place of its doc_id, which spares a join.
    found = language.classify(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"), model)
    rejected = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("familiar") < model.least_familiar)
    # Without labelled documents nothing is known, and nothing is rejected.
    return (found.where(~rejected) if model.languages else found).select("doc_id.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes out the lines that a source repeats on many of its pages."""
    return with_text(boilerplate.without_boilerplate(docs), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates.

    Texts under one doc_id count as documents of their own, and so do those without any, which come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return docs.select(key.alias("key"), F.struct("*").alias("row")).join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes long passages that stand anywhere else too out of the texts; a character cut in two goes as a whole."""
    left = substrings.without_repeats(docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row")), ("row",), whole=True)
    kept = [F.col("rest").cast("string").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return with_text(left.select(*kept), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lays all documents out in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in the folder root."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
