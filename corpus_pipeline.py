"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, as a table read back from shared storage, so a
stage that fails can be run again on its own. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm import decontamination, language, packing, queries, secrets, simhash
from callboard.session import checkpoint_root, unique_folder


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language, with the recognized one as ``lang`` where they had none.

    Those without any letter, or without text, go. Without a single labelled document there is no
    language to compare with, and all others stay as they are.
    """
    prototypes = language.train(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct("*").alias("row"), F.col("text"))
    found = language.predict(whole, prototypes, id_col="row")
    known = lambda row: F.coalesce(row["lang"], F.col("lang_pred"))
    return columns_of(docs, found.where(F.col("lang_pred") != language.UNKNOWN), lang=known)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, one without an id if none has any."""
    keyed = docs.withColumn("row key", row_key(docs))
    kept = simhash.first_of_groups(keyed, id_col="row key", shingle_words=4, max_bits=4)
    kept = keyed.join(kept.withColumnRenamed("doc_id", "row key"), "row key", "left_semi")
    return kept.dropDuplicates(["row key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    keyed = docs.withColumn("row key", row_key(docs))
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row key")
    leaks = leaks.select(F.col("doc_id").alias("row key")).distinct()
    return keyed.join(leaks, "row key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("row"), F.col("text")), id_col="row")
    found = found.withColumnRenamed("spans", "secret spans")
    return columns_of(docs, found, text=lambda row: secrets.redacted(row["text"], F.col("secret spans")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that fill the training sequences."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def row_key(docs: DataFrame) -> Column:
    """A key in the order of ``doc_id``, nulls last, that only equal rows share.

    Ids may be null or repeated, so they alone do not tell documents apart.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("row"))


def columns_of(docs: DataFrame, found: DataFrame, **changed) -> DataFrame:
    """The columns of ``docs`` from the whole rows that ``found`` carries as its ``doc_id``.

    ``changed`` maps a column's name to a function that makes it anew from the row.
    """
    row = F.col("whole row")
    columns = [(changed[name](row) if name in changed else row[name]).alias(name) for name in docs.columns]
    return found.withColumnRenamed("doc_id", "whole row").select(*columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's table stays in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = unique_folder(checkpoint_root(spark), "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
