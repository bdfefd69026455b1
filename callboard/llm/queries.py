"""The corpus operators applied to a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm import (
    chat,
    decontamination,
    embeddings,
    exact_copies,
    language,
    ngram_scores,
    packing,
    passages,
    repeated_text,
    secrets,
    simhash,
    source_audit,
    whitening,
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents whose labels nothing learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = read(spark, tables, "documents")
    prototypes = language.train(docs.where(~held_out()))
    found = language.predict(docs, prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of 2,048-token sequences."""
    return packing.pack_documents(read(spark, tables, "documents"), word_tokenizer())


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash of four-word shingles and its group of documents within 4 bits."""
    found = simhash.near_duplicates(read(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links of cosine 0.9 or more, its group and whether it is the one to keep."""
    return embeddings.near_duplicates(read(spark, tables, "embeddings"), threshold=0.9)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items found in each document, with their place and share of equal words."""
    return decontamination.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def equals(value: str):
    return lambda element: element == value


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each known form a document holds, a digest of their places, and all places."""
    found = secrets.find_secrets(read(spark, tables, "documents"))
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, equals(kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KNOWN]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(F.transform(known, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"),
    )


def wording_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's bigram score with stupid backoff against the rest of the corpus."""
    return ngram_scores.score_documents(read(spark, tables, "documents"))


def first_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-byte stretches that earlier ones have."""
    found = repeated_text.remove_repeats(read(spark, tables, "documents"), length=50, digest=True)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))


def passage_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """The passages to remove from documents because an earlier document has them too."""
    return passages.repeated_passages(read(spark, tables, "documents"))


def identical_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the one that stays of all with the same text, white space aside."""
    return exact_copies.exact_copies(read(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along their 32 directions of largest spread, each rescaled to variance one."""
    return whitening.whitened_vectors(read(spark, tables, "embeddings"))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and its typical terms."""
    return source_audit.source_divergence(read(spark, tables, "documents"))


def formatted_chats(records: DataFrame) -> DataFrame:
    """Every chat record in the training format: its turns and learned text, read back, as digests."""
    chats = chat.format_chats(records)
    read = chats.select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
