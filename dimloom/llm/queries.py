"""The operators over whole tables of a folder, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.byte_bpe import encode_texts, read_ranks
from dimloom.llm.data_mixing import mix_sources
from dimloom.llm.lexical_search import rank_documents
from dimloom.llm.lm_scoring import score_texts
from dimloom.llm.minhash_forest import near_duplicates as near_duplicates_by_forest
from dimloom.llm.personal_data import KINDS, find_personal_data
from dimloom.llm.quality_rules import score_quality
from dimloom.llm.sharding import assign_shards
from dimloom.llm.substring_dedup import remove_repeated_passages
from dimloom.llm.token_counts import count_tokens, read_pieces
from dimloom.sources.tables import read_table


# Kinds of personal data with a fixed form; the others depend on words around them.
_PLAIN_KINDS = KINDS[:4]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages of earlier documents."""
    return remove_repeated_passages(_documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"), "removed")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data, and how often each plain kind occurs."""
    found = find_personal_data(_documents(spark, tables).select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in _PLAIN_KINDS),
                        _sha256(joined(of(*_PLAIN_KINDS))).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of each document, shards being nearly equal in bytes."""
    docs = _documents(spark, tables).select(
        "doc_id", "text", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of each document in a unigram vocabulary of 32,000 pieces."""
    return count_tokens(_documents(spark, tables), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def byte_bpe_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = encode_texts(_documents(spark, tables).select("doc_id", "text"), read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each document passes the quality rules, with what they measure."""
    return score_quality(_documents(spark, tables).select("doc_id", "text", "lang")).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    return mix_sources(_documents(spark, tables))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well each document fits the n-gram statistics of all others."""
    return score_texts(_documents(spark, tables))


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that share most with each benchmark item, such as those that leak it."""
    return rank_documents(_documents(spark, tables), read_table(spark, tables, "benchmark"))


def very_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of very near duplicates that each document belongs to, and which of each group to keep."""
    return near_duplicates_by_forest(_documents(spark, tables))
