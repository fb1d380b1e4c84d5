"""Prepare a corpus for training in stages: drop junk, keep one of each group of near duplicates,
mask personal data, mix the sources to their target weights, and turn texts into token ids.

Each stage takes the documents that the stage before it kept. ``run`` applies them to the
``documents`` table of a folder and stores every stage's result in the shared folder, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.byte_bpe import encode_texts, read_ranks
from dimloom.llm.data_mixing import mix_sources
from dimloom.llm.jaccard_join import near_duplicate_groups
from dimloom.llm.personal_data import find_personal_data
from dimloom.llm.quality_rules import score_quality
from dimloom.llm.queries import tokenizer_file
from dimloom.operators.joins import broadcast_if_small
from dimloom.operators.materialize import materialize
from dimloom.sources.tables import read_table


def _set_aside(docs: DataFrame, *added: str) -> tuple[DataFrame, list]:
    """``docs`` with columns renamed that an operator would replace, and how to select them all again."""
    clashing = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    return docs.withColumnsRenamed(clashing), [F.col(f"`{clashing.get(c, c)}`").alias(c) for c in docs.columns]


def drop_junk(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts don't."""
    own, columns = _set_aside(docs, "quality")
    return score_quality(own).where("quality.kept").select(*columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates, and all that are in none.

    Repeated rows stay once. Rows without an id are in no group. Texts are shuffled only where an id repeats."""
    groups = materialize(near_duplicate_groups(docs).groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("doc_id") != F.col("component_id"), F.lit(False))).alias("extra"), F.count(F.lit(1)).alias("rows"))
        .where("extra or rows > 1").select(F.col("doc_id").alias("_id"), "extra"), "near_duplicates")
    known, _ = broadcast_if_small(groups)
    own, columns = _set_aside(docs, "_id", "extra")
    found = own.join(known, own["doc_id"].eqNullSafe(known["_id"]), "left").where("extra is null or not extra")
    kept = found.where("extra is null")
    if not groups.where("not extra").isEmpty():
        kept = kept.unionByName(found.where("extra is not null").dropDuplicates(["doc_id", "text"]))
    return kept.select(*columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    own, columns = _set_aside(docs, "spans", "masked_text")
    masked = find_personal_data(own).withColumn("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(*columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it, rounded to whole texts; some not at all.

    Null and blank texts go. Repeated rows are taken equally often."""
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max(times).alias("_times"))
    own, columns = _set_aside(docs, "_id", "_times", "_copy")
    return (own.join(taken, own["doc_id"].eqNullSafe(taken["_id"])).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
            .select(*columns))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document in place of its text, and whether they decode to it."""
    encoded = encode_texts(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return encoded.withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("text", "decoded")


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus_{name.replace(' ', '_')}")
    return docs


def count_tokens_left(encoded: DataFrame) -> DataFrame:
    """Tokens of the prepared corpus by ``source`` and ``lang``, null being a value of its own.

    ``encoded`` is what :func:`run` returns, in which the mix may hold a document several times.
    ``documents`` and ``unique_tokens`` count each document once, ``texts`` and ``tokens`` as often as the mix
    takes it; where the two are far apart, the source needs more documents or less weight. A null
    ``token_ids`` has no tokens.
    """
    size = F.coalesce(F.size("token_ids"), F.lit(0)).cast("long")
    sized = encoded.select("source", "lang", "doc_id", F.greatest(size, F.lit(0)).alias("size"))
    # Copies are summed up first, so a source with most of the rows is spread over all tasks.
    each = sized.groupBy("source", "lang", "doc_id").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("size").alias("tokens"), F.max("size").alias("unique_tokens"))
    return each.groupBy("source", "lang").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("texts").alias("texts"),
        F.sum("tokens").alias("tokens"), F.sum("unique_tokens").alias("unique_tokens"))


def token_budget_report(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare the ``documents`` table in the folder ``tables`` and count the tokens left, to plan a training mix."""
    return count_tokens_left(run(spark, tables))
