"""Turn raw documents into token files for training, stage by stage.

``STAGES`` names the stages in order. Each takes (spark, docs, folder), where
``folder`` holds the other tables, and works on all that the stage before
kept; its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, jobs, language, similarity
from tidemark.llm.storage import saved

MIN_LANGUAGE_SCORE = 0.3
"""Share of n-grams that the best language must explain."""


def row_key() -> F.Column:
    """Tells apart rows that differ in id or text; rows with an id sort before those without."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, ``lang`` filled in where it was missing."""
    found = language.identify(docs, language.learn(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; one of repeated rows.

    Different texts stay apart when they share an id or have none.
    """
    keyed = docs.withColumn("key", row_key())
    groups = similarity.similar_documents(keyed.select(F.col("key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontamination.find_benchmark(docs, jobs.table(spark, folder, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the copies that bring each source to its weight; no two rows may agree in id and text."""
    keyed = docs.withColumn("key", row_key())
    copies = jobs.mix_sources(keyed.withColumn("doc_id", F.col("key"))).select(F.col("doc_id").alias("key"), F.explode("uses").alias("use"))
    return keyed.join(copies, "key").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, listed from the files."""
    return jobs.tokenized(docs)


STAGES = [
    ("language", identified),
    ("near duplicates", distinct),
    ("benchmark", uncontaminated),
    ("mix", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
