"""Ready-made jobs over a folder of tables, one per operator.

Each takes (spark, folder), reads its whole tables and returns one row per
document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import cleaning, decontamination, language, licenses, mixing, phrases, repeats, runs, similarity, token_files, tokens, toxicity, urls
from tidemark.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = decontamination.find_benchmark(docs.select("doc_id", "text"), items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the labels stays unseen for measuring."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = toxicity.draw(table(spark, folder, "labels").where(~held_out(3, 1)))
    model = toxicity.fit(docs.join(F.broadcast(labels), "doc_id").select("text", "toxic").toArrow())
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the documents stays unseen for measuring."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    filters = language.learn(docs.where(~held_out(5, 0)))
    return language.identify(docs, filters, keep=["doc_id"]).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics of each document and whether it survives line cleaning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return cleaning.clean_lines(docs, keep=["doc_id"]).drop("text", "n_lost_words")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and what of it fits 512 of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_tokens(docs, path, budget=512, keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fit_chars")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then list its documents from them."""
    return tokenized(table(spark, folder, "documents"))


def tokenized(docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` under the shared folder, read back as an index."""
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_index(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("uses")).alias("taken"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by host and path rules and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge(table(spark, folder, "pages"), rules)


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return similarity.similar_documents(table(spark, folder, "documents"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` by words and source: weights 3, 1, 2 in turn, no document more than twice."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.array("source").alias("sources"), size.alias("size"))
    return mixing.mix(sized, weights=[3, 1, 2], share=1.5, copies=2)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document, the best covered first."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, keep=["doc_id"]).select("doc_id", "n_words", F.get("licenses", F.lit(0))["license"].alias("license"), "licenses")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return phrases.collocations(table(spark, folder, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, and digests of all runs and of the text without repeats."""
    found = runs.find_runs(docs, keep=["doc_id"])
    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    run = F.get(longest, F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    digests = F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    summary = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), run.alias("run"), *digests)
    length, period = -F.col("run.order"), F.col("run.period")
    exponent = F.expr("-run.order * 1000 div run.period").alias("exponent_milli")
    return summary.select("doc_id", "n_runs", "run.start", length.alias("length"), period.alias("period"), exponent, "runs_sha256", "collapsed_sha256")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    sized = found.select("doc_id", "removed", "kept", lost.alias("n_removed"))
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return sized.select("doc_id", n_bytes, "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
