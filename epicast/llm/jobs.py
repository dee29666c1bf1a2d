"""The corpus operators applied to the tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` over whole tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicast.llm import quality_ranking
from epicast.llm.decontamination import benchmark_overlap
from epicast.llm.importance_resampling import resample
from epicast.llm.language_id import identify_languages
from epicast.llm.language_model import score_texts
from epicast.llm.license_scan import BASE_NOTICES, license_notices
from epicast.llm.near_duplicates import near_duplicates
from epicast.llm.page_text import main_text
from epicast.llm.personal_data import BASE_KINDS, personal_data
from epicast.llm.sampling import held_out
from epicast.llm.source_divergence import source_divergence
from epicast.llm.source_mixing import mixed, mixing_plan
from epicast.llm.toxicity import score_toxicity, train
from epicast.llm.vector_search import nearest_vectors
from epicast.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; one document of each is kept."""
    return near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(~held_out("doc_id", 4, 2)))
    return found.select("doc_id", F.coalesce(held_out("doc_id", 4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    learned = ~held_out("doc_id", 5, 0)
    scored = score_toxicity(docs, train(docs.where(learned), labels.where(learned)))
    return scored.select("doc_id", F.coalesce(held_out("doc_id", 5, 0), F.lit(False)).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal-data spans of every document.

    The digest covers e-mail and network addresses, card and phone numbers.
    """
    found = personal_data(read(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("entities", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *[number(kind) for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("entities")).alias("spans"),
        F.coalesce(F.array_max(F.transform("entities", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document.

    ``score`` rises with the number of words of the longest notice.
    """
    found = license_notices(read(spark, data_dir, "documents"))
    base = F.filter("notices", lambda n: n["label"].isin(*BASE_NOTICES))
    firsts = F.transform("base", lambda n: n["first"])

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(1 - F.pow(F.lit(0.5), F.array_max(F.transform("notices", lambda n: n["size"])) - 1), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that small sources weigh more, repeated four times
    at most; one row for each time a document is used."""
    plan, rows = mixing_plan(read(spark, data_dir, "documents"))
    return mixed(rows, plan)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    scored = score_texts(read(spark, data_dir, "documents"), ~held_out("doc_id", 10, 0))
    return scored.select("doc_id", F.coalesce(held_out("doc_id", 10, 0), F.lit(False)).alias("held_out"), *scored.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    learned = ~held_out("doc_id", 3, 1)
    scored = quality_ranking.score_quality(docs, quality_ranking.train(docs.where(learned), labels.where(learned)))
    return scored.select("doc_id", F.coalesce(held_out("doc_id", 3, 1), F.lit(False)).alias("held_out"), "score", "predicted")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of every language differ, and by which terms."""
    return source_divergence(read(spark, data_dir, "documents"))


def source_differences_sql() -> str:
    """DuckDB statement of what :func:`source_differences` returns."""
    return Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
