"""From raw documents to a training mix, in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all
documents that the stage before it kept. All but the last return the columns
of ``documents``; the last adds the block and place of every use of a
document in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epicast.llm.decontamination import without_benchmark
from epicast.llm.jobs import read
from epicast.llm.language_id import in_known_language
from epicast.llm.near_duplicates import without_near_duplicates
from epicast.llm.personal_data import redact
from epicast.llm.source_mixing import mix_sources
from epicast.sources.steps import saved


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language."""
    return in_known_language(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return without_benchmark(docs, read(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their weights."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; every result is written to the
    shared folder, and the next stage starts from the files."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
