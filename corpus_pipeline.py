"""Prepares a document corpus for training, stage by stage.

Each stage takes all documents that the one before it kept and returns them with the same
columns; the last adds how often the mix takes each.  Repeated rows are treated alike or count
as copies, documents with a NULL or blank text go at the first stage, and an empty table stays
empty.  :func:`run` writes every stage to the
shared folder and reads it again, so a lost executor or a failed stage costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontaminate import remove_contaminated
from tillflow.llm.language import UNKNOWN, fit_languages, identify_languages
from tillflow.llm.line_dedup import drop_repeated_lines
from tillflow.llm.mixing import mix_sources
from tillflow.llm.simhash import drop_near_duplicates
from tillflow.session import work_dir

# A network that guesses gives each language the same probability; the best must have this many times that.
MIN_OVER_GUESSING = 1.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language stands out.

    If no document names its language, nothing can be told and all stay.
    """
    network = fit_languages(docs)
    if not network.languages:
        return docs
    least = MIN_OVER_GUESSING / len(network.languages) if len(network.languages) > 1 else 0.0
    language = F.col("language")
    found = identify_languages(docs, network)
    return found.where((language["language"] != UNKNOWN) & (language["score"] >= least)).select(*docs.columns)


def drop_shared_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document has, and documents of which nothing is left."""
    cut = drop_repeated_lines(docs)
    kept = cut.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least 5% are benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix of sources, with the number of ``copies`` it takes."""
    mixed = mix_sources(docs).withColumn("copies", F.col("mix.copies"))
    return mixed.where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_shared_blocks),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
