"""From raw documents to an encoded training corpus, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns a DataFrame. Every result is written as Parquet to
the shared folder and read back, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytraffic.llm import bpe, contamination, language, pii, simhash
from skytraffic.session import landed


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: those without text or any letter.

    Kept documents with no language of their own get the predicted one.
    """
    found = language.add_language(docs, language.fit_languages(docs), predicted="_lang", score="_score")
    kept = found.where(F.col("_lang") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    redacted = pii.redact_personal_data(docs, pii.fit_tagger(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the tokens of every document (little-endian unsigned 32-bit ids)."""
    return bpe.encode_texts(docs).withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, data_dir), name)
    return docs
