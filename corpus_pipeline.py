"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, folder)``: the documents that
the stage before it kept, and the folder that also holds the label table. All but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import near_duplicates, personal_data, quality, queries, toxicity
from tavola.session import run_folder


def _free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return "_" + max(docs.columns, key=len)


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    name = _free_name(docs)
    return toxicity.score(docs, queries.toxicity_model(spark, docs, folder), into=name).where(F.col(name) < 0.5).drop(name)


def without_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely of good quality than poor."""
    name = _free_name(docs)
    return quality.score(docs, queries.quality_model(spark, docs, folder), into=name).where(F.col(name) >= 0.5).drop(name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the character count brought up to date."""
    clean = personal_data.redacted(docs, personal_data.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return queries.packed(docs)


STAGES = [("toxicity", without_toxic_documents), ("quality", without_poor_documents), ("near duplicates", without_near_duplicates),
          ("personal data", without_personal_data), ("packing", packed_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored, and read by the next stage.

    Repeated rows are near duplicates of each other, so one of them goes on. Texts that are null or empty are too.
    Further columns are kept up to the last stage, whatever their names.
    """
    docs, stored = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
