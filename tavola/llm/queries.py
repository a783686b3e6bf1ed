"""The corpus operators applied to the tables of a data folder, with production settings.

Each function takes a session and a folder with one Parquet dataset for each table, works on the whole
table and returns one row for each document, page, piece or search result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import (bpe, html_text, imatch, lexical_search, near_duplicates, packing, personal_data, pivot_clustering, quality, sharding, toxicity,
                        vector_search)

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A toxicity model of these documents, from the labels that are not held out."""
    return toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out(5, 0)))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """A quality model of these documents, from the labels that are not held out."""
    return quality.fit(docs, _table(spark, folder, "labels").where(~held_out(3, 1)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest document id among its near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of each document and of an edited version, with their likeness."""
    docs = _table(spark, folder, "documents")
    found = imatch.compare_with_edits(docs, imatch.lexicon(docs))
    return found.select(F.col("id").alias("doc_id"), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether it was kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, docs, folder), into="score", keep_text=False)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = vector_search.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=256)
    found = vector_search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row count, each with the sources in their proportion."""
    text = F.col("text")
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleave(rows, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                    F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(_table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 1,024 tokens."""
    pieces = packing.pack(docs, vocabulary_path("byte_bpe_50k.json"), max_tokens=1024, end_id=2)
    return pieces.select(F.col("id").alias("doc_id"), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts, and places in characters."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs), keep_text=False)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    checked = F.filter("spans", lambda s: s["checked"] == 1)
    kinds = F.transform(checked, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda found: found == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(checked).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, and whether it was kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder), into="score", keep_text=False)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    vocabulary = bpe.WordVocabulary.from_file(vocabulary_path("word_bpe_49k.json"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.with_round_trip(docs, vocabulary, keep_text=False).select("doc_id", "coded.*")
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    found = lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, with the spread of each cluster and of all."""
    table = _table(spark, folder, "embeddings")
    vectors = vector_search.whole_vectors(table.where(F.size("embedding") == 64), "vec_id", "embedding", scale=1024)
    start = pivot_clustering.first_by_hash(vectors, 8, "3:")
    found, centroids = pivot_clustering.cluster(vectors, start, rounds=10)
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("cluster") + 1).cast("int"))
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    return found.select(F.col("id").alias("vec_id"), F.col("cluster").cast("int").alias("cluster"), "distance",
                        of_cluster([spread.get(number, 0) for number in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                        F.lit(sum(spread.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
