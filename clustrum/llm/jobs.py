"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustrum.llm.decontamination import find_leaks
from clustrum.llm.fill_in_middle import fill_in_middle, restored_text
from clustrum.llm.language_id import identify_languages, train_language_model
from clustrum.llm.lexical_search import rank_documents
from clustrum.llm.models import fold_of
from clustrum.llm.near_duplicates import group_near_duplicates
from clustrum.llm.neighbours import nearest_neighbours
from clustrum.llm.ngram_join import join_similar
from clustrum.llm.packing import pack_documents
from clustrum.llm.quality import rate_quality, train_quality_model
from clustrum.llm.repeats import remove_repeats
from clustrum.llm.sharding import write_shards
from clustrum.llm.tokens import default_vocabulary
from clustrum.llm.toxicity import score_toxicity, train_toxicity_model
from clustrum.llm.url_filter import judge_urls
from clustrum.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict",
                                    "strict_terms", "soft_terms")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in eight shards of equal bytes and list every document's place."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    placed = write_shards(documents, new_work_dir(spark, "shards"), shards=8)
    return placed.select("doc_id", "size",
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list where every piece lies."""
    return pack_documents(_table(spark, folder, "documents"), default_vocabulary(), window=2048)


def _with_fold(documents: DataFrame) -> DataFrame:
    """One document in four is held out: nothing is learned from its labels."""
    return documents.withColumn("held_out", fold_of("doc_id") == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the language of every document, from classifiers trained on the other three folds."""
    documents = _with_fold(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    model = train_language_model(documents.where("not held_out"))
    return identify_languages(documents.drop("lang"), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document and say which ones to keep."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = train_quality_model(documents, _table(spark, folder, "labels"))
    return rate_quality(documents, model).drop("text", "source", "lang")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with terms learned from the other three folds."""
    documents = _with_fold(_table(spark, folder, "documents").select("doc_id", "text"))
    labels = _table(spark, folder, "labels").where(fold_of("doc_id") != 2)
    model = train_toxicity_model(documents, labels)
    return score_toxicity(documents, model)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class every document with its near duplicates: word 5-grams, Jaccard similarity 0.8 or more."""
    return join_similar(_table(spark, folder, "documents"), threshold=0.8, n=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut from every document what repeats 50 bytes or more of an earlier one."""
    cut = remove_repeats(_table(spark, folder, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    rows = _table(spark, folder, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, copied or reworded."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training; digests of the result and of its exact reversal."""
    found = fill_in_middle(_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(), 256).alias("restored_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 80 % of their word pairs, and keep the first of each group."""
    return group_near_duplicates(_table(spark, folder, "documents"), threshold=0.8, n=2)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by its words."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
