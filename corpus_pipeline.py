"""Turn a table of raw documents into packed training sequences.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``; the last returns the pieces of the sequences with
their token ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.llm.decontamination import find_leaks
from clustrum.llm.ngram_join import join_similar
from clustrum.llm.packing import pack_documents
from clustrum.llm.quality import rate_quality, train_quality_model
from clustrum.llm.repeats import remove_repeats
from clustrum.llm.tokens import default_vocabulary
from clustrum.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifiers reject."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rate_quality(docs, model).where("keep").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates."""
    classes = join_similar(docs, threshold=0.8, n=5)
    return docs.join(classes.where("class_id = doc_id").select("doc_id"), "doc_id", "left_semi")


@F.pandas_udf(T.StringType())
def _whole_characters(kept: pd.Series) -> pd.Series:
    return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; no document is dropped."""
    cut = remove_repeats(docs, length=50).select("doc_id", _whole_characters("kept").alias("text"))
    others = docs.drop("text", "n_chars").join(cut, "doc_id")
    return others.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return pack_documents(docs, default_vocabulary(), window=2048, with_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each one's result as a table in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
