"""Turn the raw ``documents`` into a training mix, in stages that each read what the last one wrote.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fuelcast.llm import decontamination, mixing, near_duplicates, quality, secret_scan
from fuelcast.llm.tables import read_table
from fuelcast.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(*quality.labelled_sample(docs, read_table(spark, data_dir, "labels")))
    return quality.keep_good_documents(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and random tokens by marks."""
    return secret_scan.redact_secrets(docs, secret_scan.train_randomness(*secret_scan.labelled_strings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that each source has its share, dealt out to shuffled shards."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept as Parquet in the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
