"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables.  All but the last return the columns of ``documents``.  Rows
without an id are told apart by their text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.llm import contamination, near_duplicates, packing, quality_rules
from pulsesync.llm.tables import written


def _key() -> Column:
    return F.coalesce(F.col("doc_id"), -F.abs(F.xxhash64("text")) - 1).alias("_key")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule: too short, or mostly repeats, symbols or fragments."""
    keyed = docs.withColumn("_row", F.struct(*docs.columns))
    ledger = quality_rules.rule_ledger(keyed, id_col="_row")
    return ledger.where(quality_rules.passes(F.col("failures"), "strict-1")).select("_row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    keyed = docs.withColumn("_key", _key())
    kept = near_duplicates.near_duplicates(keyed, id_col="_key").where("kept").select("_key")
    return keyed.join(written(kept, "pipeline/kept"), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = written(contamination.benchmark_matches(docs, items).select("text_key").distinct(), "pipeline/contaminated")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", quality), ("near duplicates", near_dedup), ("decontamination", decontaminate), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
