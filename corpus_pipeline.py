"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables, and returns a table that is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.exact import WHITE_SPACE, exact_duplicates
from zoneflow.llm.mixing import mix_sources
from zoneflow.llm.packing import pack, token_pieces
from zoneflow.llm.quality import score_quality
from zoneflow.llm.queries import PACK_TOKENIZER, QUALITY_THRESHOLD, quality_rules
from zoneflow.llm.simhash import near_duplicates
from zoneflow.llm.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return score_quality(docs, quality_rules(spark, sf_dir)).where(F.col("score") >= QUALITY_THRESHOLD).drop("score")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; a row that repeats its id and text stays once."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept")).distinct()
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, ""), 256)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept"))
    return docs.withColumn("_digest", digest).join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, written in the mixed order."""
    mixed = mix_sources(docs, max_repeats=2.0)
    return mixed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").drop("epoch", "block", "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PACK_TOKENIZER)))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
