"""Corpus jobs over the delivered tables: each takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.exact import exact_duplicates
from zoneflow.llm.language import fit_languages, identify_languages
from zoneflow.llm.mixing import mix_sources, word_count
from zoneflow.llm.multiset import as_text, likeness, with_fingerprint, with_next
from zoneflow.llm.packing import pack, token_pieces
from zoneflow.llm.private import PATTERNS, find_personal_data, fit_selector
from zoneflow.llm.quality import RuleEnsemble, fit_rules, score_quality
from zoneflow.llm.simhash import near_duplicates
from zoneflow.llm.substrings import remove_repeats
from zoneflow.llm.token_files import read_token_files, write_token_files
from zoneflow.sources.storage import new_output_dir

QUALITY_THRESHOLD = 0.3
PACK_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _fold(folds: int):
    """The fold of a document by its id, for holding documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups: documents whose fingerprints differ in two bits or fewer."""
    groups = near_duplicates(_documents(spark, sf_dir), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return exact_duplicates(_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], PACK_TOKENIZER)
    pieces = token_pieces(_documents(spark, sf_dir), path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_rules(spark: SparkSession, sf_dir: str) -> RuleEnsemble:
    """Quality rules learnt from the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(_fold(5) != 0).groupBy("doc_id").agg(F.max("quality").alias("label"))
    return fit_rules(_documents(spark, sf_dir).select("doc_id", "text").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, and whether it passes."""
    scored = score_quality(_documents(spark, sf_dir).select("doc_id", "text"), quality_rules(spark, sf_dir))
    return scored.select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training order of the documents in which small sources repeat up to twice."""
    docs = _documents(spark, sf_dir).select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix_sources(docs, max_repeats=2.0, tokens=F.col("n_words"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy, and to the next document's.

    The copy's last quarter is replaced by the start of the next document.
    """
    docs = _documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(docs, "text", "sums"), ["text", "sums"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sums", "next_sums")
    rows = with_fingerprint(rows, "edited", "edited_sums").withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    rows = likeness(likeness(rows, "sums", "edited_sums", "near_edited"), "sums", "next_sums", "near_next")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("sums")).alias("fingerprint"),
        as_text(F.col("edited_sums")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur elsewhere."""
    cut = remove_repeats(_documents(spark, sf_dir), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = _documents(spark, sf_dir)
    found = find_personal_data(docs, fit_selector(docs))
    joined = lambda *kinds: F.array_join(F.transform(F.concat(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(joined(*PATTERNS), 256).alias("base_sha256"), joined(*PATTERNS, F.array_sort("added")).alias("spans"),
    )


def coded_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files, and tell what the files hold of each."""
    folder = new_output_dir(spark, "token-files")
    write_token_files(_documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], FILE_TOKENIZER), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
