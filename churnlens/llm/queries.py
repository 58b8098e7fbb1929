"""The corpus operators as jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.contamination import contamination
from churnlens.llm.licenses import license_notices
from churnlens.llm.mixture import mix
from churnlens.llm.near_duplicates import near_duplicates
from churnlens.llm.pieces import encode_checked, load_pieces
from churnlens.llm.quality_classifier import fit_quality, quality
from churnlens.llm.quality_rules import ledger, passes
from churnlens.llm.repeated_passages import cut_repeats
from churnlens.llm.scratch import Scratch
from churnlens.llm.toxicity import fit_examples, toxicity
from churnlens.llm.url_filter import filter_urls

#: Verdicts on hosts and paths that are decided by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fold number per document that never changes, for holding labelled rows out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word passages of the benchmark."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels outside fold 1 of 3; 0.7 and more counts as toxic."""
    docs = _table(spark, data_dir, "documents")
    index = fit_examples(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return toxicity(docs, index).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one kept of each."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that stand anywhere twice."""
    return cut_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags in each document."""
    return license_notices(_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Each document's tokens, and whether decoding them gives its text back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = encode_checked(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its characters resemble."""
    return filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labels outside fold 0 of 5; 0.3 and more counts as good."""
    docs = _table(spark, data_dir, "documents")
    model = fit_quality(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    return quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of each document, and whether the newest policy keeps it."""
    stored = Scratch(spark, "quality-ledger").store("ledger", ledger(_table(spark, data_dir, "documents")))
    return stored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failures",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture takes that weighs the sources 1, 2 and 3 in turn."""
    return mix(_table(spark, data_dir, "documents"), weights=(1, 2, 3), most=3)
