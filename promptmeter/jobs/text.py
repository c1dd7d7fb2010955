"""Text jobs over ``documents``: redaction and fingerprints of free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.functions import redaction
from promptmeter.functions.text import prompt_fingerprint as fingerprint_of
from promptmeter.sources.tables import read_table, spread

DOCUMENTS = "documents"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, DOCUMENTS).select("doc_id", "text"))


def redact_emails(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its email addresses replaced."""
    return _documents(spark, root).select(
        "doc_id", redaction.redact_emails(F.col("text")).alias("text"))


def redact_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its runs of five or more digits replaced."""
    return _documents(spark, root).select(
        "doc_id", redaction.redact_numbers(F.col("text")).alias("text"))


def redact_text(spark: SparkSession, root: str) -> DataFrame:
    """Every document after the ingest redaction, and whether it changed."""
    redacted = redaction.redact_text(F.col("text"))
    return _documents(spark, root).select(
        "doc_id", redacted.alias("text"), (redacted != F.col("text")).alias("changed"))


def prompt_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint: first 16 hex digits of its SHA-256."""
    return _documents(spark, root).select(
        "doc_id", fingerprint_of(F.col("text")).alias("fingerprint"))
