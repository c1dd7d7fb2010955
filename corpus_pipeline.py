"""Prepare documents for training: drop toxic texts, near copies and leaked
benchmark passages, redact personal data, and encode what is left.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables
``labels`` and ``benchmark``, and returns the documents it keeps. :func:`run`
writes the result of each stage as Parquet and reads it again for the next, so
a stage never repeats the work of an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.llm import bpe, decontamination, pii, simhash, toxicity
from promptmeter.llm.common import read_table, unused_name
from promptmeter.runtime import new_run_dir
from promptmeter.sources.tables import spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, accepts."""
    model, likelihood = toxicity.train(docs, read_table(spark, sf_dir, "labels")), unused_name(docs, "_toxicity")
    scored = toxicity.score(spread(docs), model, score_col=likelihood)
    return scored.where(F.col(likelihood) < toxicity.THRESHOLD).drop(likelihood)


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for id and text, and that column's name, so that
    documents without an id and different texts under one id are each judged by
    themselves."""
    row = unused_name(docs, "_row")
    return docs.withColumn(row, F.xxhash64("doc_id", "text")), row


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without
    an id stays only if no other does. Repeated rows count as copies."""
    keyed, row = _with_row_key(docs)
    groups = simhash.near_duplicates(keyed, id_col=row).select(row, "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = keyed.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(
        F.min(order)[row].alias(row)).select(row)
    return keyed.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    keyed, row = _with_row_key(docs)
    leaks = decontamination.contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_col=row)
    return keyed.join(leaks.where("contaminated").select(row), row, "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = pii.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids``, packed as 32-bit integers, for their texts,
    and ``decoded_sha256``, the digest of what these ids decode to."""
    definition = bpe.read_definition(spark, bpe.default_tokenizer())
    # Columns of earlier runs under the names of the results are replaced.
    tokens = bpe.encode(spread(docs.drop("token_ids")), definition)
    ids, text = unused_name(tokens, "_ids"), unused_name(tokens, "_decoded")
    tokens = tokens.withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"), ids: F.col("token_ids")})
    decoded = bpe.decode(tokens, definition, ids_col=ids, text_col=text)
    return decoded.withColumn("decoded_sha256", F.sha2(text, 256)).drop(text)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, out = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
