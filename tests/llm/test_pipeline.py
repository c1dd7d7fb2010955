"""The corpus pipeline on made-up documents, and each stage on odd rows."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, tokenize
from promptmeter.llm.bpe import Tokenizer, default_tokenizer, read_definition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(spark, tmp_path):
    leak = " ".join(f"item{i}" for i in range(14))
    text = lambda n: " ".join(f"w{(i * i + n * 7919) % 4001}" for i in range(120))
    # Made-up texts, insults and addresses, only for this test.
    docs = [(i, text(i), "en", "s", 5) for i in range(40)]
    docs += [(100 + i, text(100 + i) + " zvrak" * 3 + " qwex", "en", "s", 5) for i in range(30)]
    docs += [(200, text(1), "en", "s", 5), (201, text(201) + f" {leak} end", "en", "s", 5),
             (202, text(202) + " a.b@example.com", "en", "s", 5), (203, None, None, None, None),
             (204, "", "en", "s", 0), (None, text(300), None, "s", 1),
             (None, text(301) + f" {leak} end", None, "s", 1), (None, text(2), None, "s", 1),
             (39, text(400), "en", "s", 5), (39, text(39), "en", "s", 5)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 130)) for i in [*range(40), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_decision_takes_effect(spark, tables):
    kept = Counter(r.doc_id for r in run(spark, tables).where("n_tokens >= 0").collect())
    # 200 copies 1, 201 leaks, 204 is empty like 203. Two texts share the id 39;
    # of those without an id, one leaks and one copies 2.
    assert kept == Counter([*range(40), 39, 202, 203, None])


def test_ids_are_decoded(spark, tables):
    tokenizer = Tokenizer(read_definition(spark, default_tokenizer()))
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id >= 200")
    rows = tokenize(spark, docs, tables).collect()
    assert len(rows) == 5 and all(
        r.decoded_sha256 == hashlib.sha256(tokenizer.decode(r.token_ids).encode()).hexdigest() for r in rows)


def test_stages_keep_the_columns_and_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs, tables).schema.names == docs.schema.names, name
        assert stage(spark, docs, tables).count() == 0


def test_stages_leave_other_columns_alone(spark, tables):
    names = ["_row", "_key", "_toxicity", "_ids", "_decoded", "component_id", "contaminated", "token_ids"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 40 or doc_id = 202")
    docs = docs.dropDuplicates(["doc_id"]).withColumns({name: F.lit(name) for name in names})
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.names == docs.schema.names, name
        assert kept.select(names).distinct().collect() == [tuple(names)], name
    # The last stage brings its own token ids.
    rows = tokenize(spark, docs, tables)
    assert rows.select(names[:-1]).distinct().collect() == [tuple(names[:-1])]
    assert rows.columns.count("token_ids") == 1 and rows.where("token_ids = 'token_ids'").count() == 0
    assert tokenize(spark, docs.limit(0), tables).count() == 0
