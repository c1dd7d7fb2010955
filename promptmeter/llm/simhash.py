"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sums up the hashes of its word shingles: texts
that share most shingles differ in few bits. Linked documents are found with
an inverted index over the fingerprints' eight byte positions. Two
fingerprints that differ in at most two bits agree in at least six bytes, so a
pair qualifies only if the tally of its shared positional bytes reaches six;
the bits of those pairs are then compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, components, read_table
from promptmeter.sources.tables import spread

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints in one index list whose pairs are compared directly.
LIST_PAIRS = 64
_SEED = 42
#: Shingle hashes counted at once; bounds the memory a very long text takes.
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    of fewer words than ``shingle`` is one shingle; one without words, or a
    null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return int(np.uint64(digest(joined, _SEED)).astype(np.int64))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - shingle].tolist()]
    stops = (ends[shingle - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[i:j], _SEED) for i, j in
                           zip(starts[at:at + _CHUNK], stops[at:at + _CHUNK])], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts)).view(">u8")[0].astype(np.int64))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``fp`` (long) of every row of ``docs``."""
    def run(batches):
        for batch in batches:
            fps = [text_fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())],
                                             names=["id", "fp"])

    rows = spread(docs.select(F.col(id_col).cast("long").alias("id"),
                              F.col(text_col).cast("string").alias("text")))
    return rows.mapInArrow(run, "id long, fp long")


def _byte(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(0xFF))


def _postings(prints: DataFrame, max_bits: int) -> tuple[DataFrame, int]:
    """An index row (``list``, ``fp``, ``rest``) per fingerprint and byte set.

    One byte alone would list a 256th of all fingerprints, so positions are
    posted in sets: the eight bytes are cut into ``max_bits + 2`` blocks and
    each pair of blocks is a posting. Differing bits touch at most
    ``max_bits`` blocks, so every pair that qualifies meets in some list.
    ``rest`` is a mask of the bits outside the list's bytes.
    """
    blocks = [list(map(int, b)) for b in np.array_split(np.arange(8), max_bits + 2)]
    rows = []
    for number, pair in enumerate(combinations(blocks, 2)):
        mask = sum(0xFF << (8 * p) for block in pair for p in block)
        signed = mask - (1 << 64) if mask >> 63 else mask
        rows.append(F.struct(
            F.lit(number).alias("set"), F.col("fp").bitwiseAND(F.lit(signed)).alias("bytes"),
            F.lit(~signed).alias("rest")))
    return prints.select("fp", F.inline(F.array(*rows)))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS,
                        list_pairs: int = LIST_PAIRS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` of ``prints`` which
    differ in at most ``max_bits`` bits (up to 6), directly or over others.

    Pairs of an index list are tallied and verified. A list of more than
    ``list_pairs`` fingerprints (one text in thousands of variants) is not
    expanded into pairs: there, each fingerprint names those one bit away, and
    all that share such a neighbour are linked to the smallest of them. That is
    exact for two bits: fingerprints two bits apart have a neighbour in common,
    and any two with a common neighbour are at most two bits apart.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    postings = checkpointed(_postings(prints.select("fp").distinct(), max_bits))
    sizes = postings.groupBy("set", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    listed = postings.join(sizes, ["set", "bytes"])
    split = max_bits == 2
    short = listed.where(F.col("n") <= list_pairs) if split else listed
    left = short.select("set", "bytes", F.col("fp").alias("a"))
    right = short.select("set", "bytes", F.col("fp").alias("b"))
    tally = sum((_byte(F.col("a"), p) == _byte(F.col("b"), p)).cast("int") for p in range(8))
    pairs = (left.join(right, ["set", "bytes"]).where("a < b")
             .where(tally >= 8 - max_bits)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b"))
    if not split:
        return pairs.distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    near = (listed.where(F.col("n") > list_pairs)
            .select("fp", F.explode(F.filter(flips, lambda f: f.bitwiseAND(F.col("rest")) == f))
                    .alias("flip"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("around")).distinct())
    stars = (near.groupBy("around").agg(F.min("fp").alias("a"), F.count("*").alias("n"))
             .where("n > 1").select("around", "a"))
    return pairs.union(near.join(stars, "around").where("a < fp").select("a", "fp")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents whose fingerprints are linked.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that linked fingerprints lead to, for every row of
    ``docs``. Null and empty texts share the fingerprint zero. Rows with equal
    fingerprints are represented once while links are searched, so copies are
    never paired with each other. Repeated ids stay repeated; a null id is
    kept and never names a component unless the whole component has none.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle))
    first = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = components(linked_fingerprints(first, max_bits))
    labelled = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    labelled = checkpointed(labelled)
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = labelled.join(ids, "component").select("fp", "component_id")
    return prints.join(by_fp, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_duplicates(read_table(spark, root, "documents"))
