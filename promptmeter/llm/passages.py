"""What the finders of repeated passages share: words, and results per document."""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, components
from promptmeter.llm.words import byte_table, split_words

#: Words from which a repeated passage counts.
PASSAGE_WORDS = 50
LINK_SCHEMA = "a long, b long, a_from int, a_to int, b_from int, b_to int"
_TABLE = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, without regard to case and punctuation, and the
    number of its text."""
    words, text = split_words([(t or "").lower().encode("utf-8", "replace") for t in texts], _TABLE)
    coded = words.dictionary_encode()
    known = np.frombuffer(b"".join(map(xxhash.xxh64_digest, coded.dictionary.to_pylist())), ">u8").astype(np.uint64)
    return known[coded.indices.to_numpy()], text


def text_numbers(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each text's words."""
    words, text = word_numbers(texts)
    return np.split(words, np.searchsorted(text, np.arange(1, len(texts))))


def gram_numbers(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for each run of ``length`` words."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        total = total * _MIX + words[i:i + len(total)]
    return (total ^ total >> np.uint64(31)) * _MIX


def span_numbers(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit number for the words from each ``start`` to its ``end``."""
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(words), base, np.uint64)))
                for base in (int(_MIX), pow(int(_MIX), -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(words * up[:-1]))
    return (sums[end] - sums[start]) * down[start]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours along the last axis."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[..., :-step], values[..., step:])
        done += step
    return values


def shared_passages(links: DataFrame, id_col: str) -> DataFrame:
    """One row per document in ``links`` (LINK_SCHEMA): ``id_col``, ``class_id``, the
    smallest id that shared passages lead to, ``n_links`` and ``passages``, the
    merged spans of repeated words (start, end)."""
    links = checkpointed(links)
    side = lambda one, two: F.struct(
        F.col(one).alias("id"), F.col(two).alias("other"),
        F.col(f"{one}_from").alias("start"), F.col(f"{one}_to").alias("end"))
    sides = links.select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, x: F.when((F.size(done) > 0) & (x["start"] <= F.try_element_at(done, F.lit(-1))["end"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    spans = sides.groupBy("id").agg(merged.alias("passages"))
    counts = sides.select("id", "other").distinct().groupBy("id").agg(F.count("*").alias("n_links"))
    classes = components(links.select("a", "b")).withColumnsRenamed({"node": "id", "component": "class_id"})
    return classes.join(counts, "id").join(spans, "id").select(
        F.col("id").alias(id_col), "class_id", "n_links", "passages")
