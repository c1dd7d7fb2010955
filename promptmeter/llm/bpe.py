"""Byte-pair encoding and decoding of documents.

Reads the vocabulary, merges and text rules from a tokenizer's JSON file, and
gives the ids that the tokenizers library gives for that file. A word starts as
a doubly linked list of symbols; a priority queue yields the neighbouring pair
with the lowest merge rank, and entries that an earlier merge has made stale
are skipped.
"""

import heapq
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.llm.common import read_table
from promptmeter.sources.tables import spread

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers.
_CACHED_WORDS = 200_000
#: Texts in one batch handed back to Spark.
_BATCH = 256


# The library follows other Unicode versions than Python and ``regex`` do. These are
# the characters that it treats differently, as code points and ranges in hexadecimal.
#: Combining marks added after Unicode 9: normalisation leaves them where they are.
_FIXED_MARKS = """
    7FD 898-89F 8CA-8D3 9FE C3C D3B-D3C EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27 10EAB-10EAC
    10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 1193D-1193E 11943 119E0
    11A34 11A47 11A99 11D42 11D44-11D45 11D97 11F41-11F42 16FF0-16FF1 1E08F 1E130-1E136 1E2AE
    1E2EC-1E2EF 1E4EC-1E4EF"""
#: Letters and numbers added after Unicode 16: they count as symbols.
_SYMBOLS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-3FC3F"""
#: Capital letters added with Unicode 16 and 17, and their small ones.
_SMALL = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
    0xA7DA: 0xA7DB, 0xA7DC: 0x19B, **{c: c + 32 for c in range(0x10D50, 0x10D66)},
    **{c: c + 27 for c in range(0x16EA0, 0x16EB9)}}


def _ranges(listed: str) -> str:
    """Code points and ranges as the inside of a character class."""
    return "".join("-".join(chr(int(end, 16)) for end in item.split("-")) for item in listed.split())


_MARK = re.compile(f"([{_ranges(_FIXED_MARKS)}])")
_RARE = re.compile(f"[{_ranges(_FIXED_MARKS)}{_ranges(_SYMBOLS)}{''.join(map(chr, _SMALL))}]")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Tokenizer:
    """Encoder and decoder for one JSON file of byte-level BPE with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        suffix = model["end_of_word_suffix"] or ""
        ids = self.vocabulary
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + suffix] for c in characters]
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        pattern = splits[0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, f"[{kind}--[{_ranges(_SYMBOLS)}]]")
        self.rare_words = regex.compile(pattern, regex.V1)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.steps = spec["normalizer"]["normalizers"]
        self.cache: dict[str, bytes] = {}

    def normalize(self, text: str, rare: bool = False) -> str:
        """``text`` by the file's text rules; ``rare`` if it holds any of ``_RARE``."""
        for step in self.steps:
            if step["type"] == "NFC":
                parts = _MARK.split(text) if rare else [text]
                text = "".join([unicodedata.normalize("NFC", part) for part in parts])
            elif step["type"] == "Replace":
                text = regex.sub(step["pattern"]["Regex"], step["content"], text)
            elif step["type"] == "Lowercase":
                # Character by character: a final sigma gets no form of its own.
                text = "σ".join(part.lower() for part in text.split("Σ"))
                text = text.translate(_SMALL) if rare else text
            else:
                raise ValueError(f"unknown text rule {step['type']}")
        return text

    def split(self, text: str) -> list[str]:
        """The words of ``text`` that are encoded by themselves."""
        rare = not text.isascii() and _RARE.search("".join(set(text))) is not None
        return (self.rare_words if rare else self.words).findall(self.normalize(text, rare))

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode("utf-8")
        ids = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids)), -1]
        queue: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(queue, (found[0], left, found[1]))

        for at in range(len(ids) - 1):
            offer(at, at + 1)
        while queue:
            _, left, merged = heapq.heappop(queue)
            right = after[left]
            if right < 0 or ids[left] < 0 or self.merges.get((ids[left], ids[right]), (0, -1))[1] != merged:
                continue
            ids[left], ids[right] = merged, -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [i for i in ids if i >= 0]

    def _packed(self, word: str) -> bytes:
        if (found := self.cache.get(word)) is None:
            if len(self.cache) >= _CACHED_WORDS:
                self.cache.clear()
            found = self.cache[word] = np.array(self.merge(word), "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers."""
        parts = self.marks.split(text or "") if self.special else [text or ""]
        packed, known = self._packed, self.cache.get
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if i % 2
            else b"".join([known(w) or packed(w) for w in self.split(part)])
            for i, part in enumerate(parts))

    def decode(self, ids: bytes | None) -> str:
        """The vocabulary strings of packed ids, with spaces between them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file, from any store that Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first().value


def _mapped(docs: DataFrame, source: str, target: str, kind: str, definition: str,
            method: str) -> DataFrame:
    """``docs`` with column ``target`` in place of ``source``."""
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]
    kept = [c for c in docs.columns if c not in (source, target)]
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(definition)

    def run(batches):
        convert = getattr(Tokenizer(shared.value), method)
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                values = pa.array([convert(v) for v in batch.column(0).to_pylist()], arrow)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], values],
                                                 names=[*kept, target])

    schema = docs.select(*kept).schema.add(target, kind)
    return docs.select(source, *kept).mapInArrow(run, schema)


def encode(docs: DataFrame, definition: str, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """Replace ``text_col`` by ``ids_col``: the text's token ids, packed as
    little-endian unsigned 32-bit integers, the form in which training data is
    stored. A null text counts as empty and has no ids. Special tokens are
    recognised in the text and never added."""
    return _mapped(docs.withColumn(text_col, F.col(text_col).cast("string")), text_col, ids_col,
                   "binary", definition, "encode")


def decode(docs: DataFrame, definition: str, ids_col: str = "token_ids",
           text_col: str = "decoded") -> DataFrame:
    """Replace ``ids_col``, as :func:`encode` packs it, by the decoded text."""
    return _mapped(docs, ids_col, text_col, "string", definition, "decode")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    definition = read_definition(spark, tokenizer or default_tokenizer())
    docs = spread(read_table(spark, root, "documents").select("doc_id", "text"))
    ids = F.col("token_ids")
    tokens = encode(docs, definition).withColumns({
        "n_tokens": (F.octet_length(ids) / 4).cast("long"), "ids_sha256": F.sha2(ids, 256)})
    return decode(tokens, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
