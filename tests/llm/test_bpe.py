"""Own encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from promptmeter.llm.bpe import Tokenizer, decode, default_tokenizer, document_tokens, encode


@pytest.fixture(scope="module")
def definition():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library():
    return Library.from_file(default_tokenizer())


def samples():
    rng = random.Random(2)
    yield from ["", " ", "Hello World", "it's  I'LL <|endoftext|> x<|startoftext|>", "ΟΔΟΣ ΣΑΣ Σ",
                "é É̇ İI ŉ ß ẞ", "1234 ½ ٣٤", "\x1c\x1d a\x85b c​d", "👍🏽👨‍👩‍👧 ok!!!",
                "a" * 3000, "<|endoftext|><|endoftext|>", "\x00\x01", "ab" * 500 + "!?" * 300]
    blocks = [(32, 127), (160, 1400), (0x0E00, 0x1200), (0x1E00, 0x2C00), (0x3000, 0x9FFF),
              (0xAC00, 0xD7A3), (0xF900, 0xFFFD), (0x1F300, 0x1F9FF), (0, 32)]
    for _ in range(600):
        low, high = rng.choice(blocks)
        text = "".join(chr(rng.choice([rng.randint(low, high), rng.randint(65, 122), 32]))
                       for _ in range(rng.randint(1, 60)))
        yield text


def every_character():
    """All characters alone, between marks and between words, many to a text; of the large
    blocks of ideographs, syllables and private use only some."""
    large = [(0x3500, 0xD700), (0xE000, 0xF8FF), (0x20000, 0x110000)]
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000
              and (c % 97 == 0 or not any(low <= c < high for low, high in large))]
    for at in range(0, len(points), 100):
        yield " ".join(f"{chr(c)} a{chr(c)}\u0323\u0345{chr(c)} x{chr(c)}1" for c in points[at:at + 100])


@pytest.mark.parametrize("samples", [samples, every_character])
def test_equal_to_the_library(definition, library, samples):
    own = Tokenizer(definition)
    wrong = []
    for text in samples():
        ids = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        if np.frombuffer(packed, "<u4").tolist() != ids or \
                own.decode(packed) != library.decode(ids, skip_special_tokens=False):
            wrong.append(text)
    assert wrong == []


def test_frames(spark, definition, library):
    rows = [(1, None, "k"), (1, "Two words", None), (None, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = decode(encode(docs, definition), definition).collect()
    want = {library.decode(library.encode(t or "", add_special_tokens=False).ids,
                           skip_special_tokens=False) for _, t, _ in rows}
    assert {r.decoded for r in out} == want and len(out) == 3
    assert encode(docs.limit(0), definition).count() == 0


def test_whole_table(spark, data_dir, library):
    import pandas as pd

    root = os.path.join(data_dir, "sf0.001")
    texts = pd.read_parquet(f"{root}/documents.parquet").set_index("doc_id").text
    for r in document_tokens(spark, root).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
