"""Words of many texts at once, as Arrow arrays and NumPy numbers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task splits at once, so long texts and full batches stay small in memory.
SLICE_BYTES = 8 << 20
_SPACE, _BREAK = 32, 10


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """A translation of UTF-8 text that lower-cases A-Z, makes ``spaces`` a space and
    ``breaks``, which no phrase may cross, a line feed."""
    table = bytearray(range(256))
    for letter in range(65, 91):
        table[letter] = letter + 32
    for byte in spaces:
        table[byte] = _SPACE
    for byte in breaks:
        table[byte] = _BREAK
    return bytes(table)


def text_slices(batches, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes in ``column``, a row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
            yield batch.slice(at, max(1, to - at))
            at = max(at + 1, to)


def split_words(texts: list[bytes | None], table: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    """All words of ``texts``, and for each word the number of breaks before it.

    Two texts have a break between them, so without others that is the text's number.
    """
    text = b"\n".join([t.translate(table) if t else b"" for t in texts])
    characters = np.frombuffer(text, np.uint8)
    letters = np.zeros(len(text) + 2, bool)
    letters[1:-1] = (characters != _SPACE) & (characters != _BREAK)
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    starts, ends = edges[::2], edges[1::2]
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=places[1:])
    joined = characters[letters[1:-1]]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(joined)])
    return words, np.searchsorted(np.flatnonzero(characters == _BREAK), starts)
