"""Bring chat data of different layouts into one training format.

The nested field paths of a table are hashed to a fingerprint, which selects a
declarative mapping from the table's layout to canonical turns (id, position,
role, text). Turns are then written with marks, and spans tell which parts a
model is trained on. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter.llm.common import let

_SHARED_ROLES = {"human": "user", "gpt": "assistant"}
#: Field paths of each known layout and where it keeps its turns. ``each``: an
#: array of turns; ``order``: a row per turn; ``pairs``: a field or more per turn.
LAYOUTS = [
    (("turn", "role", "text"), {"order": "turn", "role": "role", "text": "text"}),
    (("messages[].role", "messages[].content"), {"each": "messages", "role": "role", "text": "content"}),
    (("conversations[].from", "conversations[].value"),
     {"each": "conversations", "role": "from", "text": "value", "roles": _SHARED_ROLES}),
    (("prompt", "completion"), {"pairs": [("user", ["prompt"]), ("assistant", ["completion"])]}),
    (("instruction", "output"), {"pairs": [("user", ["instruction"]), ("assistant", ["output"])]}),
    (("instruction", "input", "output"),
     {"pairs": [("user", ["instruction", "input"]), ("assistant", ["output"])]}),
]
_KNOWN = {path for paths, _ in LAYOUTS for path in paths}

TURN_MARK, TEXT_MARK = "\n<|turn|>", "\n<|text|>"
TRAINED_ROLE = "assistant"


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields of a schema; ``[]`` marks array elements."""
    if isinstance(kind, T.StructType):
        dot = f"{at}." if at else ""
        return [p for f in kind.fields for p in field_paths(f.dataType, dot + f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths) -> str:
    """A digest of the field paths that some layout uses; others don't count."""
    return hashlib.sha256("\n".join(sorted(_KNOWN & set(paths))).encode()).hexdigest()


_MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def canonical_turns(records: DataFrame, id_col: str) -> DataFrame:
    """``id``, ``position``, ``role``, ``text`` of every turn in ``records``.

    Null roles and texts count as empty. A record without turns gives no row.
    A table whose layout is unknown raises a ValueError.
    """
    mapping = _MAPPINGS.get(fingerprint(field_paths(records.schema)))
    if mapping is None:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(records.schema))}")
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    if "order" in mapping:
        return records.select(F.col(id_col).alias("id"), F.col(mapping["order"]).alias("position"),
                              text(F.col(mapping["role"])).alias("role"),
                              text(F.col(mapping["text"])).alias("text"))
    if "each" in mapping:
        turns = F.col(mapping["each"])
        role, said = mapping["role"], mapping["text"]
    else:
        turns = F.array(*[F.struct(F.lit(who).alias("role"), F.concat_ws("\n", *fields).alias("text"))
                          for who, fields in mapping["pairs"]])
        role, said = "role", "text"
    rows = records.select(F.col(id_col).alias("id"), F.posexplode(turns).alias("position", "_turn"))
    who = text(F.col("_turn")[role])
    for name, canonical in mapping.get("roles", {}).items():
        who = F.when(who == name, F.lit(canonical)).otherwise(who)
    return rows.select("id", "position", who.alias("role"), text(F.col("_turn")[said]).alias("text"))


def _escaped(text: Column) -> Column:
    """Every backslash and every < gets a backslash, so no text holds a mark."""
    return F.regexp_replace(text, r"([\\<])", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """``id``, ``formatted``, ``loss_spans`` of every conversation.

    Spans are byte offsets (start, end) of the assistant's texts in the UTF-8
    form of ``formatted``. Turns with the same position are ordered by role,
    then text; repeated ones stay. Offsets are running sums over the
    conversation's rows, so the work grows in proportion to its length.
    """
    text = _escaped(F.col("text"))
    head = F.concat(F.lit(TURN_MARK), _escaped(F.col("role")), F.lit(TEXT_MARK))
    rows = turns.select("id", "position", "role", "text", F.concat(head, text).alias("piece"),
                        F.octet_length(text).alias("size"))
    order = Window.partitionBy("id").orderBy("position", "role", "text")
    end = F.sum(F.octet_length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select("id", F.row_number().over(order).alias("nth"), "piece", end.alias("end"), "size",
                       (F.col("role") == TRAINED_ROLE).alias("trained"))
    grouped = rows.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("nth", "piece", "end", "size", "trained"))).alias("turns"))
    return grouped.select(
        "id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(
            (t["end"] - t["size"]).alias("start"), t["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    quoted = lambda mark: mark.replace("|", r"\|")
    pieces = F.split(formatted, quoted(TURN_MARK))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: let(
        F.split(piece, quoted(TEXT_MARK)), lambda t: F.struct(
            _unescaped(t[0]).alias("role"), _unescaped(t[1]).alias("text"))))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, as an array."""
    return let(F.encode(formatted, "UTF-8"), lambda data: F.transform(loss_spans, lambda s: _unescaped(
        F.decode(F.substr(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")), "UTF-8"))))


def conversation_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format conversations and sum up what can be read back from the result."""
    done = format_turns(canonical_turns(records, id_col))
    read = done.select("id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(
        read_trained_text(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("id").alias(id_col), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
