"""Bring chat records of many layouts into one form, and write that as text with a loss mask.

Collections of prompts, instructions and message lists name and nest their fields differently. Read together they
become one table in which each record fills the columns of its own layout. The paths that a record fills are hashed,
and that fingerprint selects a declared mapping, which turns the record into a list of (role, text).

The written form can be read back exactly: a control string inside a text gets a backslash behind its first character
(one more, if it has some), so it can neither end a turn nor begin one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Part:
    """Where a layout keeps turns: in one field, or, where the path has `[]`, in each entry of a list.

    `role` names the turn's role, `role_at` the field that holds it. Texts of several fields are joined by an empty
    line. An optional part whose fields are all null gives no turn; any other gives a turn with an empty text.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    optional: bool = False

    @property
    def paths(self) -> tuple[str, ...]:
        return (*self.text, self.role_at) if self.role_at else self.text


SYSTEM = Part(("system",), "system", optional=True)
#: Field names in use among public chat and instruction collections. The first layout that knows all paths of a record wins.
LAYOUTS = {
    "messages": (Part(("messages[].content",), role_at="messages[].role"),),
    "exchange": (SYSTEM, Part(("conversations[].value",), role_at="conversations[].from")),
    "prompt and response": (SYSTEM, Part(("prompt",), "user"), Part(("response",), "assistant")),
    "prompt and completion": (SYSTEM, Part(("prompt",), "user"), Part(("completion",), "assistant")),
    "instruction": (SYSTEM, Part(("instruction", "input"), "user"), Part(("output",), "assistant")),
    "question": (SYSTEM, Part(("question",), "user"), Part(("answer",), "assistant")),
}
ROLE_NAMES = {"human": "user", "gpt": "assistant"}

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings with a meaning to common chat templates. Each holds `<` or `[` as its first character only.
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)


def _has_texts(schema: T.StructType, path: str) -> bool:
    """Whether a table has a text field at `path`."""
    kind = schema
    for name in path.replace("[]", ".[]").split("."):
        if name == "[]":
            kind = kind.elementType if isinstance(kind, T.ArrayType) else None
        else:
            kind = kind[name].dataType if isinstance(kind, T.StructType) and name in kind.names else None
    return isinstance(kind, T.StringType)


def _is_filled(path: str) -> Column:
    """Whether a record has a value at `path`; an empty list fills the paths of its entries."""
    if "[]." not in path:
        return F.col(path).isNotNull()
    entries, field = path.split("[].")
    return F.coalesce((F.size(entries) == 0) | F.exists(entries, lambda e: e[field].isNotNull()), F.lit(False))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns_of(part: Part, present: set[str]) -> Column:
    """The turns that a record holds in one part of its layout."""
    texts = [p for p in part.text if p in present]
    if part.role_at:
        entries, field = part.text[0].split("[].")
        role_field = part.role_at.split("[].")[1]
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        role = lambda e: e[role_field] if part.role_at in present else F.lit(None).cast("string")
        named = lambda e: F.coalesce(F.try_element_at(names, role(e)), role(e)) if role_field == "from" else role(e)
        text = lambda e: e[field] if texts else F.lit(None).cast("string")
        return F.coalesce(F.transform(entries, lambda e: _turn(named(e), text(e))), F.array().cast(TURNS))
    if not texts:
        return F.array().cast(TURNS) if part.optional else F.array(_turn(F.lit(part.role), F.lit("")))
    one = F.array(_turn(F.lit(part.role), F.concat_ws("\n\n", *texts)))
    return F.when(F.coalesce(*texts).isNotNull(), one).otherwise(F.array().cast(TURNS)) if part.optional else one


def to_turns(records: DataFrame, key: str = "conv_id", layouts: dict[str, tuple[Part, ...]] = LAYOUTS) -> DataFrame:
    """Each record's key, its fingerprint, the name of its layout and its `turns`, a list of (role, text).

    Fields of no layout are ignored, whatever their names. Null texts and roles are empty. A record whose paths fit no
    layout stays, with null layout and turns: its fingerprint tells which mapping to add. Repeated records stay, too.
    """
    known = sorted({p for parts in layouts.values() for part in parts for p in part.paths})
    present = [p for p in known if _has_texts(records.schema, p)]
    fingerprint = F.xxhash64(F.concat_ws(",", *[F.when(_is_filled(p), F.lit(p)) for p in present]))
    layout, turns, taken = F.lit(None).cast("string"), F.lit(None).cast(TURNS), set()
    choices = []
    for name, parts in layouts.items():
        paths = sorted({p for part in parts for p in part.paths} & set(present))
        fills = [",".join(c) for n in range(1, len(paths) + 1) for c in combinations(paths, n)]
        fills = [f for f in fills if f not in taken]
        taken.update(fills)
        if fills:
            choices.append((name, reduce(Column.__or__, [F.col("fingerprint") == F.xxhash64(F.lit(f)) for f in fills]),
                            F.concat(*[_turns_of(part, set(present)) for part in parts])))
    for name, fits, found in reversed(choices):
        layout = F.when(fits, F.lit(name)).otherwise(layout)
        turns = F.when(fits, found).otherwise(turns)
    fields = sorted({re.split(r"\[|\.", p)[0] for p in present} - {key})
    return (records.select(key, *fields, fingerprint.alias("fingerprint"))
            .select(key, "fingerprint", layout.alias("layout"), turns.alias("turns")))


def escape(text: Column) -> Column:
    """`text` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", r"$1$2$3")


def format_chats(chats: DataFrame, key: str = "conv_id", trained: str = "assistant") -> DataFrame:
    """Write the `turns` of each chat as one text, with the mask of what a model is to learn.

    `loss_mask` has an entry for each turn: from which character of the turn on, and for how many, the loss counts.
    Only turns of the role `trained` have any. A chat without turns gives an empty text; null turns give null.
    """
    safe = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == trained).alias("trained")))
    return chats.select(key, safe.alias("safe")).select(
        key, F.array_join(F.transform("safe", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.transform("safe", lambda t: F.struct(
            F.length(t["head"]).alias("start"),
            F.when(t["trained"], F.length(t["text"])).otherwise(0).alias("length"))).alias("loss_mask"))


def read_chats(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """The `turns` of formatted chats, and `loss_text`, all text under the mask; both as they were before formatting."""
    ended = F.split("formatted", re.escape(END), -1)
    blocks = formatted.select(key, "loss_mask", F.slice(ended, F.lit(1), F.size(ended) - 1).alias("blocks"))

    def turn(block: Column) -> Column:
        halves = F.split(block, re.escape(MIDDLE), -1)
        return F.struct(unescape(F.substring(halves[0], len(START) + 1, 2**31 - 1)).alias("role"),
                        unescape(halves[1]).alias("text"))

    learnt = F.zip_with("blocks", "loss_mask", lambda b, m: unescape(b.substr(m["start"] + 1, m["length"])))
    return blocks.select(key, F.transform("blocks", turn).alias("turns"), F.array_join(learnt, "").alias("loss_text"))
