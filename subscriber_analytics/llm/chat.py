"""Chat formatting of records in different layouts.

Records arrive as variants, with prompts, instructions or lists of messages under various names.
The hash of a record's nested field paths, its fingerprint, picks the declared mapping that turns
it into turns of a role and a text. These are then written in one template whose control strings
are escaped inside texts, so that reading the result gives every text back.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.llm.batches import add_columns

TURNS = "array<struct<role: string, text: string>>"
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and of other common templates; none survives inside a text.
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
            "<</SYS>>")
CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class MessageList:
    """A list of messages under ``field``, each with a role and a text. ``meaning`` translates
    the roles of the layout."""

    field: str
    role: str
    text: str
    meaning: tuple[tuple[str, str], ...] = ()

    def shapes(self) -> list[str]:
        names = ", ".join(sorted((self.role, self.text)))
        return [f"OBJECT<{self.field}: ARRAY<{item}>>" for item in (f"OBJECT<{names}>", "VOID")]

    def turns(self, record: Column) -> Column:
        items = F.try_variant_get(record, f"$.{self.field}",
                                  f"array<struct<{self.role}: string, {self.text}: string>>")

        def turn(item: Column) -> Column:
            role = item[self.role]
            for given, meant in self.meaning:
                role = F.when(item[self.role] == given, meant).otherwise(role)
            return F.struct(role.alias("role"), item[self.text].alias("text"))

        return F.transform(items, turn)


@dataclass(frozen=True)
class Fields:
    """One field for each turn, given in order with its role. ``optional`` ones may be absent."""

    roles: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        names = {field for field, _ in self.roles}
        return [f"OBJECT<{', '.join(sorted(names - set(absent)))}>"
                for n in range(len(self.optional) + 1) for absent in combinations(self.optional, n)]

    def turns(self, record: Column) -> Column:
        return F.filter(F.array(*[
            F.when(F.try_variant_get(record, f"$.{field}", "variant").isNotNull(), F.struct(
                F.lit(role).alias("role"),
                F.try_variant_get(record, f"$.{field}", "string").alias("text")))
            for field, role in self.roles]), lambda turn: turn.isNotNull())


LAYOUTS = {
    "messages": MessageList("messages", "role", "content"),
    "exchanges": MessageList("conversations", "from", "value",
                             (("human", "user"), ("gpt", "assistant"))),
    "prompt": Fields((("system", "system"), ("prompt", "user"), ("response", "assistant")),
                     optional=("system",)),
    "instruction": Fields((("instruction", "user"), ("output", "assistant"))),
}


def fingerprint(record: Column) -> Column:
    """The SHA-256 of a record's nested field paths in order, whatever types the values have."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9,]+\))?(?=[,>])", "")
    return F.sha2(paths, 256)


def canonical_turns(records: DataFrame, layouts: dict = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` to a table with variants in ``record``.

    A record that no layout describes has null in both, so that none is lost or guessed at.
    Columns named like the results are replaced.
    """
    marks = {name: [hashlib.sha256(shape.encode()).hexdigest() for shape in layout.shapes()]
             for name, layout in layouts.items()}
    name = F.coalesce(*[F.when(F.col("_print").isin(found), name)
                        for name, found in marks.items()])
    turns = F.coalesce(*[F.when(F.col("layout") == name, layout.turns(F.col("record")))
                         for name, layout in layouts.items()])
    return (records.drop("layout", "turns").withColumn("_print", fingerprint(F.col("record")))
            .withColumn("layout", name).withColumn("turns", turns.cast(TURNS)).drop("_print"))


def escape(text: str) -> str:
    """Break up control strings with a backslash and double the backslashes of the text."""
    return CONTROL.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_chats(chats: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add ``formatted`` and ``loss_spans``, the code points that training predicts.

    The spans cover the texts of the ``learned`` roles, without the control strings around them.
    Null roles and texts are written as empty ones; null ``turns`` give null results. A whole
    chat is one string, so it has to fit a task's memory. Columns named like the results are
    replaced.
    """
    def write(column: pa.Array) -> list[pa.Array]:
        texts, masks = [], []
        for turns in column.to_pylist():
            parts, spans, at = [], [], 0
            for turn in turns or []:
                role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
                first = at + len(START) + len(role) + len(MIDDLE)
                if turn["role"] in learned:
                    spans.append({"first": first, "last": first + len(text)})
                parts += START, role, MIDDLE, text, END
                at = first + len(text) + len(END)
            texts.append(None if turns is None else "".join(parts))
            masks.append(None if turns is None else spans)
        return [pa.array(texts, pa.string()), pa.array(masks, pa.list_(
            pa.struct([("first", pa.int32()), ("last", pa.int32())])))]

    return add_columns(chats, ["turns"], "formatted string, "
                       "loss_spans array<struct<first: int, last: int>>", lambda: write)


def read_chats(chats: DataFrame) -> DataFrame:
    """Read ``turns`` and ``loss_text`` back from ``formatted`` and ``loss_spans``.

    ``loss_text`` is all text under the spans, one after the other. Columns named like the results
    are replaced.
    """
    def read(column: pa.Array, masks: pa.Array) -> list[pa.Array]:
        turns, losses = [], []
        for text, spans in zip(column.to_pylist(), masks.to_pylist(), strict=True):
            parts = [part[len(START):].split(MIDDLE) for part in (text or "").split(END)[:-1]]
            turns.append(None if text is None else [
                {"role": unescape(role), "text": unescape(said)} for role, said in parts])
            losses.append(None if text is None else "".join(
                unescape(text[span["first"]:span["last"]]) for span in spans))
        return [pa.array(turns, pa.list_(pa.struct([("role", pa.string()),
                                                    ("text", pa.string())]))),
                pa.array(losses, pa.string())]

    return add_columns(chats, ["formatted", "loss_spans"], f"turns {TURNS}, loss_text string",
                       lambda: read)


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` from a table with a row for each turn, in order of ``turn``.

    Turns with equal numbers, repeated rows included, follow each other by role and text. Rows
    with a null ``conv_id`` form one conversation.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda turn: F.struct(
        turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))
