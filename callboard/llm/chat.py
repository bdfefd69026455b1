"""Bringing chat records of different layouts into one training format.

A record's layout is known by its fingerprint, a hash of its nested field paths, which selects one
of the declared mappings to turns. The turns are written with markers, and a loss mask names the
stretches a model learns to write: the assistant's texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>"
#: Texts may be as long as a string can be.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class MessageList:
    """A list of messages, each with a role and a text; ``roles`` renames roles."""

    messages: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> list[str]:
        return [f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        schema = f"struct<`{self.messages}`:array<struct<`{self.role}`:string,`{self.text}`:string>>>"

        def turn(message: Column) -> Column:
            role = message[self.role]
            for old, new in self.roles.items():
                role = F.when(message[self.role] == old, F.lit(new)).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(F.from_json(record, schema, ANY_LENGTH)[self.messages], turn)


@dataclass(frozen=True)
class NamedFields:
    """One field per turn, each with the role it stands for."""

    fields: tuple[tuple[str, str], ...]

    def paths(self) -> list[str]:
        return [name for name, _ in self.fields]

    def turns(self, record: Column) -> Column:
        parsed = F.from_json(record, "struct<" + ",".join(f"`{name}`:string" for name in self.paths()) + ">", ANY_LENGTH)
        return F.array(
            *(
                F.struct(F.lit(role).alias("role"), F.coalesce(parsed[name], F.lit("")).alias("text"))
                for name, role in self.fields
            )
        )


LAYOUTS = (
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    NamedFields((("prompt", "user"), ("completion", "assistant"))),
    NamedFields((("instruction", "user"), ("output", "assistant"))),
    NamedFields((("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record", layouts=LAYOUTS) -> DataFrame:
    """``conv_id, formatted, loss_mask`` for every JSON record.

    ``formatted`` holds each turn as a start marker, its role, a line break, its text, an end marker
    and a line break. Marker-like strings inside texts are escaped, so they neither end a turn nor
    get lost. ``loss_mask`` lists ``start, end`` (exclusive, in characters) of the assistant's texts.
    Missing roles and texts are empty; line breaks and backslashes in roles are escaped, too. Texts may
    have any length that a string can have. Records that are null,
    no JSON or of an undeclared layout keep their row with both columns null.
    """
    found = records.select(F.col(id_col).alias("conv_id"), F.col(record_col).alias("record"))
    found = found.withColumn("outline", outline(F.col("record"))).withColumn("layout", schema_fingerprint("outline"))
    record = F.col("record")
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        known = F.xxhash64(F.lit(",".join(sorted(layout.paths()))))
        turns = F.when(F.col("layout") == known, layout.turns(record)).otherwise(turns)
    parts = F.transform(
        turns,
        lambda turn: F.struct(
            F.concat(F.lit(START), one_line(escape(turn["role"])), F.lit("\n")).alias("head"),
            escape(turn["text"]).alias("body"),
            (turn["role"] == "assistant").alias("learned"),
        ),
    )
    tail = f"{END}\n"
    written = F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"], F.lit(tail))), "")
    return found.select("conv_id", parts.alias("parts")).select(
        "conv_id", written.alias("formatted"), loss_mask("parts", len(tail)).alias("loss_mask")
    )


def outline(record: Column) -> Column:
    """The record with long texts emptied: finding its fields needs none of them.

    Without escaped characters every quotation mark begins or ends a text.
    """
    return F.regexp_replace(F.regexp_replace(record, r"(?s)\\.", ""), '"[^"]{100,}"', '""')


def schema_fingerprint(record: str) -> Column:
    """A hash of a record's field paths in order; fields of all objects in a list count as nested.

    Whatever else stands in a list of objects, save null, counts as a field without a name.
    """
    paths = F.expr(
        f"""flatten(transform(json_object_keys({record}), key -> if(
               json_object_keys(get_json_object({record}, concat('$.', key, '[0]'))) is null,
               array(key),
               array_distinct(flatten(transform(
                   filter(from_json(get_json_object({record}, concat('$.', key)), 'array<string>'), item -> item is not null),
                   item -> transform(coalesce(json_object_keys(item), array('')), name -> concat(key, '[].', name))))))))"""
    )
    return F.when(paths.isNotNull(), F.xxhash64(F.array_join(F.array_sort(paths), ",")))


def loss_mask(parts: str, tail: int) -> Column:
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        end = start + F.length(part["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        mask = F.when(part["learned"], F.array_append(state["mask"], span)).otherwise(state["mask"])
        return F.struct((end + tail).alias("at"), mask.alias("mask"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("mask")), step, lambda state: state["mask"])


def escape(text: Column) -> Column:
    """One backslash more after every ``<`` that only backslashes part from a ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def many_lines(role: Column) -> Column:
    """What ``one_line`` was given: backslashes come in pairs, a single one stands before an ``n``."""
    parts = F.transform(F.split(role, r"\\\\", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def read_turns(formatted: Column) -> Column:
    """The turns written in ``formatted``, as an array of ``role, text``."""
    ended = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(ended, F.lit(1), F.size(ended) - 1)

    def turn(written: Column) -> Column:
        head = F.substring_index(written, "\n", 1)
        role = F.substring(head, F.lit(len(START) + 1), F.length(head))
        text = F.substring(written, F.length(head) + 2, F.length(written))
        return F.struct(unescape(many_lines(role)).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def learned_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(
        F.transform(mask, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))), ""
    )
