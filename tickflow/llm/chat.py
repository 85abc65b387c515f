"""Chat records of any known layout turned into canonical turns and formatted for training.

A record is a variant value. Its nested field paths, without their values, are hashed to a fingerprint, which selects
the layout's declarative mapping: where the turns are, which field holds the role, which the text. Formatting marks
each turn with control strings; the same strings inside a text are escaped, so that every text can be read back.
Only built-in column functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings: before a role, between role and text, after a text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: The role whose texts the model learns to write.
LEARNED = "assistant"


@dataclass(frozen=True)
class Layout:
    """Declarative mapping of one record layout to turns.

    ``paths`` are its nested field names, as ``schema_of_variant`` lists them but without the types of values. If
    ``turns`` names a list, each member is a turn. ``role`` and ``text`` are the fields of a turn; without them, each
    (role, field) pair of ``fixed`` is a turn.
    """

    paths: str
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    fixed: tuple[tuple[str, str], ...] = ()


LAYOUTS = {
    "message": Layout("OBJECT<content, role>", role="role", text="content"),
    "speaker": Layout("OBJECT<from, value>", role="from", text="value"),
    "message list": Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", "messages", "role", "content"),
    "speaker list": Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", "conversations", "from", "value"),
    "prompt": Layout("OBJECT<completion, prompt>", fixed=(("user", "prompt"), ("assistant", "completion"))),
    "instruction": Layout(
        "OBJECT<instruction, output>", fixed=(("user", "instruction"), ("assistant", "output"))
    ),
    "system instruction": Layout(
        "OBJECT<instruction, output, system>",
        fixed=(("system", "system"), ("user", "instruction"), ("assistant", "output")),
    ),
}

#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def fingerprint(paths: Column) -> Column:
    """Hash of a record's nested field paths, given its schema; the types of values don't count."""
    return F.xxhash64(F.regexp_replace(paths, r": (STRING|VOID|BOOLEAN|BIGINT|DOUBLE|DECIMAL\([0-9,]+\))(?=[,>])", ""))


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    role = F.coalesce(names[role], role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout, record: Column) -> Column:
    """The turns of a record of this layout."""

    def field(name: str) -> Column:
        return F.try_variant_get(record, f"$.{name}", "string")

    if layout.turns:
        kind = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
        members = F.try_variant_get(record, f"$.{layout.turns}", kind)
        return F.transform(members, lambda x: _turn(x[layout.role], x[layout.text]))
    if layout.fixed:
        return F.array(*[_turn(F.lit(role), field(name)) for role, name in layout.fixed])
    return F.array(_turn(field(layout.role), field(layout.text)))


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """(``conv_id``, ``turn``, ``part``, ``layout``, ``role``, ``text``): the turns of all records, in one form.

    ``records`` has ``conv_id``, ``turn`` (its place in the conversation) and the variant ``record``; ``part`` counts
    the turns of a record. Missing or null roles and texts are empty. A record of an unknown layout, an empty list or
    a null gives one row whose ``layout`` is null, so nothing gets lost unseen.
    """
    shape = records.select("conv_id", "turn", "record", fingerprint(F.schema_of_variant("record")).alias("shape"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for key, layout in layouts.items():
        matches = F.col("shape") == F.xxhash64(F.lit(layout.paths))
        name = F.when(matches, F.lit(key)).otherwise(name)
        turns = F.when(matches, _turns(layout, F.col("record"))).otherwise(turns)
    known = shape.select("conv_id", "turn", name.alias("layout"), turns.alias("turns"))
    opened = known.select("conv_id", "turn", "layout", F.posexplode_outer("turns").alias("part", "x"))
    return opened.select("conv_id", "turn", "part", "layout", "x.role", "x.text")


def escaped(text: Column) -> Column:
    """``text`` without any control string: each ``<|``, ``<!|``, ``<!!|`` ... gets one more exclamation mark."""
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``formatted``, ``segments``) of each conversation in canonical turns.

    ``segments`` are the pieces of ``formatted`` in order, each with the loss mask ``learned``, which covers the texts
    of the assistant and nothing else. Turns stand by ``turn`` (nulls last), ``part``, role and text; repeated turns
    stay. Rows without layout are left out; rows without ``conv_id`` form one conversation.
    """
    place = F.struct(F.col("turn").isNull().alias("last"), "turn", "part", "role", "text")
    talks = turns.where("layout is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def marked(x: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(x["role"]), F.lit(TEXT))
        body = segment(escaped(x["text"]), x["role"] == LEARNED)
        return F.array(segment(head, F.lit(False)), body, segment(F.lit(END), F.lit(False)))

    segments = talks.select("conv_id", F.flatten(F.transform("turns", marked)).alias("segments"))
    return segments.select("conv_id", F.concat_ws("", F.col("segments")["text"]).alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    turns = F.filter(F.split(formatted, re.escape(END)), lambda x: x != "")

    def parsed(x: Column) -> Column:
        parts = F.split(F.substring(x, len(TURN) + 1, 2**31 - 1), re.escape(TEXT))
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(turns, parsed)


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda x: x["learned"]), lambda x: unescaped(x["text"])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted form: turns, learned text, and their digests."""
    lines = F.transform(F.col("turns"), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("segments")).alias("learned")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
