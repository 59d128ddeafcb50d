"""Chat formatting: records of many layouts become marked-up text for training.

A record's layout is recognised by a fingerprint, the hash of its nested field paths, which selects
a declarative mapping from fields to turns.  Fields that a layout doesn't use are left out of the
fingerprint; of several layouts that fit, the one that uses most fields is taken.  The template marks every turn, and escapes control
strings inside texts so that they can neither forge a turn nor get lost.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role string, text string>>"

#: Names that datasets give to the speakers, and ours.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
         "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns: a row per turn, or a field per turn and then a list of turns."""

    order: str | None = None
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    fields: dict[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        parts = [self.order, *self.fields]
        inner = f"{self.turns}[]." if self.turns else ""
        return sorted(p for p in parts + [name and inner + name for name in (self.role, self.text)]
                      if p)


LAYOUTS = [
    Layout(order="turn", role="role", text="text"),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="messages", role="role", text="content", fields={"system": "system"}),
    Layout(turns="conversations", role="from", text="value"),
    Layout(turns="conversations", role="from", text="value", fields={"system": "system"}),
    Layout(fields={"prompt": "user", "response": "assistant"}),
    Layout(fields={"prompt": "user", "completion": "assistant"}),
    Layout(fields={"question": "user", "answer": "assistant"}),
    Layout(fields={"instruction": "user", "output": "assistant"}),
    Layout(fields={"instruction": "user", "input": "user", "output": "assistant"}),
    Layout(fields={"system": "system", "instruction": "user", "output": "assistant"}),
    Layout(fields={"system": "system", "instruction": "user", "input": "user", "output": "assistant"}),
]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


#: Layouts that use more fields come first.
BY_FINGERPRINT = {fingerprint(layout.paths): layout
                  for layout in sorted(LAYOUTS, key=lambda layout: -len(layout.paths))}
KNOWN_PATHS = sorted({path for layout in LAYOUTS for path in layout.paths})
LISTS = sorted({layout.turns for layout in LAYOUTS if layout.turns})


def schema_paths(schema: T.StructType) -> list[str]:
    """The nested field paths of a schema that any layout uses; other columns don't matter."""
    paths = []
    for column in schema.fields:
        element = getattr(column.dataType, "elementType", None)
        inner = element.fieldNames() if isinstance(element, T.StructType) else None
        paths += [column.name] if inner is None else [f"{column.name}[].{name}" for name in inner]
    return [path for path in paths if path in KNOWN_PATHS]


def json_paths(record: Column) -> Column:
    """The nested field paths of a JSON object, taken from its own fields."""
    none = F.array().cast("array<string>")
    paths = [F.coalesce(F.json_object_keys(record), none)]
    for name in LISTS:
        first = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
        paths.append(F.coalesce(F.transform(first, lambda key: F.concat(
            F.lit(f"{name}[]."), key)), none))
    return F.concat(*paths)


def json_fingerprint(paths: Column, layout: Layout) -> Column:
    """The fingerprint of those of a record's paths that a layout uses."""
    used = F.array_intersect(paths, F.array(*map(F.lit, layout.paths)))
    return F.sha2(F.array_join(F.array_sort(used), "\n"), 256)


def turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.struct(F.coalesce(names[role], role).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def field_turns(layout: Layout, value) -> Column:
    """Turns of a field-per-turn layout; a field without text gives none."""
    turns = F.array(*[turn(F.lit(role), value(name)) for name, role in layout.fields.items()]).cast(TURNS)
    return F.filter(turns, lambda t: t["text"] != "")


def table_turns(records: DataFrame, key: str) -> DataFrame:
    """Canonical turns of a typed table: ``key, turns``; its columns select the mapping.

    A table with a row per turn is gathered by ``key``; a null turn number comes first, and rows
    that share a number are ordered by role and text.  Raises ``ValueError`` for an unknown layout.
    """
    paths = set(schema_paths(records.schema))
    layout = next((layout for mark, layout in BY_FINGERPRINT.items()
                   if fingerprint([*paths.intersection(layout.paths)]) == mark), None)
    if layout is None:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    if layout.order:
        said = F.struct(F.col(layout.order).alias("at"),
                        turn(F.col(layout.role), F.col(layout.text)).alias("turn"))
        return records.groupBy(key).agg(
            F.array_sort(F.collect_list(said))["turn"].cast(TURNS).alias("turns"))
    turns = field_turns(layout, F.col)
    if layout.turns:
        listed = F.transform(layout.turns, lambda t: turn(t[layout.role], t[layout.text])).cast(TURNS)
        turns = F.concat(turns, F.coalesce(listed, F.array().cast(TURNS)))
    return records.select(key, turns.alias("turns"))


def json_turns(records: DataFrame, key: str, column: str) -> DataFrame:
    """Canonical turns of JSON records of mixed layouts: ``key, turns``.

    Each record's own fingerprint selects its mapping.  ``turns`` is null for a record that is
    null, not a JSON object or of no known layout, so that none goes missing unnoticed.
    """
    record, turns = F.col(column), F.lit(None).cast(TURNS)
    for mark, layout in reversed(BY_FINGERPRINT.items()):  # the last one to match wins
        if layout.order:
            continue
        found = field_turns(layout, lambda name: F.get_json_object(record, f"$.{name}"))
        if layout.turns:
            each = f"array<struct<`{layout.role}` string, `{layout.text}` string>>"
            listed = F.from_json(F.get_json_object(record, f"$.{layout.turns}"), each)
            listed = F.transform(listed, lambda t: turn(t[layout.role], t[layout.text]))
            found = F.concat(found, listed.cast(TURNS))
        turns = F.when(json_fingerprint(F.col("_paths"), layout) == mark, found).otherwise(turns)
    return records.withColumn("_paths", json_paths(record)).select(key, turns.alias("turns"))


def escape(text: Column) -> Column:
    """Lengthen every ``<|`` by one bar, so no control string is left in the text."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(chats: DataFrame, key: str) -> DataFrame:
    """Mark up canonical turns: ``key, pieces``, each piece with ``text`` and ``loss``.

    The pieces in order are the training text (see ``formatted``); those with ``loss`` are what the
    model learns to say: the assistant's texts.  Null turns give no pieces.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    off = F.lit(False)
    # A line break in a role is written as a control string, for the first one ends the role.
    role = lambda t: F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|nl|>"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), role(t), F.lit("\n")), off),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END), off))))
    return chats.select(key, pieces.alias("pieces"))


def formatted(pieces: Column) -> Column:
    return F.array_join(pieces["text"], "")


def loss_text(pieces: Column) -> Column:
    """All text that the loss covers, as it was before escaping."""
    learned = F.filter(pieces, lambda piece: piece["loss"])
    return F.array_join(F.transform(learned, lambda piece: unescape(piece["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, exactly as they went in."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")
    role = lambda part: F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)
    said = lambda part: F.substr(part, F.instr(part, "\n") + 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(role(part), F.lit("<|nl|>"), F.lit("\n"))).alias("role"),
        unescape(said(part)).alias("text")))


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """Lengths and digests read back from formatted chats, to compare a copy with its source."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        chats.withColumns({"formatted": formatted(F.col("pieces")),
                           "learned": loss_text(F.col("pieces"))})
        .select(key, F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                F.sha2(turns, 256).alias("turns_sha256"),
                F.char_length("learned").cast("long").alias("loss_chars"),
                F.sha2("learned", 256).alias("loss_sha256"),
                F.char_length("formatted").cast("long").alias("formatted_chars"))
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format stored conversations and report on the result, one row per conversation."""
    return chat_digests(format_chats(table_turns(conversations, "conv_id"), "conv_id"), "conv_id")
