"""Conversations of any known layout as training text with a loss mask.

Records describe conversations in many layouts: a row for each turn, a list of
messages, a prompt with its completion, an instruction with its input and
output. A record's nested field paths, hashed, are its fingerprint, which
selects the declarative mapping to turns. Where a table's fields are those of one
layout, they select it for all records; in a table of mixed layouts each record's
fields that aren't null do. The chat template marks each turn and
escapes its own control strings inside texts, so that the output can be read
back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LEARNED_ROLE = "assistant"

#: Field names by which layouts are told apart; others in a record don't matter.
KNOWN_FIELDS = ["completion", "content", "conversations", "from", "input", "instruction", "messages", "output", "prompt", "response", "role", "text", "value"]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How records with certain field paths hold turns.

    ``paths`` are the nested field paths (``[]`` for the items of a list).
    ``turns`` is a SQL expression over the record ``r`` for an array of
    (role, text).
    """

    name: str
    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprint(self) -> str:
        return fingerprint(self.paths)

    @property
    def fields(self) -> set[str]:
        """The record's own fields among the paths."""
        return {p for p in self.paths if "[" not in p}


def fingerprint(paths: Iterable[str]) -> str:
    """The hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def listed(items: str, role: str, text: str) -> str:
    return f"transform(r.{items}, m -> struct(m.{role} AS role, m.{text} AS text))"


def asked(question: str, answer: str) -> str:
    return f"array(struct('user' AS role, {question} AS text), struct('assistant' AS role, {answer} AS text))"


LAYOUTS = [
    Layout("turn row", ("role", "text"), "array(struct(r.role AS role, r.text AS text))"),
    Layout("message row", ("content", "role"), "array(struct(r.role AS role, r.content AS text))"),
    Layout("messages", ("messages", "messages[].content", "messages[].role"), listed("messages", "role", "content")),
    Layout("speakers", ("conversations", "conversations[].from", "conversations[].value"), listed("conversations", "from", "value")),
    Layout("prompt and completion", ("completion", "prompt"), asked("r.prompt", "r.completion")),
    Layout("prompt and response", ("prompt", "response"), asked("r.prompt", "r.response")),
    Layout("instruction", ("instruction", "output"), asked("r.instruction", "r.output")),
    Layout("instruction with input", ("input", "instruction", "output"), asked("concat_ws('\\n\\n', r.instruction, nullif(r.input, ''))", "r.output")),
]


def known_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Nested paths of a schema's fields that have a known name."""
    found = []
    for field in schema.fields:
        if field.name in KNOWN_FIELDS:
            found.append(prefix + field.name)
            inner = field.dataType
            if isinstance(inner, T.ArrayType) and isinstance(inner.elementType, T.StructType):
                found += known_paths(inner.elementType, f"{prefix}{field.name}[].")
            elif isinstance(inner, T.StructType):
                found += known_paths(inner, f"{prefix}{field.name}.")
    return found


def possible_layouts(schema: T.StructType) -> list[Layout]:
    """The layout with the schema's fingerprint, or else all whose paths the
    schema has; ValueError if there is none."""
    paths = known_paths(schema)
    found = [x for x in LAYOUTS if x.fingerprint == fingerprint(paths)] or [x for x in LAYOUTS if {*x.paths} <= {*paths}]
    if not found:
        raise ValueError(f"no layout for records with the fields {sorted(paths)}")
    return found


def best_layout(present: set[str], layouts: list[Layout]) -> Layout | None:
    """The layout for a record in which the fields ``present`` aren't null.

    The one with most fields of those it has whole; else the one it has most
    fields of, and of these the one with fewest others; then the first. None
    for a record with fields of other layouts only.
    """
    best = max(layouts, key=lambda x: (x.fields <= present, len(x.fields & present), -len(x.fields)))
    return best if best.fields & present or not present else None


def turns_of_each(layouts: list[Layout]) -> Column:
    """The turns of a record ``r``, by the layout that its fingerprint selects."""
    paths = set().union(*(x.paths for x in layouts))
    nested = {f: sorted(p for p in paths if p.partition("[")[0] == f) for f in sorted(p for p in paths if "[" not in p)}
    chosen: dict[str, list[str]] = {}
    for count in range(len(nested) + 1):
        for present in combinations(nested, count):
            if layout := best_layout({*present}, layouts):
                chosen.setdefault(layout.name, []).append(fingerprint(p for f in present for p in nested[f]))
    present = F.array_compact(F.array(*(F.when(F.col(f"r.{f}").isNotNull(), F.lit("\n".join(own))) for f, own in nested.items())))
    own = F.sha2(F.array_join(present, "\n"), 256)
    return F.coalesce(*(F.when(own.isin(chosen[x.name]), F.expr(x.turns)) for x in layouts if x.name in chosen))


def canonical_turns(records: DataFrame, conversation: str, turn: str | None = None) -> DataFrame:
    """conv_id, turn, part, role and text of every turn in the records.

    ``conversation`` names the column with the conversation's id and ``turn``,
    if records are single turns, that with their order. ``part`` orders turns
    within a record. Null roles and texts become empty, and other names of the
    usual roles the usual ones. Records with null or empty lists have no turn.
    Fields without a known name are ignored. If the fields fit several layouts, or
    one and more, ``best_layout`` decides for each record; one with fields of no
    layout of the table has no turn. ValueError if the fields fit none.
    """
    layouts = possible_layouts(records.schema)
    found = turns_of_each(layouts) if len(layouts) > 1 else F.expr(layouts[0].turns)
    roles = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    fields = [F.col(f"`{f}`") for f in sorted(set().union(*(x.fields for x in layouts)))]
    rows = records.select(
        F.col(conversation).cast("long").alias("conv_id"), (F.col(turn) if turn else F.lit(0)).cast("long").alias("turn"), F.struct(*fields).alias("r")
    )
    turns = rows.select("conv_id", "turn", F.posexplode(found).alias("part", "t"))
    role, text = F.coalesce("t.role", F.lit("")), F.coalesce("t.text", F.lit(""))
    return turns.select("conv_id", "turn", "part", F.coalesce(roles[role], role).alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|``, and one more where some are."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_turns(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Each turn as its part of the training text.

    ``formatted`` holds the turn between its marks; a conversation's text is
    that of its turns in the order of turn, part, role and text. The loss mask
    covers the code points [loss_start, loss_end) of it, which is the text of
    turns of the ``learned_role`` and nothing for others. Line feeds in a role,
    which would end it, become spaces. Conversations stay split by turn, so
    none has to fit in memory.
    """
    head = F.concat(F.lit(TURN_START), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    body = escape(F.col("text"))
    start = F.length(head).cast("long")
    end = F.when(F.col("role") == learned_role, start + F.length(body)).otherwise(start)
    return turns.select("conv_id", "turn", "part", F.concat(head, body, F.lit(f"{TURN_END}\n")).alias("formatted"), start.alias("loss_start"), end.alias("loss_end"))


def unescape(text: str) -> str:
    import re

    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation's training text holds, read from the text alone.

    Columns: conv_id; n_turns; turns_sha256 of role, line feed, text and line
    feed for each turn; loss_chars and loss_sha256 of the text under the loss
    mask; formatted_chars. Texts are unescaped before they are measured. A task
    reads its conversations turn by turn and holds one turn at a time. Raises
    ValueError where a turn lacks its marks.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current is None or current[0] != conv_id:
                    if current:
                        done.append(summary(current))
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                head, line, body = text.partition("\n")
                if not (line and head.startswith(TURN_START) and body.endswith(f"{TURN_END}\n")):
                    raise ValueError(f"conversation {conv_id} has a turn without marks")
                role, body = unescape(head[len(TURN_START):]), unescape(body[:-len(TURN_END) - 1])
                learned = unescape(text[start:end])
                current[1] += 1
                current[2].update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                current[3] += len(learned)
                current[4].update(learned.encode("utf-8", "surrogatepass"))
                current[5] += len(text)
            if done:
                yield as_batch(done)
                done = []
        if current:
            yield as_batch([summary(current)])

    order = ["conv_id", "turn", "part", "formatted"]
    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(*order)
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return sorted_turns.mapInArrow(read, columns)


def summary(current: list) -> tuple:
    return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in current)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n.endswith("sha256") else pa.int64()) for n, c in zip(names, zip(*rows))], names)
