"""Chat records of many layouts, turned into canonical turns and formatted for training.

A record's layout is recognised by its fingerprint: a hash over the nested paths of the
fields that any known layout uses. It selects a declarative mapping to canonical
turns: of the layouts whose fields are all there, the one that uses most of them. Formatting marks every turn; control strings inside texts are escaped, so the
turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package


@dataclass(frozen=True)
class Layout:
    """A mapping from one record layout to turns.

    ``turns`` pairs roles with text fields; a role is a field, or a fixed value after ``=``.
    ``each`` names a list with one object per turn, ``order`` the turn's number where a
    record is a single turn. ``roles`` renames role values. Text fields in ``optional`` may be
    missing, and then have no turn.
    """

    name: str
    conversation: str
    turns: tuple[tuple[str, str], ...]
    each: str = ""
    order: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    optional: frozenset[str] = frozenset()

    def paths(self) -> set[str]:
        inner = f"{self.each}[]." if self.each else ""
        fields = {inner + name for pair in self.turns for name in pair if name[0] != "="}
        return fields | {self.conversation} | ({self.order} if self.order else set())

    def read(self, record: dict) -> Iterator[tuple]:
        conversation, number = record[self.conversation], record.get(self.order) or 0
        for item in record[self.each] or [] if self.each else [record]:
            for role, text in self.turns:
                if text in self.optional and text not in item:
                    continue
                role = role[1:] if role[0] == "=" else item.get(role)
                yield conversation, number, self.roles.get(role, role), item.get(text)
                number += 1


LAYOUTS = (
    Layout("turn rows", "conv_id", (("role", "text"),), order="turn"),
    Layout("messages", "id", (("role", "content"),), each="messages"),
    Layout("from and value", "id", (("from", "value"),), each="conversations",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", "id", (("=user", "prompt"), ("=assistant", "completion"))),
    Layout("instruction", "id", (("=system", "instruction"), ("=user", "input"), ("=assistant", "output")),
           optional=frozenset({"input"})),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all fields in a parsed record; ``[]`` stands for the items of a list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            here = f"{path}.{name}" if path else name
            yield here
            yield from field_paths(inner, here)
    elif isinstance(value, list):
        for item in value:
            yield from field_paths(item, f"{path}[]")


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Return layout, conversation, turn, role and text for ``records`` (record: a JSON object).

    Fields that the record's layout does not use are ignored. A record of unknown layout, or that is not a
    JSON object, gives one row with a null layout and the record as text. Null roles
    and texts become empty; a null list has no turns.
    """
    ship_package(records.sparkSession)
    known = set().union(*(layout.paths() for layout in layouts))
    by_print: dict[str, Layout | None] = {}

    def layout_of(paths: set[str]) -> Layout | None:
        key = fingerprint(paths)
        if key not in by_print:
            fitting = [layout for layout in layouts if layout.paths() - layout.optional <= paths]
            by_print[key] = max(fitting, key=lambda layout: len(layout.paths() & paths), default=None)
        return by_print[key]

    def read(record: str | None) -> Iterator[tuple]:
        try:
            parsed = json.loads(record or "null")
        except ValueError:
            parsed = None
        layout = layout_of(known.intersection(field_paths(parsed)))
        if layout is None:
            yield None, None, None, "", record or ""
            return
        for conversation, turn, role, text in layout.read(parsed):
            yield (layout.name, None if conversation is None else str(conversation), turn,
                   str(role or ""), str("" if text is None else text))

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            columns = list(zip(*(turn for record in batch["record"].to_pylist() for turn in read(record))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns or [()] * 5, types)],
                                             ["layout", "conversation", "turn", "role", "text"])

    return records.select("record").mapInArrow(
        convert, "layout string, conversation string, turn long, role string, text string")


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and the control strings that texts may not show to a model."""

    begin: str = "<s>[INST] "
    between: str = " [/INST]"
    end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def _inside(self, more: str) -> str:
        # backslashes, if any, stand between a control string's first character and the rest
        return "|".join(f"(?<={re.escape(c[0])})(\\\\*){more}(?={re.escape(c[1:])})" for c in self.controls)

    def escape(self, text: str) -> str:
        return re.sub(self._inside(""), lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._inside(r"\\"), lambda m: m[0][:-1], text)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """The formatted turn and where its text begins and ends."""
        head = self.begin + self.escape(role) + self.between
        body = self.escape(text)
        return head + body + self.end, len(head), len(head) + len(body)

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The roles and texts of formatted turns that follow one another."""
        at = 0
        while at < len(formatted):
            middle = formatted.index(self.between, at)
            end = formatted.index(self.end, middle)
            yield (self.unescape(formatted[at + len(self.begin):middle]),
                   self.unescape(formatted[middle + len(self.between):end]))
            at = end + len(self.end)


def format_turns(turns: DataFrame, template: Template = Template(), learned_role: str = "assistant") -> DataFrame:
    """Format canonical turns; rows of unknown layout are left out.

    Returns conversation, turn, role, formatted, loss_start and loss_end: a conversation's
    training text is its ``formatted`` in the order of turn, role and text, and the loss covers
    the characters from loss_start to loss_end (none, except in turns of ``learned_role``).
    """
    ship_package(turns.sparkSession)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch["role"].to_pylist()
            done = [template.write(role, text) for role, text in zip(roles, batch["text"].to_pylist())]
            spans = [(a, b) if role == learned_role else (a, a) for role, (_, a, b) in zip(roles, done)]
            yield pa.RecordBatch.from_arrays(
                [batch["conversation"], batch["turn"], batch["role"], pa.array([d[0] for d in done], pa.string()),
                 pa.array([s[0] for s in spans], pa.int64()), pa.array([s[1] for s in spans], pa.int64())],
                ["conversation", "turn", "role", "formatted", "loss_start", "loss_end"])

    return turns.where("layout is not null").mapInArrow(
        write, "conversation string, turn long, role string, formatted string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and return digests of their turns and learned texts.

    Conversations stream through their task in order, so that one of any length needs
    no more memory than a batch.
    """
    ship_package(formatted.sparkSession)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def row() -> tuple:
            turns, all_turns, loss_chars, loss, chars = state
            return *key, turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            for conversation, text, start, end in zip(*(batch[c].to_pylist() for c in (
                    "conversation", "formatted", "loss_start", "loss_end"))):
                if key != (conversation,):
                    done += [row()] if key else []
                    key, state = (conversation,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in template.read(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = template.unescape(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield table(done)
        yield table([row()] if key else [])

    def table(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(list(zip(*done)) or [()] * 6, types)],
            ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (formatted.repartition("conversation")
            .sortWithinPartitions("conversation", "turn", "role", "formatted").mapInArrow(
                digest, "conversation string, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long"))


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) and digest what is read back."""
    records = conversations.select(
        F.to_json(F.struct("conv_id", "turn", "role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    return conversation_digests(format_turns(canonical_turns(records))).select(
        F.col("conversation").cast("long").alias("conv_id"), "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
        "formatted_chars")
