"""Turn chat records of many layouts into one training format with a loss mask.

Sources keep chats as message lists, instruction and answer, or prompt and completion.
A record's schema fingerprint, the hash of its nested field paths, selects the declared
layout that says where its turns are; it is worked out once for each fingerprint. Turns are
then written between control strings, which are escaped wherever a text contains them, so
that the exact texts can be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates in common use treat as control tokens.
CONTROL = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: What message lists with a ``from`` field call the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
CONTROLS = re.compile("|".join(map(re.escape, CONTROL)))
TURN = re.compile(f"{re.escape(TURN_START)}([^\n]*)\n(.*){re.escape(TURN_END)}\n", re.DOTALL)


#: Fields of a message besides its text that hold what was said or done in the turn.
MESSAGE_EXTRAS = ("reasoning_content", "tool_calls", "function_call")
#: Fields beside a list of messages that belong before the first of them.
PREAMBLE = ("system", "tools")


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are: in a list of messages, or in fields of fixed roles."""

    messages: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = field(default=())

    @property
    def paths(self) -> frozenset[str]:
        """Fields that a record of this layout must have. A system text is never one of them."""
        if self.fields:
            return frozenset(names[0] for role, names in self.fields if role != "system")
        prefix = f"{self.messages}[]." if self.messages else ""
        return frozenset({prefix + self.role, prefix + self.text})

    def fits(self, paths: set[str]) -> bool:
        return all(any(path == p or path.startswith((f"{p}.", f"{p}[]")) for path in paths) for p in self.paths)

    def turns(self, record: dict) -> list[tuple[str, str]]:
        """Roles and texts in order. A turn is kept if the record has one of its fields, even an empty one."""
        if self.fields:
            return [(role, _joined(record, names)) for role, names in self.fields if any(n in record for n in names)]
        if not self.messages:
            return [self._turn(record)]
        lead = _joined(record, PREAMBLE)
        return [("system", lead)] * bool(lead) + [self._turn(m) for m in record[self.messages] or []]

    def _turn(self, message) -> tuple[str, str]:
        if not isinstance(message, dict):
            return "", _text(message)
        roles = ROLES if self.role == "from" else {}
        return _role(message.get(self.role), roles), _joined(message, (self.text, *MESSAGE_EXTRAS))


ANSWERS = ("completion", "response", "answer", "output")
LAYOUTS = (
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="conversations", role="from", text="value"),
    Layout(role="role", text="text"),
    *(
        Layout(fields=(("system", ("system", "system_prompt")), ("user", (asked, *more)), ("assistant", (answer,))))
        for asked, more in (("instruction", ("input", "context")), ("prompt", ("input", "context")), ("question", ("context",)))
        for answer in ANSWERS
    ),
)


def _role(value, names: dict[str, str]) -> str:
    return names.get(value, value) if isinstance(value, str) else ""


def _text(value) -> str:
    """A value as text: strings as they are, text parts of a list joined by lines, all else as JSON."""
    if value is None or isinstance(value, str):
        return value or ""
    if isinstance(value, list) and any(_is_text_part(part) for part in value):
        return "\n".join(part["text"] if _is_text_part(part) else _text(part) for part in value)
    return json.dumps(value, ensure_ascii=False)


def _is_text_part(value) -> bool:
    return isinstance(value, dict) and value.keys() <= {"type", "text"} and isinstance(value.get("text"), str)


def _joined(record: dict, names: tuple[str, ...]) -> str:
    """The texts of the named fields, with a blank line between those that are not empty."""
    return "\n\n".join(text for n in names if (text := _text(record.get(n))))


def field_paths(value, prefix: str = "") -> set[str]:
    """Paths of all leaves below ``value``; ``[]`` stands for any place in a list."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{prefix}[]") for v in value))
    return {prefix}


def fingerprint(record: dict) -> str:
    return hashlib.sha1("\n".join(sorted(field_paths(record))).encode("utf-8", "replace")).hexdigest()


def select_layout(paths: set[str]) -> Layout | None:
    """The layout that uses most of a record's fields, the first declared among equals."""
    fitting = [layout for layout in LAYOUTS if layout.fits(paths)]
    return max(fitting, key=lambda layout: len(layout.paths), default=None)


def escape(text: str) -> str:
    """Break up control strings; ``unescape`` restores the text exactly."""
    return CONTROLS.sub(lambda m: f"{m[0][0]}\\-{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"-": "", "n": "\n"}.get(m[1], m[1]), text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and the start and length of the part that counts for the loss.

    That is the text of an assistant's turn, without the strings that mark it.
    """
    head = f"{TURN_START}{escape(role).replace('\n', '\\n')}\n"
    body = escape(text)
    return f"{head}{body}{TURN_END}\n", len(head), len(body) if role == "assistant" else 0


def format_chats(records: DataFrame) -> DataFrame:
    """Format ``records(conv_id, position, record)``, where ``record`` is a JSON object.

    Returns one row per turn: ``conv_id, position, turn, formatted, loss_start,
    loss_length``. A conversation may be one record or a row for each turn. Null texts are
    empty, null roles too. Empty turns, context, system texts, tool calls and all parts of
    a message are kept. A record that is no object or has no known layout becomes one turn
    without a role that holds the record as it is. An empty table gives an empty one, and
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts: dict[str, Layout | None] = {}

        def turns(content: str | None) -> list[tuple[str, str]]:
            try:
                record = json.loads(content or "")
            except ValueError:
                return [("", content or "")]
            if not isinstance(record, dict):
                return [("", content)]
            key = fingerprint(record)
            if key not in layouts:
                layouts[key] = select_layout(field_paths(record))
            return layouts[key].turns(record) if layouts[key] else [("", content)]

        for batch in batches:
            rows = [
                (conv_id, position, number, *format_turn(role, text))
                for conv_id, position, record in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for number, (role, text) in enumerate(turns(record))
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch(columns, ["conv_id", "position", "turn", "formatted", "loss_start", "loss_length"])

    typed = records.select(F.col("conv_id").cast("long"), F.col("position").cast("long"), "record")
    return typed.mapInArrow(run, "conv_id long, position long, turn int, formatted string, loss_start long, loss_length long")


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and condense every conversation to counts and digests.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    The turns of a conversation are streamed in order through the digests, so its length is
    not bound by memory. Turns with equal positions are taken in the order of their content.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, state = None, None

        def row() -> tuple:
            return (open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        for batch in batches:
            done = []
            for conv_id, text, start, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length")), strict=True):
                if state is None or conv_id != open_id:
                    if state:
                        done.append(row())
                    open_id, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = parse_turn(text)
                learnt = unescape(text[start : start + length])
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(learnt)
                state[3].update(learnt.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            yield _digests(done, names)
        if state:
            yield _digests([row()], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position", "turn", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def turn_records(turns: DataFrame) -> DataFrame:
    """Records for :func:`format_chats` from a table with one row per turn."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return turns.select("conv_id", F.col("turn").alias("position"), record.alias("record"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format a table ``turns(conv_id, turn, role, text)`` and digest what can be read back."""
    return digest_chats(format_chats(turn_records(turns)))
