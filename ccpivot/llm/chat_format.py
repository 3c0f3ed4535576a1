"""Chat records of many layouts, turned into canonical turns and one training format.

A record is a JSON object: a prompt with its answer, an instruction with its
output, a list of messages, or a single turn.  The paths of its fields, hashed,
are its fingerprint, and the fingerprint selects a :class:`Layout`: a plain
statement of which field holds which turn.  Fields that no layout reads, such
as ids and scores, leave a fingerprint as it is.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``.  Control strings inside texts are escaped by one backslash more
than they have, ``<|`` to ``<\\|`` and ``<\\|`` to ``<\\\\|``, so every text can
be read back.  The loss mask covers the assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a formatted conversation in one row; a longer one continues in the next row.
PART_CHARS = 1 << 20


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``turns`` lists ``(role, text paths)`` in order.  A role that begins with
    ``@`` is the path of a field that holds it, and ``roles`` renames what
    stands there.  Several text paths are joined by a blank line, without empty
    ones.  ``a[].b`` is field ``b`` of every element of list ``a``, each a turn
    of its own.  Fields in ``optional`` may be absent.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: frozenset[str] = frozenset()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        return {p for role, texts in self.turns for p in (*texts, *([role[1:]] if role[0] == "@" else []))}


LAYOUTS = (
    Layout("turn", (("@role", ("text",)),)),
    Layout("prompt and completion", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))),
           frozenset({"system"})),
    Layout("prompt and response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           frozenset({"system"})),
    Layout("question and answer", (("system", ("system",)), ("user", ("context", "question")), ("assistant", ("answer",))),
           frozenset({"system", "context"})),
    Layout("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           frozenset({"system", "input"})),
    Layout("messages", (("system", ("system",)), ("@messages[].role", ("messages[].content",))), frozenset({"system"})),
    Layout("conversations", (("system", ("system",)), ("@conversations[].from", ("conversations[].value",))),
           frozenset({"system"}), {"human": "user", "gpt": "assistant", "bot": "assistant"}),
)


def field_paths(value, at: str = "") -> set[str]:
    """The paths of all values in a parsed record that hold no others.

    ``[]`` stands for any element of a list, and ``[-]`` for a list without any.
    """
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, at + "[]") for v in value)) if value else {at + "[-]"}
    return {at}


def _without_elements(paths: set[str]) -> set[str]:
    """What is left of the paths in lists when those are empty."""
    return {p[: p.index("[]")] + "[-]" for p in paths if "[]" in p}


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit hash of some field paths, whatever their order."""
    return int.from_bytes(hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).digest(), "little", signed=True)


class LayoutIndex:
    """Layouts by the fingerprints that their records can have."""

    def __init__(self, layouts: Sequence[Layout]):
        self.known = set().union(*(layout.paths() for layout in layouts))
        self.known |= _without_elements(self.known)
        self.by_fingerprint: dict[int, Layout] = {}
        self.seen: dict[frozenset[str], int] = {}
        for layout in layouts:
            needed = layout.paths() - layout.optional
            shapes = [needed] if len(_without_elements(needed)) != 1 else [needed, _without_elements(needed)]
            extra = sorted(layout.optional)
            for chosen in (set(c) for n in range(len(extra) + 1) for c in combinations(extra, n)):
                for shape in shapes:
                    key = fingerprint(shape | chosen)
                    if self.by_fingerprint.setdefault(key, layout) is not layout:
                        raise ValueError(f"layouts {self.by_fingerprint[key].name!r} and {layout.name!r} have the same fields")

    def turns(self, text: str | None) -> tuple[int | None, str | None, list[tuple[str, str]]]:
        """Fingerprint, layout name and turns of a record; no name if no layout fits."""
        try:
            record = json.loads(text or "")
        except (ValueError, RecursionError):
            return None, None, []
        if not isinstance(record, dict):
            return None, None, []
        paths = frozenset(field_paths(record) & self.known)
        key = self.seen.get(paths)
        if key is None:
            key = self.seen[paths] = fingerprint(paths)
        layout = self.by_fingerprint.get(key)
        if layout is None:
            return key, None, []
        out = []
        for role, texts in layout.turns:
            columns = [_values(record, paths, p) for p in texts]
            if columns == [[]] * len(columns):
                continue
            names = _values(record, paths, role[1:]) if role[0] == "@" else [role]
            rows = zip(*columns) if len(columns) == 1 else [[c[0] for c in columns if c]]
            out += [(layout.roles.get(name, name), "\n\n".join(p for p in parts if p)) for name, parts in zip(names, rows)]
        return key, layout.name, out


def _field(value, path: str):
    for step in path.split("."):
        value = value.get(step) if isinstance(value, dict) else None
    return value


def _values(record: dict, paths: frozenset[str], path: str) -> list[str]:
    """The text at a path, or one for each element of its list; null is empty, other values stay as JSON."""
    of_list, in_list, last = path.rpartition("[].")
    if in_list:
        found = [_field(x, last) for x in _field(record, of_list) or []]
    else:
        found = [_field(record, path)] if path in paths else []
    return [v if isinstance(v, str) else "" if v is None else json.dumps(v, ensure_ascii=False) for v in found]


_ROLE_CODES = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
_ROLE_TEXTS = {code: text for text, code in _ROLE_CODES.items()}
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without the string ``<|``, in a form that :func:`unescape` turns back."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as it is written, with the begin and end of its text in it."""
    head = "<|im_start|>" + re.sub(r"[\\\n|]", lambda m: _ROLE_CODES[m[0]], role) + "\n"
    body = escape(text)
    return f"{head}{body}<|im_end|>\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn that :func:`format_turn` wrote, end to end, into ``formatted``."""
    return [(re.sub(r"\\.", lambda m: _ROLE_TEXTS[m[0]], role), unescape(text)) for role, text in _TURN.findall(formatted)]


_PART_TYPES = [pa.int32(), pa.int64(), pa.string(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))]


def format_chats(records: DataFrame, chat: Column, order: Column, record: Column,
                 layouts: Sequence[Layout] = LAYOUTS) -> tuple[DataFrame, DataFrame]:
    """Format all ``records``: ``(formatted, rejected)``.

    ``record`` is a JSON text.  Records with the same ``chat`` make up one
    conversation, in ascending ``order``, ties by their content; repeated
    records stay, and nulls of both come first.

    ``formatted`` has ``chat``, ``part`` (from 0), ``n_turns``, ``text`` and
    ``loss``, the spans of ``text`` to learn from, in characters.  A conversation
    takes one row, or several of about ``PART_CHARS`` characters that join end to
    end; a turn is never split, and one without a turn has no row.  The parts of a conversation follow each other in
    one partition, so a conversation of any length is only streamed.  Null texts
    and roles count as empty.

    ``rejected`` has ``chat``, ``order``, ``fingerprint`` and ``record`` of those
    that no layout fits; the fingerprint is null if it is no JSON object.
    """
    rows = records.select(chat.alias("chat"), order.alias("order"), record.alias("record"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LayoutIndex(layouts)
        for batch in batches:
            source, out = [], []
            for i, text in enumerate(batch["record"]):
                _, name, turns = index.turns(text.as_py())
                source += [i] * len(turns)
                out += [(n, *format_turn(*turn), turn[0] == "assistant") for n, turn in enumerate(turns)]
            own = batch.select(["chat", "order"]).take(pa.array(source, pa.int32()))
            types = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([*own.columns, *columns], turn_names)

    def reject(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LayoutIndex(layouts)
        for batch in batches:
            found = [index.turns(text.as_py())[:2] for text in batch["record"]]
            bad = batch.filter(pa.array([name is None for _, name in found], pa.bool_()))
            keys = pa.array([key for key, name in found if name is None], pa.int64())
            yield pa.RecordBatch.from_arrays([bad["chat"], bad["order"], keys, bad["record"]],
                                             ["chat", "order", "fingerprint", "record"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat_type, names = None, ["chat", "part", "n_turns", "text", "loss"]
        done, size = [], 0
        own, part, texts, loss, length = None, 0, [], [], 0

        def close() -> None:
            nonlocal texts, loss, length, size
            if texts:
                done.append((own, part, len(texts), "".join(texts), loss))
                size += length
            texts, loss, length = [], [], 0

        def ready() -> pa.RecordBatch:
            nonlocal done, size
            columns = [pa.array(c, t) for c, t in zip(zip(*done), [chat_type, *_PART_TYPES])]
            done, size = [], 0
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            chat_type = batch["chat"].type
            columns = (batch[c].to_pylist() for c in ("chat", "text", "begin", "end", "learn"))
            for key, text, begin, end, learn in zip(*columns):
                if key != own or length + len(text) > PART_CHARS:
                    close()
                    own, part = key, part + 1 if key == own else 0
                if learn:
                    loss.append({"begin": length + begin, "end": length + end})
                texts.append(text)
                length += len(text)
                if size > PART_CHARS:
                    yield ready()
        close()
        if done:
            yield ready()

    turn_names = ["chat", "order", "position", "text", "begin", "end", "learn"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    keys = f"chat {types['chat']}, order {types['order']}"
    turns = rows.mapInArrow(convert, f"{keys}, position int, text string, begin int, end int, learn boolean")
    ordered = turns.repartition("chat").sortWithinPartitions("chat", "order", "position", "text")
    formatted = ordered.select("chat", "text", "begin", "end", "learn").mapInArrow(
        join, f"chat {types['chat']}, part int, n_turns long, text string, loss array<struct<begin:int,end:int>>")
    return formatted, rows.mapInArrow(reject, f"{keys}, fingerprint long, record string")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the result of :func:`format_chats`, one row per conversation.

    Returns ``chat``, ``n_turns``, ``turns_sha256`` (of role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of the texts
    under the loss mask, end to end) and ``formatted_chars``.  The parts of a
    conversation must follow each other, as :func:`format_chats` leaves them.
    """
    names = ["chat", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, chat_type = None, None
        turns = loss = None
        counts = [0, 0, 0]
        done = []

        def close() -> None:
            if turns is not None:
                done.append((own, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        def ready() -> pa.RecordBatch:
            types = [chat_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            chat_type = batch["chat"].type
            for key, part, text, spans in zip(*(batch[c] for c in ("chat", "part", "text", "loss"))):
                text = text.as_py()
                if part.as_py() == 0:
                    close()
                    own, turns, loss, counts = key.as_py(), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in spans.as_py():
                    learned = unescape(text[span["begin"] : span["end"]])
                    loss.update(learned.encode())
                    counts[1] += len(learned)
                counts[2] += len(text)
            if done:
                yield ready()
                done = []
        close()
        if done:
            yield ready()

    chat = formatted.schema["chat"].dataType.simpleString()
    return formatted.mapInArrow(run, f"chat {chat}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
