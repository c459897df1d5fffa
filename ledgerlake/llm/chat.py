"""Format conversations as training windows of limited length.

A window is a run of whole turns in the chat template. Prefix sums of the turns' tokens show how far
a window reaches within its budget. Every window repeats the conversation's system turn and, for
context, a few of the turns before it; only what assistants say for the first time is a target, so
each assistant turn is learned once.

The template marks turns with control strings. Where a text itself has something that reads like
one, a backslash is put into it, which ``unescape`` takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
WINDOWS = (
    "conv_id long, window int, first_turn int, last_turn int, repeated int, n_tokens long, formatted string, "
    "targets array<struct<start: int, end: int>>"
)
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """``text`` without ``<|``: backslashes after a ``<`` that lead to a ``|`` get one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role in one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def words_and_marks(text: str) -> int:
    """The default token count: words and single punctuation marks."""
    return len(re.findall(r"\w+|[^\w\s]", text))


class _Conversation:
    """Takes in the turns of one conversation in order and gives out full windows. It holds the
    turns of one window and the history to repeat, however long the conversation is."""

    def __init__(self, conv_id: int, budget: int, history: int) -> None:
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, str, int] | None = None
        self.before: list[tuple[str, str, int]] = []
        self.turns: list[tuple[str, str, int]] = []
        self.done, self.windows = 0, 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        if not self.done and not self.turns and role == "system":
            self.system = role, text, tokens
            self.turns.append(self.system)
        else:
            self.turns.append((role, text, tokens))
        if len(self.turns) >= 256:
            yield from self.flush(last=False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Cut the waiting turns into windows; without ``last``, keep those that may go on."""
        while self.turns:
            repeated = [self.system] if self.system and self.done else []
            room = self.budget - sum(t[2] for t in repeated)
            sums = np.cumsum([t[2] for t in self.turns])
            # The history gives way when it would leave no room for the next turn.
            context = self.before[-self.history :] if self.history else []
            while context and sum(t[2] for t in context) + sums[0] > room:
                context = context[1:]
            fit = max(1, int(np.searchsorted(sums, room - sum(t[2] for t in context), side="right")))
            if fit >= len(self.turns) and not last:
                return
            yield self._window([*repeated, *context], self.turns[:fit])
            self.done += min(fit, len(self.turns))
            kept = [t for t in self.turns[:fit] if t is not self.system]
            self.before = [*self.before, *kept][-self.history :] if self.history else []
            self.turns = self.turns[fit:]

    def _window(self, repeated: list[tuple], new: list[tuple]) -> tuple:
        parts, targets, at = [], [], 0
        for i, (role, text, _) in enumerate([*repeated, *new]):
            head, body = f"{START}{escape_role(role)}\n", escape(text)
            if role == "assistant" and i >= len(repeated):
                targets.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, END]
            at += len(head) + len(body) + len(END)
        self.windows += 1
        return self.conv_id, self.windows - 1, self.done, self.done + len(new) - 1, len(repeated), sum(t[2] for t in [*repeated, *new]), "".join(parts), targets


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 2, count_tokens: Callable[[str], int] = words_and_marks) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each row has the ``formatted`` text, the numbers of the first and last new turn in the order of
    ``turn``, how many turns are ``repeated`` before them, and as ``targets`` the character spans of
    the new assistant texts. A turn with more tokens than ``budget`` gets a window of its own rather
    than being cut. A system turn counts as such at the beginning only. NULL roles and texts are
    empty, rows without ``conv_id`` belong to none and are left out, and turns with equal numbers
    follow by role and text. Windows of a conversation come one after the other in one partition.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Conversation | None = None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), *[pa.int32()] * 4, pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            names = ["conv_id", "window", "first_turn", "last_turn", "repeated", "n_tokens", "formatted", "targets"]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for batch in batches:
            rows: list[tuple] = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        rows += current.flush()
                    current = _Conversation(conv_id, budget, history)
                rows += current.add(role, text, count_tokens(text))
            yield packed(rows)
        if current:
            yield packed(list(current.flush()))

    clean = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(formatted, WINDOWS)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted window."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.removesuffix(END).split("\n", 1)
        turns.append((unescape_role(role), unescape(text)))
    return turns


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from what ``chat_windows`` returns, to show that nothing is lost.

    Per ``conv_id``: ``n_turns``, the SHA-256 of all turns (role, line break, text, line break),
    length and SHA-256 of the targets without escapes, and the length of all formatted text. The
    windows of a conversation must follow one another, as ``chat_windows`` gives them.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, turns, targets, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        names = [c.split()[0] for c in DIGEST.split(", ")]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        def row() -> tuple:
            return conv, counts[0], turns.hexdigest(), counts[1], targets.hexdigest(), counts[2]

        for batch in batches:
            rows = []
            for conv_id, repeated, text, spans in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if conv_id != conv:
                    if conv is not None:
                        rows.append(row())
                    conv, turns, targets, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in spans:
                    target = unescape(text[span["start"] : span["end"]])
                    targets.update(target.encode())
                    counts[1] += len(target)
                counts[2] += len(text)
            yield packed(rows)
        if conv is not None:
            yield packed([row()])

    return windows.select("conv_id", "repeated", "formatted", "targets").mapInArrow(digested, DIGEST)
