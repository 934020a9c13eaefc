"""Chat conversations as training texts: windows of whole turns within a token budget, with a loss mask.

Each window holds the conversation's system turn, a limited stretch of the turns
before it, and new turns for as long as the prefix sums of turn tokens stay
within the budget.  Turns are counted as they are written, marks and escapes included.  Only new assistant turns count for the loss, so every
assistant text is a target exactly once, however often it is repeated as history.

A turn is written ``<|role|>``, newline, text, ``<|end|>``, newline.  Inside texts
``<|`` gets a backslash, and runs of backslashes there one more, so any text can be
read back unchanged.  No token of the vocabulary crosses a newline, so the tokens of
a window are those of its turns.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.piece_encoding import PieceEncoder, encoder, model_bytes

TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
END = "<|end|>\n"
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
WINDOWS = "conv_id {kind}, window long, text string, n_repeated int, loss array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """The text with its turn marks disarmed."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _write_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("|", "\\p").replace("<", "\\l")


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"p": "|", "l": "<"}.get(m[1], m[1]), role)


def _head(role: str) -> str:
    return f"<|{_write_role(role)}|>\n"


@lru_cache(maxsize=1024)
def _mark_tokens(encode: PieceEncoder, role: str) -> int:
    """Tokens of a turn's head, less those that a leading newline adds when its text is counted."""
    lead = encode.count("\n")  # only the first line of a text gets a space put before it
    return max(encode.count(_head(role)), encode.count("\n" + _head(role)) - lead) - lead


def turn_tokens(encode: PieceEncoder, role: str, text: str) -> int:
    """Tokens that a turn takes up in a window, whether it is the first there or not."""
    return _mark_tokens(encode, role) + encode.count("\n" + escape(text) + END)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    return [(_read_role(role), unescape(body)) for role, body in TURN.findall(text)]


class _Conversation:
    """The open window of one conversation; holds no more than a window's turns."""

    def __init__(self, budget: int, history: int) -> None:
        self.budget, self.history = budget, history
        self.system: list[tuple[str, str]] = []
        self.system_tokens = 0
        self.turns: list[tuple[str, str]] = []
        self.sums = [0]  # tokens before each held turn, and before the next one
        self.n_old = 0  # held turns that an earlier window has shown
        self.n_windows = 0

    def add(self, role: str, text: str, tokens: int) -> tuple | None:
        """Take the next turn; returns the window that it closes, if any."""
        if role == "system" and not self.turns and not self.system:
            self.system, self.system_tokens = [(role, text)], tokens
            return None
        closed = None
        if len(self.turns) > self.n_old and self.system_tokens + self.sums[-1] - self.sums[0] + tokens > self.budget:
            closed = self.close()
            room = max(0, min(self.history, self.budget - self.system_tokens - tokens))
            first = bisect_left(self.sums, self.sums[-1] - room)
            self.turns, self.sums = self.turns[first:], self.sums[first:]
            self.n_old = len(self.turns)
        self.turns.append((role, text))
        self.sums.append(self.sums[-1] + tokens)
        return closed

    def close(self) -> tuple:
        """(window, text, n_repeated, loss) of the open window."""
        turns = self.system + self.turns
        n_repeated = self.n_old + (len(self.system) if self.n_windows else 0)
        parts, loss, at = [], [], 0
        for i, (role, text) in enumerate(turns):
            head, body = _head(role), escape(text)
            old = i < len(self.system) or i < len(self.system) + self.n_old
            if role == "assistant" and not old:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, END]
            at += len(head) + len(body) + len(END)
        self.n_windows += 1
        return self.n_windows - 1, "".join(parts), n_repeated, loss


def format_conversations(
    rows: DataFrame, model_path: str, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """Windows of every conversation: conv_id, window, text, n_repeated, loss.

    ``rows`` needs conv_id, turn, role and text, one row per turn; other columns
    are ignored.  Turns are taken in order of turn, then role, then text; a row
    that occurs twice is two turns.  A null text or role counts as empty, and
    rows without a conv_id form one conversation.  A turn that exceeds the budget
    together with the system turn gets a window of its own and stays whole.  The first ``n_repeated`` turns of
    a window repeat earlier ones, and ``loss`` has the spans that are targets.

    Tokens are counted where the rows are read.  Then the rows of a conversation
    stream through one task in order, which holds one window at a time, so a
    conversation may be of any length.
    """
    model = model_bytes(model_path)
    kind = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "window", "text", "n_repeated", "loss"]
    types = [None, pa.int64(), pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model)
        try:
            for batch in batches:
                turns = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
                tokens = [turn_tokens(encode, role or "", text or "") for role, text in turns]
                yield batch.append_column("tokens", pa.array(tokens, pa.int64()))
        finally:
            encode.forget()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, id_type = None, None, None

        def packed(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.record_batch([pa.array(c, t or id_type) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            id_type = batch.column(0).type
            found = []
            for conv, role, text, tokens in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                if state is None or conv != current:
                    if state:
                        found.append((current, *state.close()))
                    current, state = conv, _Conversation(window_tokens, history_tokens)
                if closed := state.add(role or "", text or "", tokens):
                    found.append((conv, *closed))
            if found:
                yield packed(found)
        if state:
            yield packed([(current, *state.close())])

    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    turns = turns.mapInArrow(counted, f"conv_id {kind}, turn long, role string, text string, tokens long").repartition("conv_id")
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, WINDOWS.format(kind=kind))


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows hold, read from their text and mask alone, one row per conversation.

    ``turns_sha256`` digests role, newline, text, newline of each turn in order;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the mask.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, id_type = None, None, None

        def row() -> tuple:
            n, turns, chars, loss, formatted = state
            return current, n, turns.hexdigest(), chars, loss.hexdigest(), formatted

        def packed(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.record_batch([pa.array(c, t or id_type) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            id_type = batch.column(0).type
            found = []
            for conv, text, n_repeated, loss in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                if state is None or conv != current:
                    if state:
                        found.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                new = read_turns(text)[n_repeated:]
                state[0] += len(new)
                for role, body in new:
                    state[1].update(f"{role}\n{body}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(text)
            if found:
                yield packed(found)
        if state:
            yield packed([row()])

    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, schema)
