"""Chat formatting that survives a grammar round trip.

A conversation is rendered turn by turn::

    <turn ROLE>TEXT</turn>

The grammar is deterministic.  Reading a turn's text from the left, ``\\\\`` and
``\\<`` stand for a backslash and a less-than sign, ``</turn>`` ends the turn, and
everything else stands for itself.  Each rendered turn is parsed again and
compared with its source.  If they differ, because the text holds control
strings, the text is rendered again with more of it escaped, until they are
identical.  Ordinary texts therefore stay as they were written.

The loss mask covers what the model learns to say: the text of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

END = "</turn>"
LEARNED_ROLE = "assistant"

_TOKEN = re.compile(r"\\[\\<]|</turn>")
_PAIR = re.compile(r"\\([\\<])")
_HEAD = re.compile(r"<turn ((?:[^\\>]|\\.)*)>", re.DOTALL)


def _as_is(text: str) -> str:
    return text


def _escape_conflicts(text: str) -> str:
    """Escape only what the grammar would read differently within the text."""
    return re.sub(r"\\(?=[\\<])", r"\\\\", text).replace(END, "\\" + END)


def _escape_all(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<")


ESCAPES = (_as_is, _escape_conflicts, _escape_all)


def parse_turn(rendered: str, at: int = 0) -> tuple[str, str, int, int, int]:
    """Role, text, and the code points where the text starts and ends and the turn ends.

    Raises ValueError where no complete turn stands at ``at``.
    """
    head = _HEAD.match(rendered, at)
    if not head:
        raise ValueError(f"no turn at {at}")
    for token in _TOKEN.finditer(rendered, head.end()):
        if token[0] == END:
            role = re.sub(r"\\(.)", r"\1", head[1], flags=re.DOTALL)
            body = rendered[head.end():token.start()]
            return role, _PAIR.sub(r"\1", body) if "\\" in body else body, head.end(), token.start(), token.end()
    raise ValueError(f"the turn at {at} does not end")


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn whose parse gives back role and text, and where its text lies."""
    head = "<turn " + re.sub(r"([\\>])", r"\\\1", role) + ">"
    for escape in ESCAPES:
        rendered = head + escape(text) + END
        try:
            found_role, found, start, end, stop = parse_turn(rendered)
        except ValueError:  # the text's last character swallows the end of the turn
            continue
        if (found_role, found, stop) == (role, text, len(rendered)):
            return rendered, start, end
    raise AssertionError("escaping everything is always reversible")


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        made = [render_turn(r or "", t or "") for r, t in zip(rows["role"], rows["text"], strict=True)]
        rows["segment"] = [m[0] for m in made]
        learned = [r == LEARNED_ROLE for r in rows["role"]]
        rows["loss_start"] = [m[1] if y else 0 for m, y in zip(made, learned, strict=True)]
        rows["loss_end"] = [m[2] if y else 0 for m, y in zip(made, learned, strict=True)]
        yield rows[["conv_id", "turn", "segment", "loss_start", "loss_end"]]


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as its part of the formatted conversation, with its loss mask.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, turn, ``segment``, and the code points [loss_start, loss_end)
    of the segment that are learned (0, 0 if none).  A formatted conversation is
    the concatenation of its segments by turn, so even the longest conversation
    needs no task of its own.  Null roles and texts count as empty; repeated rows
    are turns like any other; an empty table gives an empty result.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(
        _render, f"conv_id {kind}, turn long, segment string, loss_start long, loss_end long")


class _Digest:
    """What a reader recovers from one formatted conversation, segment by segment."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, segment: str, loss_start: int, loss_end: int) -> None:
        at = 0
        while at < len(segment):
            role, text, _, _, at = parse_turn(segment, at)
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        learned = _PAIR.sub(r"\1", segment[loss_start:loss_end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.chars += len(segment)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of conversations whose segments arrive in order, one at a time in memory."""
    current = None
    for rows in batches:
        done = []
        for conv, segment, start, end in zip(rows["conv_id"], rows["segment"], rows["loss_start"], rows["loss_end"], strict=True):
            conv = None if pd.isna(conv) else conv
            if current is None or current.conv_id != conv:
                if current is not None:
                    done.append(current.row())
                current = _Digest(conv)
            current.read(segment, start, end)
        yield pd.DataFrame(done, columns=DIGEST_COLUMNS)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=DIGEST_COLUMNS)


def read_back(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and digest the turns and the learned text.

    One row per conversation: its turns, the SHA-256 of role, newline, text and
    newline of each turn, length and SHA-256 of the text under the loss mask, and
    the formatted length.  Turns without a number come last; equal numbers are
    ordered by content.  Segments stream through the task in order, so a long
    conversation takes time but no memory.
    """
    kind = segments.schema["conv_id"].dataType.simpleString()
    ordered = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "segment")
    return ordered.mapInPandas(
        _digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what reading the output back gives."""
    return read_back(format_turns(conversations))


def chat_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every formatted conversation of the source folder."""
    return formatted_chats(read_table(spark, source_dir, "conversations"))
