"""Formatting conversations with a chat template that is only known by its output.

A template turns a list of turns into text. To learn which part of the text is whose, each
conversation is rendered turn by turn: what a longer rendering adds to the one before is the
new turn's segment. A second rendering with a marker in place of the turn's text shows where
in the segment that text stands. A template that changes earlier output when a turn is added
is noticed, since the longer rendering no longer begins with the shorter one.

Each rendering starts at the first turn, so the time for a conversation grows with the square of
its length. A template whose attribute ``looks_back`` is a number n declares that a new turn's
output depends on the n turns before it at most, and changes no others. Then older turns need no
more rendering.

The result has one row per turn, so that a conversation of any length passes through a task
turn by turn. Its text is that of its segments in order, each put in at its ``at``, which is
the end of the text so far unless the template rewrote it. Rows are turns: repeated rows
are repeated turns, ties are ordered by role and text, a NULL text is empty and a NULL role
is ''.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import staged

#: A turn is a pair of role and text.
Turn = tuple[str, str]
#: Begins what stands in for a turn's text to find its place. It must not occur in a template.
MARKER = "\ue0f0"

_CONTROL = re.compile(r"\\|<(?=/?s>|<)|\[(?=/?INST\])")
_ESCAPES = {"\\": "\\\\", "<": "\\lt;", "[": "\\lb;"}
_ESCAPED = re.compile(r"\\(?:\\|lt;|lb;)")
_PLAIN = {escape: plain for plain, escape in _ESCAPES.items()}


def escape(text: str) -> str:
    """``text`` without any control string of ``instruction_template``, reversibly."""
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[0]], text)


def instruction_template(turns: list[Turn]) -> str:
    """``<s>``, then user turns between ``[INST]`` marks, assistant turns up to ``</s>`` and
    turns of other roles between marks that name the role."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            parts.append(f" {escape(text)}</s>")
        else:
            parts.append(f"<<{escape(role)}>> {escape(text)} <</>>")
    return "".join(parts)


# No turn changes another one's output. That is compared all the same, this many turns back.
instruction_template.looks_back = 16


class Renderer:
    """Renders one conversation turn by turn."""

    def __init__(self, template: Callable[[list[Turn]], str]):
        self.template, self.turns = template, []
        self.looks_back = getattr(template, "looks_back", None)
        self.before = template([])
        self.length = 0

    def add(self, turn: Turn) -> tuple[int, str, int, int]:
        """(at, segment, start, end): the turn's segment and where its text stands in it.

        Start and end are -1 if the template shows the text in no single place.
        """
        turns, before = [*self.turns, turn], self.before
        text = self.template(turns)
        kept = len(before) if text.startswith(before) else len(os.path.commonprefix([before, text]))
        segment = text[kept:]
        # Numbered until no turn contains it.
        marker = next(m for m in (f"{MARKER}{i}" for i in count()) if m not in text)
        marked = self.template([*turns[:-1], (turn[0], marker)])
        start = marked.find(marker)
        tail = marked[start + len(marker):]
        shift = len(text) - len(segment)
        found = (start >= shift and marked.count(marker) == 1 and text.endswith(tail)
                 and text.startswith(marked[:start]) and len(text) >= start + len(tail))
        if not self.turns:  # what stands before the first turn belongs to its segment
            at, segment, shift = 0, text, 0
        else:
            at = self.length - (len(before) - kept)
        self.turns, self.before = turns, text
        if self.looks_back is not None and len(turns) > self.looks_back + 1:
            # One turn more than it looks back, since the first turn may look different.
            self.turns = turns[-self.looks_back - 1:]
            self.before = self.template(self.turns)
        self.length = at + len(segment)
        return (at, segment, *((start - shift, len(text) - len(tail) - shift) if found
                               else (-1, -1)))


def _in_order(turns: DataFrame, order: list[str]) -> DataFrame:
    """Each conversation's rows one after another in a single partition."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame,
                         template: Callable[[list[Turn]], str] = instruction_template,
                         learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format the rows (conv_id, turn, role, text) of all conversations.

    Returns, for each turn, conv_id, its number ``nth``, ``role``, ``at``, ``segment``, the
    place of its text in the segment (``text_start``, ``text_end``), ``loss``, which is true
    where a model should learn that text, and ``rewrites``, true if the template changed
    earlier text. A turn whose text has no single place is never learned from.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, nth, renderer = None, 0, None
        for batch in batches:
            rows = []
            for key, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if renderer is None or key != last:
                    last, nth, renderer = key, 0, Renderer(template)
                so_far = renderer.length
                at, segment, start, end = renderer.add((role, text))
                rows.append((key, nth, role, at, segment, start, end,
                             role in learn_from and start >= 0, at < so_far))
                nth += 1
            yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "nth", "role", "at", "segment", "text_start", "text_end", "loss",
               "rewrites"]
    key = turns.schema["conv_id"].dataType.simpleString()
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return _in_order(texts, ["turn", "role", "text"]).mapInPandas(
        render, f"conv_id {key}, nth long, role string, at long, segment string, "
                "text_start long, text_end long, loss boolean, rewrites boolean")


def conversation_digests(formatted: DataFrame,
                         plain: Callable[[str], str] = unescape) -> DataFrame:
    """One row per formatted conversation, read back from its segments.

    ``turns_sha256`` is the digest of every turn's role and text, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` describe all text to learn from, without
    escapes; ``formatted_chars`` is the length of the whole formatted text.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = state = None

        def row() -> tuple:
            turns, loss, n, chars, length = state
            return key, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for batch in batches:
            rows = []
            for conv, role, at, segment, start, end, learn in zip(
                    *(batch[c] for c in ("conv_id", "role", "at", "segment", "text_start",
                                         "text_end", "loss"))):
                if state is None or conv != key:
                    if state is not None:
                        rows.append(row())
                    key, state = conv, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                text = plain(segment[start:end]) if start >= 0 else ""
                state[0].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                if learn:
                    state[1].update(text.encode("utf-8", "replace"))
                    state[3] += len(text)
                state[2] += 1
                state[4] = at + len(segment)
            yield pd.DataFrame(rows, columns=columns)
        if state is not None:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
               "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return _in_order(formatted, ["nth"]).mapInPandas(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, write the result and report what was written."""
    return conversation_digests(staged(format_conversations(turns), "conversations"))
