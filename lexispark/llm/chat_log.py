"""Chat formatting from event logs: streamed deltas, edits and regenerations become final messages.

Logs are partitioned by conversation and sorted by sequence. Each task folds the events as they pass
by, so it holds one message at a time, however long a conversation is. Messages are rendered by a
template whose control strings are escaped, reversibly, inside texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Marks of the template. A turn is OPEN, its role, CLOSE, its text, END.
OPEN, CLOSE, END = "<|turn:", "|>", "</s>"
# Strings that some chat template gives a meaning; a backslash before their second character disarms them.
CONTROL = ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|", "|>")
TRAINED_ROLE = "assistant"
EVENTS = ("delta", "edit", "regenerate")

_ARMED = re.compile("(" + "|".join(re.escape(x[0]) + r"(?=\\*" + re.escape(x[1:]) + ")" for x in CONTROL) + ")")
_DISARMED = re.compile("(" + "|".join(re.escape(x[0]) + r"(?=\\+" + re.escape(x[1:]) + ")" for x in CONTROL) + r")\\")


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _ARMED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _DISARMED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn's string, and from where to where a model is trained on it."""
    head = f"{OPEN}{escape(role)}{CLOSE}"
    body = escape(text)
    trained = (len(head), len(head) + len(body)) if role == TRAINED_ROLE else (0, 0)
    return head + body + END, *trained


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = turn[len(OPEN):-len(END)].split(CLOSE, 1)
    return unescape(role), unescape(text)


def format_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_end)``: a conversation's turns in order make its string.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``role``, ``event`` and ``text``. A ``delta`` appends to
    the turn's message, an ``edit`` replaces it, and a ``regenerate`` starts it again. Events of a turn
    must be adjacent in ``seq``. The loss span, in code points, covers the text of assistant turns. A
    null text is empty, a null role an empty one, and an unknown event a delta. Events with equal
    ``seq`` are ordered by their other columns. Rows with a null ``conv_id`` form a conversation.
    """

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts = None, []

        def finished() -> tuple:
            return current[0], current[1], *render(current[2], "".join(parts))

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["conv_id", "turn", "formatted", "loss_start", "loss_end"]).astype({"conv_id": "Int64", "turn": "Int64"})

        for events_frame in frames:
            done, size = [], 0
            for conv, turn, role, event, text in events_frame.itertuples(index=False):
                key = (None if pd.isna(conv) else int(conv), None if pd.isna(turn) else int(turn), role or "")
                if key != current:
                    if current is not None:
                        done.append(finished())
                        size += len(done[-1][2])
                    current, parts = key, []
                    if size > 8 << 20:
                        yield frame(done)
                        done, size = [], 0
                if event in ("edit", "regenerate"):
                    parts = []
                parts.append(text or "")
            if done:
                yield frame(done)
        if current is not None:
            yield frame([finished()])

    ordered = events.select("conv_id", "turn", "role", "event", "text", "seq").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "seq", "turn", "role", "event", "text").select("conv_id", "turn", "role", "event", "text")
    return ordered.mapInPandas(fold, "conv_id long, turn long, formatted string, loss_start int, loss_end int")
