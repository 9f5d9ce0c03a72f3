"""Chat formatting: conversations as marked turns with a loss mask.

A state machine over the roles checks the order of turns, and a declarative
template says how each role's text is marked and whether a model learns from
it. Control strings inside a text are escaped, so the output can always be read
back into the same turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: For each role: what stands before and after its text, and whether the text counts for the loss.
TEMPLATE = {
    "system": ("<<SYS>>", "<</SYS>>", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
#: Any other role: its name follows the first mark and ends with the second.
OTHER = ("[ROLE]", "[/ROLE]", "[/TURN]")
#: Roles that may follow each role; a conversation starts after None.
NEXT = {None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}
#: Roles after which a conversation may end.
LAST = {"assistant"}

CONTROLS = sorted({m for before, after, _ in TEMPLATE.values() for m in (before, after)} | set(OTHER), key=len, reverse=True)
# Each control string has its first character nowhere but at its start (or doubled
# there), so a backslash put behind the first character breaks it for good.
PLAIN = re.compile("|".join(f"({re.escape(c[0])})(\\\\*)({re.escape(c[1:])})" for c in CONTROLS))
ESCAPED = re.compile("|".join(f"({re.escape(c[0])})\\\\(\\\\*)({re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """``text`` without control strings: one more backslash behind the first character of each."""
    return PLAIN.sub(lambda m: "{}\\{}{}".format(*[g for g in m.groups() if g is not None]), text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "".join(g for g in m.groups() if g is not None), text)


def turn_segments(role: str, text: str) -> list[tuple[str, bool]]:
    """The turn's pieces of output, each with its loss flag."""
    if role in TEMPLATE:
        before, after, loss = TEMPLATE[role]
        return [(before, False), (escape(text), loss), (after, False)]
    return [(OTHER[0] + escape(role) + OTHER[1], False), (escape(text), False), (OTHER[2], False)]


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    for role, (before, after, _) in TEMPLATE.items():
        if formatted.startswith(before) and formatted.endswith(after):
            return role, unescape(formatted[len(before) : -len(after)])
    role, _, rest = formatted[len(OTHER[0]) :].partition(OTHER[1])
    return unescape(role), unescape(rest[: -len(OTHER[2])])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Every turn formatted, in order: (conv_id, position, in_order, may_end, segments).

    ``segments`` is an array of (text, loss); the conversation's text is all its
    segments joined. ``in_order`` says whether the turn may follow the one
    before, ``may_end`` whether a conversation may end with it. Turns are ordered
    by ``turn``, ties by role and text; a null role or text counts as empty.
    Rows stream through, so a conversation of any length needs memory for one turn.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, position = object(), None, 0
        for frame in frames:
            out = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                if conv_id != current:
                    current, state, position = conv_id, None, 0
                segments = [{"text": t, "loss": loss} for t, loss in turn_segments(role, text)]
                out.append((conv_id, position, role in NEXT.get(state, ()), role in LAST, segments))
                state, position = role, position + 1
            yield pd.DataFrame(out, columns=["conv_id", "position", "in_order", "may_end", "segments"])

    return rows.mapInPandas(
        emit, "conv_id long, position long, in_order boolean, may_end boolean, segments array<struct<text: string, loss: boolean>>"
    )


def read_back(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read from the output of ``format_turns`` in its order.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, is_valid):
    digests of the turns and of the text under the loss mask, and whether the
    order of roles is valid from the first turn to the last.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for frame in frames:
            done = []
            for conv_id, in_order, may_end, segments in zip(frame["conv_id"], frame["in_order"], frame["may_end"], frame["segments"]):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        done.append(finished(current))
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True, False]
                formatted = "".join(s["text"] for s in segments)
                learned = "".join(unescape(s["text"]) for s in segments if s["loss"])
                current[1] += 1
                current[2].update("{}\n{}\n".format(*read_turn(formatted)).encode("utf-8", "surrogatepass"))
                current[3] += len(learned)
                current[4].update(learned.encode("utf-8", "surrogatepass"))
                current[5] += len(formatted)
                current[6], current[7] = current[6] and in_order, may_end
            if done:
                yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([finished(current)], columns=columns)

    def finished(c: list) -> tuple:
        return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5], bool(c[6] and c[7])

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "is_valid"]
    return turns.mapInPandas(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, is_valid boolean",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what its formatted text holds and whether its turns are in order."""
    return read_back(format_turns(conversations))
