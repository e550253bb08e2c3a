"""Format conversations for training: segments of text, and which of them are learned.

A template says how each role's turns are marked and whose texts are learned.
Strings in a text that look like a mark get a backslash after their first
character, and one that has backslashes there gets one more, so that the
formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written, whether they are learned, and whom they may follow."""

    opening: str
    closing: str
    learned: bool
    follows: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Marks begin with a character that they don't repeat, and hold no backslash.

    ``other`` marks the turns of any other role; its opening takes the role's name.
    """

    turns: dict[str, Turn]
    other: Turn
    ends: tuple[str, ...]

    @cached_property
    def _marks(self) -> list[str]:
        every = [*self.turns.values(), self.other]
        return sorted({m.partition("{}")[0] for t in every for m in (t.opening, t.closing)}, key=len, reverse=True)

    @cached_property
    def _look_alike(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(m[0])})\\*(?={re.escape(m[1:])})" for m in self._marks))

    @cached_property
    def _turn(self) -> re.Pattern:
        kinds = [(re.escape(t.opening), re.escape(t.closing)) for t in self.turns.values()]
        kinds.append((re.escape(self.other.opening).replace(r"\{\}", "([^ ]*)"), re.escape(self.other.closing)))
        return re.compile("|".join(f"{a}((?s:.*?)){b}" for a, b in kinds))

    def escape(self, text: str) -> str:
        return self._look_alike.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._look_alike.sub(lambda m: m[0][1:], text)

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """Pieces of the formatted conversation, each with its loss flag."""
        out = []
        for role, text in turns:
            turn = self.turns.get(role, self.other)
            out += [(turn.opening.replace("{}", quote(role, safe="")), False), (self.escape(text), turn.learned),
                    (turn.closing, False)]
        return out

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts that ``segments`` was given."""
        names, out = list(self.turns), []
        for m in self._turn.finditer(formatted):
            if m.lastindex <= len(names):
                out.append((names[m.lastindex - 1], self.unescape(m[m.lastindex])))
            else:
                out.append((unquote(m[m.lastindex - 1]), self.unescape(m[m.lastindex])))
        return out

    def is_valid(self, roles: list[str]) -> bool:
        """Whether each role may follow the one before it, and the last may end a conversation."""
        state = START
        for role in roles:
            if role not in self.turns or state not in self.turns[role].follows:
                return False
            state = role
        return state in self.ends


INSTRUCTIONS = Template(
    turns={"system": Turn("[SYS] ", " [/SYS]", False, (START,)),
           "user": Turn("[INST] ", " [/INST]", False, (START, "system", "assistant")),
           "assistant": Turn("<s>", "</s>", True, ("user",))},
    other=Turn("[ROLE {} ", " [/ROLE]", False, ()),
    ends=("assistant",))


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row for each conversation: conv_id, valid, and segments of text with a flag ``learned``.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number,
    equal ones by role and text; repeated rows are turns of their own.  A null
    role or text counts as empty.  Conversations whose roles are out of order
    are formatted too, and not valid.  Turns without conv_id form one conversation.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = [[(t["role"], t["text"]) for t in row] for row in frame["turns"]]
            yield pd.DataFrame({
                "conv_id": frame["conv_id"].astype("Int64"),
                "valid": [template.is_valid([role for role, _ in row]) for row in turns],
                "segments": [[{"text": text, "learned": flag} for text, flag in template.segments(row)] for row in turns]})

    empty = F.lit("")
    ordered = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(ordered)).alias("turns"))
    return grouped.select(F.col("conv_id").cast("long"), "turns").mapInPandas(
        write, "conv_id long, valid boolean, segments array<struct<text: string, learned: boolean>>")


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Lengths and checksums of what formatted conversations hold, read back from them."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for segments in frame["segments"]:
                text = "".join(s["text"] for s in segments)
                turns = template.read(text)
                learned = "".join(template.unescape(s["text"]) for s in segments if s["learned"])
                rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "conv_id", frame["conv_id"].astype("Int64").to_numpy())
            yield out.assign(valid=frame["valid"].to_numpy())

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long, valid boolean")
