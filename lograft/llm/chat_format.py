"""Chat formatting with a loss mask, for any template.

A template is a function from a list of messages to text.  Nothing is known about its
inside: a conversation is rendered turn by turn, and what one more turn adds is that
turn's span.  Rendering the turn with two stand-ins for its text shows where the text
itself begins and ends.  If a later turn changes what was already rendered, the
template rewrites history, and the conversation is marked instead of masked wrongly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

#: Turns that are rendered again as the context of a new one.  A full rendering of each prefix would
#: take time with the square of a conversation's length, so whole prefixes are rendered at doubling lengths only, to
#: see whether the context was enough.
CONTEXT_TURNS = 8

_CONTROL = r"(?:</?s>|\[/?INST\]|\[ROLE |\[/ROLE\])"
_TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?) </s>|"
    r"\[ROLE (?P<role>(?:\\.|[^\\\]])*)\](?P<text>.*?) \[/ROLE\]", re.S,
)


def escape(text: str) -> str:
    """Put a backslash before each control string."""
    return re.sub(_CONTROL, lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(rf"\\({_CONTROL})", lambda m: m[1], text)


def instruction_template(messages: list[Message]) -> str:
    """Users' turns between ``[INST]`` and ``[/INST]``, assistants' before ``</s>``, other roles named."""
    out = []
    for m in messages:
        text = escape(m["text"])
        if m["role"] == "user":
            out.append(f"<s>[INST] {text} [/INST]")
        elif m["role"] == "assistant":
            out.append(f"<s>{text} </s>")
        else:
            role = re.sub(r"([\\\]])", r"\\\1", m["role"])
            out.append(f"[ROLE {role}]{text} [/ROLE]")
    return "".join(out)


def parse_instructions(text: str) -> list[Message]:
    """The messages that ``instruction_template`` rendered as ``text``."""
    found = []
    for m in _TURN.finditer(text):
        if m["role"] is not None:
            role, body = re.sub(r"\\(.)", r"\1", m["role"], flags=re.S), m["text"]
        else:
            role = "user" if m["user"] is not None else "assistant"
            body = m[role]
        found.append({"role": role, "text": unescape(body)})
    return found


@dataclass
class TurnRenderer:
    """Renders one conversation turn by turn.

    ``add`` returns what a turn adds to the output and where its text lies in that; ``None`` once the template
    has rewritten earlier output.
    """

    template: Template
    context: list[Message] = field(default_factory=list)
    rendered: str = ""
    rewrites: bool = False
    shortens: bool = True

    def add(self, role: str, text: str) -> tuple[str, int, int] | None:
        if self.rewrites:
            return None
        if self.shortens and len(self.context) >= 2 * CONTEXT_TURNS:
            self._shorten()
        after = self.template([*self.context, {"role": role, "text": text}])
        if not after.startswith(self.rendered):
            self.rewrites = True
            return None
        added = after[len(self.rendered) :]
        one, two = (self.template([*self.context, {"role": role, "text": mark}]) for mark in "AB")
        start = next((i for i, (a, b) in enumerate(zip(one, two, strict=False)) if a != b), len(after))
        tail = len(one) - start - 1
        self.context.append({"role": role, "text": text})
        self.rendered = after
        begin = min(start - (len(after) - len(added)), len(added))
        return added, begin, max(begin, len(added) - tail)

    def _shorten(self) -> None:
        """Go on from the first turn and the latest ones, if the template renders the last turn the same after them."""
        few = [self.context[0], *self.context[-CONTEXT_TURNS:]]
        whole, less = self.rendered, self.template(few)
        last = len(whole) - len(self.template(self.context[:-1]))
        if less[len(self.template(few[:-1])) :] == whole[len(whole) - last :]:
            self.context, self.rendered = few, less


Rendered = tuple[str | None, int | None, int | None, bool]


class CheckedRenderer:
    """Renders one conversation like ``TurnRenderer``, and holds turns back until the whole prefix confirms them.

    If it doesn't, the template looks further back than the context: these turns and all later ones are then rendered
    after everything before them.
    """

    def __init__(self, template: Template):
        self.renderer = TurnRenderer(template)
        self.messages: list[Message] = []
        self.parts: list[str] = []
        self.waiting: list[Rendered] = []
        self.turns, self.check_at = 0, 4 * CONTEXT_TURNS

    def add(self, role: str, text: str) -> list[Rendered]:
        """The turns that are now certain, in order."""
        self.turns += 1
        done = self.renderer.rewrites
        found = (*(self.renderer.add(role, text) or (None, None, None)), self.renderer.rewrites)
        if done or not self.renderer.shortens:
            return [found]
        self.messages.append({"role": role, "text": text})
        self.parts.append(found[0] or "")
        self.waiting.append(found)
        if self.turns <= 2 * CONTEXT_TURNS:  # rendered after everything before it
            return self._release()
        if self.turns < self.check_at and not self.renderer.rewrites:
            return []
        self.check_at *= 2
        return self.finish()

    def finish(self) -> list[Rendered]:
        """The turns held back, after a look at the whole prefix."""
        template = self.renderer.template
        if self.waiting and (self.renderer.rewrites or template(self.messages) != "".join(self.parts)):
            before = self.messages[: len(self.messages) - len(self.waiting)]
            self.renderer = TurnRenderer(template, before.copy(), template(before), shortens=False)
            again = self.messages[len(before) :]
            self.waiting = [(*(self.renderer.add(**m) or (None, None, None)), self.renderer.rewrites) for m in again]
        return self._release()

    def _release(self) -> list[Rendered]:
        ready, self.waiting = self.waiting, []
        if not self.renderer.shortens:
            self.messages, self.parts = [], []
        return ready


def _turns(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[object, str, str, bool]]:
    """Conversation, role and text of each row, and whether the row begins a conversation."""
    before: object = object()
    for frame in frames:
        for conv, role, text in zip(frame["conv_id"], frame["role"], frame["text"], strict=True):
            conv = None if pd.isna(conv) else int(conv)
            yield conv, role or "", text or "", conv != before
            before = conv


def format_turns(
    conversations: DataFrame, template: Template = instruction_template, conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """Each turn's rendered text: ``conv_id``, ``position``, ``formatted``, ``text_start``, ``text_end``, ``rewrites``.

    The texts of a conversation's rows, joined by ``position``, are its rendering.  ``text_start`` and ``text_end``
    say where the turn's own text lies in ``formatted``; all three are NULL from the turn on at which the template
    rewrites history.  Rows are taken by turn, then role, then text, NULL first; NULL roles and texts are empty, and
    a repeated row is one more turn.  Rows with a NULL id form one conversation.  Conversations pass through a task in
    order, one held at a time, as a template may look back to its beginning.
    """
    rows = conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        renderer, position, current, out = CheckedRenderer(template), 0, None, []

        def keep(turns: list[Rendered]) -> None:
            nonlocal position
            out.extend((current, position + i, *turn) for i, turn in enumerate(turns))
            position += len(turns)

        for conv, role, text, new in _turns(frames):
            if new:
                keep(renderer.finish())
                renderer, position, current = CheckedRenderer(template), 0, conv
            keep(renderer.add(role, text))
            if len(out) >= 2000:
                yield _frame(out)
                out.clear()
        keep(renderer.finish())
        yield _frame(out)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(
        render, "conv_id long, position long, formatted string, text_start long, text_end long, rewrites boolean"
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "position", "formatted", "text_start", "text_end", "rewrites"])
    return frame.astype({"conv_id": "Int64", "text_start": "Int64", "text_end": "Int64"})
