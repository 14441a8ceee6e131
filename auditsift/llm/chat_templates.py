"""Chat templates and template-agnostic detection of turn spans in rendered text."""

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote


class Message(NamedTuple):
    """A single conversation turn passed to a template."""

    role: str
    content: str


Render = Callable[[Sequence[Message]], str]


@dataclass(frozen=True)
class Template:
    """A chat template. ``render`` is a black box from messages to text; ``escape`` is applied to content first.

    ``parse`` and ``unescape`` are their inverses, and are needed only for reading formatted text back.
    """

    render: Render
    escape: Callable[[str], str] = str
    unescape: Callable[[str], str] = str
    parse: Callable[[str], list[Message]] | None = None


class Span(NamedTuple):
    """Zero-based, end-exclusive code point offsets of a turn and its content in the rendered text."""

    start: int
    end: int
    content_start: int
    content_end: int


class Rendering(NamedTuple):
    """A rendered conversation. ``rewrites_history`` is true if adding a turn changed the text of earlier turns."""

    text: str
    spans: list[Span]
    rewrites_history: bool


def locate_turns(render: Render, messages: Sequence[Message]) -> Rendering:
    """Find each turn's span by rendering successive prefixes of ``messages`` and taking the appended text.

    If the template rewrites history, those offsets are invalid in the final text. Each message's content is
    then located in the final text, and a turn runs from the end of the previous content to the end of its own.
    """
    text, spans, rewrites_history = "", [], False
    for last_idx in range(len(messages)):
        prefix = messages[: last_idx + 1]
        rendered = render(prefix)
        rewrites_history = rewrites_history or not rendered.startswith(text)
        spans.append(
            Span(
                len(text),
                len(rendered),
                *_locate_content(render, prefix, last_idx, rendered, len(rendered)),
            )
        )
        text = rendered
    if rewrites_history:
        spans, start = [], 0
        for idx in range(len(messages)):
            content_span = _locate_content(render, messages, idx, text, start)
            end = max(start, content_span[1]) if idx < len(messages) - 1 else len(text)
            spans.append(Span(start, end, *content_span))
            start = end
    return Rendering(text, spans, rewrites_history)


def _locate_content(
    render: Render, messages: Sequence[Message], idx: int, text: str, fallback: int
) -> tuple[int, int]:
    """Locate a message's content by rendering two placeholders and excluding the common prefix and suffix."""
    text_x, text_y = (
        render(
            [
                *messages[:idx],
                Message(messages[idx].role, placeholder),
                *messages[idx + 1 :],
            ]
        )
        for placeholder in "xy"
    )
    if text_x == text_y:
        return fallback, fallback
    start = min(_common_prefix_length(text_x, text_y), len(text))
    return start, max(
        start, len(text) - _common_prefix_length(text_x[:start:-1], text_y[:start:-1])
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(1, min(len(left), len(right)) + 1),
        True,
        key=lambda end: not left.startswith(right[:end]),
    )


def _render_tagged(messages: Sequence[Message]) -> str:
    return "".join(
        f'<turn role="{quote(role)}">\n{content}</turn>\n' for role, content in messages
    )


def _parse_tagged(text: str) -> list[Message]:
    turns = re.findall(r'<turn role="([^"]*)">\n(.*?)</turn>\n', text, re.DOTALL)
    return [Message(unquote(role), content) for role, content in turns]


def _escape_tags(content: str) -> str:
    return re.sub(r"<(?=\\*/?turn)", r"<\\", content)


def _unescape_tags(content: str) -> str:
    return re.sub(r"<\\(?=\\*/?turn)", "<", content)


# Wraps each turn in tags. Content resembling a turn tag, even if already escaped, gets an extra backslash after "<".
TAGGED_TURNS = Template(_render_tagged, _escape_tags, _unescape_tags, _parse_tagged)
