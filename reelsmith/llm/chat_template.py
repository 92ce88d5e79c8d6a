"""Typed message parts and the chat template that renders a turn's parts as text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Protocol

ASSISTANT = "assistant"


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...
    def visit_image(self, part: Image) -> None: ...
    def visit_audio(self, part: Audio) -> None: ...
    def visit_document(self, part: Document) -> None: ...


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    milliseconds: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(fields: Mapping[str, Any]) -> Part:
    """Parse a part by its ``type``. Unknown types default to a document if ``uri`` is set, otherwise to text."""
    part_type = _PART_TYPES.get(
        fields.get("type"), Document if fields.get("uri") else Text
    )
    return part_type(*map(fields.get, part_type._fields))


@dataclass(frozen=True)
class MediaCosts:
    """Token costs of expanded media placeholders, with defaults for missing or non-positive sizes."""

    patch_pixels: int = 28
    milliseconds_per_token: int = 40
    tokens_per_page: int = 576
    usual_pixels: int = 448
    usual_milliseconds: int = 30_000


@dataclass
class ChatTemplate:
    """The control strings that mark turns and attachments.

    For a role not in ``roles``, the role name is written between the first two markers of ``other_role``.
    Control strings in message text are escaped with a backslash after their first character. Strings that differ
    from a control string only by backslashes at that position are escaped too, so escaping is reversible and
    message text can never be parsed as a marker.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            ASSISTANT: ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            "image": "[IMAGE]",
            "audio": "[AUDIO]",
            "document": "[DOCUMENT]",
        }
    )
    begin: str = "<s>"
    costs: MediaCosts = MediaCosts()
    learn_to_stop: bool = False

    def __post_init__(self) -> None:
        markers = [marker for pair in self.roles.values() for marker in pair]
        controls = {self.begin, *markers, *self.other_role, *self.placeholders.values()}
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no initial of one inside another"
            )
        self._role_of = {opening: role for role, (opening, _) in self.roles.items()}
        if len({*self._role_of, self.other_role[0]}) <= len(self.roles):
            raise ValueError("every role needs an opening marker of its own")
        split_controls = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in sorted(controls)
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in split_controls)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in split_controls)
        )
        self._opening = re.compile(
            "|".join(map(re.escape, [*self._role_of, self.other_role[0]]))
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def markers(self, role: str) -> tuple[str, str]:
        role_prefix, role_suffix, closing = self.other_role
        return self.roles.get(role) or (
            role_prefix + self.escape(role) + role_suffix,
            closing,
        )

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield each turn's role and unescaped text, including placeholders."""
        pos = 0
        while match := self._opening.search(formatted, pos):
            role = self._role_of.get(match[0])
            if role is None:
                role = self.unescape(
                    formatted[
                        match.end() : formatted.index(self.other_role[1], match.end())
                    ]
                )
            opening, closing = self.markers(role)
            start = match.start() + len(opening)
            end = formatted.index(closing, start)
            yield role, self.unescape(formatted[start:end])
            pos = end + len(closing)


def _positive_or_default(size: int | None, default: int) -> int:
    return size if size is not None and size > 0 else default


class Transcript:
    """A :class:`PartVisitor` that renders turns and records loss spans and attachment offsets in code points."""

    def __init__(self, template: ChatTemplate) -> None:
        self._template = template
        self._written: list[str] = []
        self._unescaped: list[str] = []
        self._learning = False
        self.n_chars = self.n_turns = 0
        self.loss_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []
        self._write(template.begin)

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Sequence[Part]) -> None:
        opening, closing = self._template.markers(role)
        self._learning = role == ASSISTANT
        self._write(opening)
        for part in parts:
            part.accept(self)
        self._flush_text()
        self._write(closing, self._learning and self._template.learn_to_stop)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span parts.
        self._unescaped.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        costs = self._template.costs
        dimensions = (
            _positive_or_default(pixels, costs.usual_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(pixels / costs.patch_pixels) for pixels in dimensions),
        )

    def visit_audio(self, part: Audio) -> None:
        costs = self._template.costs
        milliseconds = _positive_or_default(part.milliseconds, costs.usual_milliseconds)
        self._attach(
            "audio", part.uri, math.ceil(milliseconds / costs.milliseconds_per_token)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _positive_or_default(part.pages, 1) * self._template.costs.tokens_per_page,
        )

    def _attach(self, media_type: str, uri: str | None, n_tokens: int) -> None:
        self._flush_text()
        self.attachments.append(
            {
                "type": media_type,
                "uri": uri,
                "start": self.n_chars,
                "n_tokens": n_tokens,
            }
        )
        self._write(self._template.placeholders[media_type])

    def _flush_text(self) -> None:
        self._write(self._template.escape("".join(self._unescaped)), self._learning)
        self._unescaped.clear()

    def _write(self, text: str, include_in_loss: bool = False) -> None:
        if include_in_loss and text:
            self.loss_spans.append(
                {"start": self.n_chars, "end": self.n_chars + len(text)}
            )
        self._written.append(text)
        self.n_chars += len(text)
