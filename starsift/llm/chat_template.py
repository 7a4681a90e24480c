"""A reversible chat template: markers delimit each turn, and text is escaped to prevent marker injection."""

from __future__ import annotations

import re

# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Other roles are rendered by name. These markers go before the name, before the text and after the text.
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
MARKERS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
)
# The role whose text a model is trained to produce.
TRAINED_ROLE = "assistant"

_MARKER_PATTERN = "|".join(map(re.escape, MARKERS))
# "<|" is escaped because it starts tokenizer special tokens such as <|endoftext|>.
_CONTROL_STRINGS = (*MARKERS, "<|", "\\")
_ESCAPE_PATTERN = re.compile(
    "|".join(
        f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in _CONTROL_STRINGS
    )
)
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double each backslash, and insert one after the first character of every other control string."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Remove the escaping added by ``escape``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def render_turn(role: str, text: str) -> str:
    """Render one turn as escaped text wrapped in its role's markers."""
    if role in ROLE_MARKERS:
        opening, closing = ROLE_MARKERS[role]
        return opening + escape(text) + closing
    role_marker, text_marker, closing = FALLBACK_MARKERS
    return role_marker + escape(role) + text_marker + escape(text) + closing


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse concatenated rendered turns into ``(role, text)`` pairs."""
    parts = re.split(f"({_MARKER_PATTERN})", formatted)
    turns, custom_role = [], ""
    for marker, text in zip(parts[1::2], map(unescape, parts[2::2])):
        if marker == FALLBACK_MARKERS[0]:
            custom_role = text
        elif marker == FALLBACK_MARKERS[1] or marker in _ROLE_BY_OPENING_MARKER:
            turns.append((_ROLE_BY_OPENING_MARKER.get(marker, custom_role), text))
    return turns
