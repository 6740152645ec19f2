"""Chat template: ``<s>`` followed by each turn wrapped in its role markers.

Control strings in a text are escaped by inserting a backslash after their first character, even if backslashes are
already present there. This prevents marker injection and keeps the escaping reversible.
"""

import re

BOS_TOKEN = "<s>"
SYSTEM, ASSISTANT = "system", "assistant"

_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}

_MARKER_NAME_PATTERN = r"(?:SYS|INST|REPLY|ROLE|TEXT)"
_MARKER_START_PATTERN = rf"(<(?=\\*/?s>)|\[(?=\\*/?{_MARKER_NAME_PATTERN}\]))"
_ESCAPE = re.compile(_MARKER_START_PATTERN)
_UNESCAPE = re.compile(rf"{_MARKER_START_PATTERN}\\")
_MARKER_RE = re.compile(rf"(</?s>|\[/?{_MARKER_NAME_PATTERN}\])")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker. Custom roles are named in a ``[ROLE]`` header."""
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"[ROLE]{escape(role)}[TEXT]",
        "[/TEXT]",
    )
    return opening, escape(text), closing


def read_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, unescaped text) pair per turn."""
    _, *parts = _MARKER_RE.split(formatted_text)
    turns, custom_role = [], None
    for marker, content in zip(parts[::2], parts[1::2]):
        if marker == "[ROLE]":
            custom_role = unescape(content)
        elif marker in _ROLE_BY_MARKER or marker == "[TEXT]":
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), unescape(content)))
    return turns
