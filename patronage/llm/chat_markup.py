"""A chat template that delimits turns with special tokens, and its parser.

Backslashes and the special-token prefix are escaped in roles and texts, so that content cannot inject a turn.
"""

import re
from collections.abc import Sequence

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

# A (role, text) pair.
Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape the text so that it contains no special tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original form."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def render(turns: Sequence[Turn]) -> str:
    """Render each turn as the start token, role, newline, text, end token and a trailing newline."""
    return "".join(
        _render_header(role) + escape(text) + TURN_END + "\n" for role, text in turns
    )


def _render_header(role: str) -> str:
    return TURN_START + escape(role).replace("\n", "\\n") + "\n"


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns."""
    bodies = (
        segment.removesuffix(TURN_END + "\n").partition("\n")
        for segment in formatted.split(TURN_START)[1:]
    )
    return [(unescape(role), unescape(text)) for role, _, text in bodies]
