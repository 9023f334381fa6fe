r"""Chat template rendering and parsing, with round-trip validation.

    conversation = "<s>" turn*
    turn         = "<<SYS>>" text "<</SYS>>"             (system)
                 | "[INST]" text "[/INST]"               (user)
                 | "[RESP]" text "</s>"                  (assistant)
                 | "[ROLE]" role "[TEXT]" text "[/ROLE]" (any other role)

Control strings inside a text are escaped with a backslash after the first character, as in `<\/s>`,
so tokenizers cannot mistake them for special tokens. Text that already looks escaped gets another backslash.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

BEGIN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
_OPENERS = {
    opener: (role, closer) for role, (opener, closer) in _ROLE_DELIMITERS.items()
}

CONTROL_STRINGS = (
    BEGIN,
    *(token for tokens in _ROLE_DELIMITERS.values() for token in tokens),
    _ROLE,
    _TEXT,
    _END_ROLE,
)
_CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_TO_ESCAPE = re.compile(
    "|".join(
        rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )
)
_ESCAPED = re.compile(rf"({_TO_ESCAPE.pattern})\\")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the start and end offsets of its escaped text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(rendered: str) -> list[ParsedTurn] | None:
    """Parse a conversation or a continuation part into turns. Returns None if the text violates the grammar."""
    pos = len(BEGIN) if rendered.startswith(BEGIN) else 0
    matches = _CONTROL.finditer(rendered, pos)
    turns = []
    for opener in matches:
        if opener.start() != pos:
            return None
        if opener[0] in _OPENERS:
            role, expected_closer = _OPENERS[opener[0]]
        elif (
            opener[0] == _ROLE
            and (separator := next(matches, None))
            and separator[0] == _TEXT
        ):
            role = unescape(rendered[opener.end() : separator.start()])
            expected_closer = _END_ROLE
            opener = separator
        else:
            return None
        closer = next(matches, None)
        if not closer or closer[0] != expected_closer:
            return None
        start = opener.end()
        end = closer.start()
        pos = closer.end()
        turns.append(ParsedTurn(Turn(role, unescape(rendered[start:end])), start, end))
    return turns if pos == len(rendered) else None


def render(
    turns: Sequence[Turn], prefix: str = BEGIN
) -> tuple[str, list[ParsedTurn], int]:
    """Render turns so they round-trip through `parse`. Returns the text, parsed turns and escaped turn count.

    Turns are first rendered verbatim. Conflicting turns are then escaped until the parsed output matches the input.
    """
    segments, unescaped_indices = [_write(*turn) for turn in turns], set(
        range(len(turns))
    )
    while not _round_trips(
        parsed_turns := parse(rendered := prefix + "".join(segments)), turns
    ):
        conflicts = {
            index
            for index in unescaped_indices
            if not _round_trips(parse(segments[index]), [turns[index]])
        }
        if not conflicts:
            raise ValueError("The chat template cannot express these turns")
        unescaped_indices -= conflicts
        for index in conflicts:
            segments[index] = _write(*map(escape, turns[index]))
    return rendered, parsed_turns, len(turns) - len(unescaped_indices)


def _write(role: str, text: str) -> str:
    opener, closer = _ROLE_DELIMITERS.get(role) or (_ROLE + role + _TEXT, _END_ROLE)
    return opener + text + closer


def _round_trips(parsed_turns: list[ParsedTurn] | None, turns: Sequence[Turn]) -> bool:
    return parsed_turns is not None and [
        parsed.turn for parsed in parsed_turns
    ] == list(turns)
