"""Character classes for splitting texts the way tokenizers do.

Versions of Unicode disagree on which rare characters are letters. The classes here hold
for scripts on which they agree; a text with any other character matches ``UNSURE`` and is
left to the tokenizer itself.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

SURE = ((0x0, 0x557), (0x2000, 0x206F), (0x20A0, 0x20BF), (0x3000, 0x9FFF), (0xAC00, 0xD7A3))


def _class(member: Callable[[str], bool]) -> str:
    """The inside of a regular-expression set of all sure characters that are members."""
    out = []
    for low, high in SURE:
        first = None
        for code in range(low, high + 2):
            inside = code <= high and member(chr(code))
            if inside and first is None:
                first = code
            elif not inside and first is not None:
                out.append(f"\\u{first:04x}-\\u{code - 1:04x}")
                first = None
    return "".join(out)


LETTERS = _class(lambda c: unicodedata.category(c)[0] == "L")
NUMBERS = _class(lambda c: unicodedata.category(c)[0] == "N")
SPACES = _class(lambda c: c.isspace() and not "\x1c" <= c <= "\x1f")
UNSURE = re.compile("[^" + "".join(f"\\u{low:04x}-\\u{high:04x}" for low, high in SURE) + "]")
