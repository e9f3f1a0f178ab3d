"""Cutting texts where no token of a byte-level tokenizer can cross.

The tokenizers' split pattern never lets a token run from a visible character into the white
space after it, and never looks back. So a text may be cut before any run of white space, and
the tokens of the parts are the tokens of the whole. Most parts are words that occur again
and again, which is why results are remembered by part.
"""

from __future__ import annotations

import re

# the characters with Unicode's White_Space property, blank and line feed apart
_RARE = (r"\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029"
         r"\u202f\u205f\u3000")
WHITE = r"\n " + _RARE
_PART = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_ODD = re.compile(f"[ \n][ \n]|^[ \n]|[ \n]$|[{_RARE}]")


def parts(text: str) -> list[str]:
    """The text cut before every run of white space; joined, the parts give the text."""
    if _ODD.search(text):
        return _PART.findall(text)
    # every white-space character is one blank or line feed between two visible ones: mark
    # the cuts with a character that no text of this kind holds, and split there in one pass
    return text.replace(" ", "\t ").replace("\n", "\t\n").split("\t") if text else []
