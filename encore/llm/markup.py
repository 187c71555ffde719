"""Tags and text of HTML in one forward pass, however broken the page is."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

#: Comments, whole elements whose content is no markup, tags (ending or not, name, attributes) and declarations. An
#: attribute's value may hold a > in quotes.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|textarea|title|iframe|noscript|template|svg)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>|[!?/][^>]*+>)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'][^\s]*+)))?+")


def tokens(source: str) -> Iterator[tuple[str, str, str, str]]:
    """(text, "/" of an end tag, tag name, attributes) for each piece of markup, with the text before it.

    Other markup than tags has an empty name, as has the last row, which holds the text after all markup. An unfinished tag at the
    end of the page is dropped.
    """
    source += ">"  # so that every tag ends, and none is looked for in vain
    at = 0
    for found in MARKUP.finditer(source):
        _, ends, name, attributes = found.groups("")
        yield source[at : found.start()], ends, name.lower(), attributes
        at = found.end()
    yield source[at:-1], "", "", ""


def attributes_of(tag: str) -> dict[str, str]:
    """Values of a tag's attributes by name in lower case; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found
