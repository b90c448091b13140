"""Cut HTML into tags and text in one forward pass.

The time is in proportion to the length of the page, whatever is left open in it.
Markup that no ``>`` follows is text, and so is a ``<`` that starts no tag. A comment that
is never closed runs to the end of the page, and so does a script or style, whose content is then left out. Once the quotes of some tag turn out never
to be closed, later tags end at the first ``>``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

_NAME = r"<(/?)([a-zA-Z][^\s/>]*+)"
_TAG = re.compile(_NAME + r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_LOOSE_TAG = re.compile(_NAME + r"([^>]*+)>")
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style")}


def markup(page: str) -> Iterator[tuple[str, str, str]]:
    """The parts of a page as (kind, value, attributes).

    Kinds: ``text`` with entities decoded, ``raw`` for what a script or style holds, ``start``, ``end``
    and ``closed`` (start and end in one) with a tag's name in lower case, and ``other`` for comments and declarations.
    """
    at, last, tag, text = 0, page.rfind(">"), _TAG, []
    while 0 <= (opens := page.find("<", at)) < last:
        text.append(page[at:opens])
        after = page[opens + 1:opens + 2]
        found = None
        if after.isalpha() or after == "/":
            found = tag.match(page, opens)
            if not found and _LOOSE_TAG.match(page, opens):
                tag = _LOOSE_TAG
                found = tag.match(page, opens)
        if not found and (not after or after not in "/!?"):
            text.append("<")
            at = opens + 1
            continue
        if any(text):
            yield "text", html.unescape("".join(text)), ""
        text = []
        if not found:
            comment = page.startswith("<!--", opens)
            end = page.find("-->", opens + 4) + 2 if comment else page.find(">", opens)
            yield "other", "", ""
            if comment and end < 2:
                return
            at = end + 1
            continue
        at, name, attributes = found.end(), found[2].lower(), found[3]
        kind = "end" if found[1] else "closed" if attributes.endswith("/") else "start"
        yield kind, name, attributes
        if kind == "start" and name in _RAW:
            close = _RAW[name].search(page, at)
            if not close:
                return
            if close.start() > at:
                yield "raw", page[at:close.start()], ""
            at = close.start()
    text.append(page[at:])
    if any(text):
        yield "text", html.unescape("".join(text)), ""
