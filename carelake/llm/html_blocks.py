"""Text blocks of an HTML page with the path of tags that leads to each."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

OPENING = re.compile(r"<(?:(/?)([a-zA-Z][\w:-]*)|(!--)|[!?/])")
# Up to the end of a tag. Quotes only count after an equals sign; possessive, so that nothing is read twice.
TAG_REST = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
HIDDEN = {name: re.compile(rf"</{name}\b[^>]*+>?", re.I) for name in "script style noscript template svg iframe object".split()}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SPACE = set("br img".split())
# Tags that end an open one of their own kind when it was not closed.
REPEATS = set("p li dt dd tr td th option".split())
# A class name that starts so tells how a page is laid out, not what the element holds: "has-sidebar".
STATE_WORDS = set("has have with without no not is hide show".split())
# Of deeper nesting only the outermost and innermost levels count.
OUTER, INNER = 24, 24


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(text, "", "") or ("/" or "", tag, attributes) in page order, without comments and hidden content.

    Time grows in proportion to the page, whatever is in it.
    """
    at, quotes = 0, True
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            yield page[at:], "", ""
            return
        if start > at:
            yield page[at:start], "", ""
        opening = OPENING.match(page, start)
        if not opening:
            yield "<", "", ""
            at = start + 1
            continue
        close, tag, comment = opening.groups()
        if not tag:
            end = page.find("-->" if comment else ">", opening.end())
            if end < 0:
                return
            at = end + (3 if comment else 1)
            continue
        rest = TAG_REST.match(page, opening.end()) if quotes else None
        # After a quote that is never closed, tags end at the next bracket for the rest of the page.
        quotes = rest is not None
        at = rest.end() if rest else page.find(">", opening.end()) + 1
        if not at:
            return
        tag, attributes = tag.lower(), page[opening.end():at - 1]
        yield close, tag, attributes
        if tag in HIDDEN and not close and not (tag == "svg" and attributes.endswith("/")):
            end = HIDDEN[tag].search(page, at)
            if not end:
                return
            yield "/", tag, ""
            at = end.end()


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag, and words of its class, id and role with a dot in front. Those of the whole page say nothing."""
    if not attributes or tag in ("html", "body"):
        return (tag,)
    names = [a or b or c for key, a, b, c in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role")]
    words = [re.findall(r"[a-z]+", name) for name in " ".join(names).lower().split()]
    return (tag, *("." + w for name in words if name and name[0] not in STATE_WORDS for w in name))


def blocks(page: str | None) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, path, characters in links) of each block, in page order.

    A block is the text between two block-level tags; line breaks inside it are white space. The path
    holds the open tags with their names.
    """
    out, stack, is_open, parts, linked, path = [], [], Counter(), [], 0, None

    def close():
        nonlocal parts, linked, path
        text = " ".join("".join(parts).split())
        if text:
            out.append((text, path, linked))
        parts, linked, path = [], 0, None

    def leave(at: int):
        is_open.subtract(name for name, _ in stack[at:])
        del stack[at:]

    for first, tag, attributes in tokens(page or ""):
        if not tag:
            text = html.unescape(first)
            if path is None and not text.isspace():
                levels = stack if len(stack) <= OUTER + INNER else stack[:OUTER] + stack[-INNER:]
                path = tuple(word for _, words in levels for word in words)
            linked += len(text) if is_open["a"] else 0
            parts.append(text)
            continue
        if tag in SPACE:
            parts.append(" ")
        elif tag not in INLINE:
            close()
        if first:
            if is_open[tag]:
                leave(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in REPEATS and is_open[tag]:
                at = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE)
                if stack[at][0] == tag:
                    leave(at)
            stack.append((tag, _names(tag, attributes)))
            is_open[tag] += 1
    close()
    return out
