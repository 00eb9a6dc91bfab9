"""Extract the visible text, title, meta tags and links from an HTML page in linear time."""

import html
import re
from typing import NamedTuple

# Elements that begin or end a line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    head header hr li main nav ol option p pre section table td th tr ul""".split()
)
# Closing-tag patterns for elements whose content is not rendered.
_HIDDEN_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\s*+>|\Z", re.IGNORECASE)
    for name in ("script", "style", "template", "title")
}
# Elements whose content follows XML parsing rules even in HTML.
_FOREIGN_TAGS = ("svg", "math")
# Unclosed markup matches to the end of the page, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | !--.*?(?:-->|\Z)
      | !\[CDATA\[(.*?)(?:\]\]>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,}")


class Page(NamedTuple):
    title: str | None
    text: str
    metas: list[dict[str, str]]
    links: list[str]


def _unescape(text: str) -> str:
    """Decode HTML entities, treating overlong numeric ones as invalid to avoid Python's integer digit limit."""
    return (
        html.unescape(_OVERLONG_ENTITY_PATTERN.sub("&#0", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _unescape(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _collapse_whitespace(text: str) -> str:
    # Space is the only printable whitespace character, so most lines can skip the split.
    return (
        text.strip()
        if "  " not in text and text.isprintable()
        else " ".join(text.split())
    )


def _build_line(parts: list[str], preformatted: bool) -> str:
    text = "".join(parts)
    return (
        text.replace("\r\n", "\n").strip("\n")
        if preformatted and not text.isspace()
        else _collapse_whitespace(text)
    )


def parse_page(markup: str, xml: bool = False) -> Page:
    """Parse a page into one line per text block, title first. Drop scripts, styles and comments; keep links as is.

    ``pre`` keeps its line breaks and indentation. As in browsers, self-closing tags and CDATA sections are only
    recognized inside SVG and MathML, or anywhere if ``xml`` is set. The title is only read from the head.
    """
    markup = markup.replace("\0", "\N{REPLACEMENT CHARACTER}")
    title = None
    lines = []
    parts = []
    metas = []
    links = []
    pos = 0
    foreign_depth = 0
    pre_depth = 0
    in_body = False
    while match := _MARKUP_PATTERN.search(markup, pos):
        if match.start() > pos:
            parts.append(_unescape(markup[pos : match.start()]))
        pos, (closing, tag, attrs, cdata) = match.end(), match.groups()
        if not tag:
            parts.append(cdata if cdata and (xml or foreign_depth) else "")
            continue
        name = tag.lower()
        depth_delta = (
            -1
            if closing
            else (
                0
                if (xml or foreign_depth or name in _FOREIGN_TAGS)
                and attrs.endswith("/")
                else 1
            )
        )
        if name == "br" and pre_depth:
            parts.append("\n")
        elif name in _BLOCK_TAGS:
            lines.append(parts and _build_line(parts, pre_depth > 0))
            parts, in_body = [], in_body or name != "head"
            pre_depth = max(pre_depth + depth_delta * (name == "pre"), 0)
        elif name in _FOREIGN_TAGS:
            foreign_depth = max(foreign_depth + depth_delta, 0)
        elif name in _HIDDEN_TAG_END_PATTERNS and depth_delta > 0:
            end_match = _HIDDEN_TAG_END_PATTERNS[name].search(markup, pos)
            if name == "title" and title is None and not foreign_depth and not in_body:
                title = _collapse_whitespace(_unescape(markup[pos : end_match.start()]))
            pos = end_match.end()
        elif name == "meta" and not closing:
            metas.append(_parse_attributes(attrs))
        elif (
            name == "a"
            and not closing
            and (link := _parse_attributes(attrs).get("href")) is not None
        ):
            links.append(link)
    lines.append(_build_line([*parts, _unescape(markup[pos:])], pre_depth > 0))
    return Page(title, "\n".join(filter(None, [title, *lines])), metas, links)
