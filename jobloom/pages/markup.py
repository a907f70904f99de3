"""Extract elements from an HTML page, the only parsing step that Spark's built-in functions cannot handle.

Matching nested tags requires a stack, so regular expressions alone are not enough. This module returns the text
and attributes of the requested elements and leaves their interpretation to column expressions. It depends only on
the standard library and is shipped to the executors with the job.
"""

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from typing import NamedTuple

INLINE_TAGS = frozenset("a b i em span strong".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each start tag to the open elements it implicitly closes.
IMPLIED_ENDS = {
    "a": {"a"},
    "p": {"p"},
    "li": {"p", "li"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "body": {"head"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_COMPLETE_ENTITY = re.compile(r"&#?\w+;")
_SELECTOR_STEP = re.compile(
    r"(\w*)(?:\.([\w-]+)|#([\w-]+)|\[([\w-]+)(?:([*^]?)='?(.*?)'?)?\])?"
)
_BREAK = "\ud800"  # Line break sentinel: a lone surrogate cannot occur in decoded text.


class Pick(NamedTuple):
    """Specification of the elements to extract from a page. Build one with ``first`` or ``select_all``."""

    selectors: tuple[str, ...]
    only_first: bool
    text: bool = True
    attribute: str | None = None
    after: str | None = None
    inside: dict[str, "Pick"] = {}


def first(*selectors: str, **options) -> Pick:
    """Build a ``Pick`` for the first match of each selector, in selector order.

    A selector is a chain of descendants, each a tag with at most one of ``.class``, ``#id``, ``[name]``,
    ``[name=value]``, ``[name^=prefix]`` and ``[name*=substring]``.

    Options: ``attribute`` names the attribute to extract, ``text=False`` skips text extraction, ``after`` starts
    the search at the end of another selector's first match, and ``inside`` defines nested picks for each element.
    """
    return Pick(selectors, True, **options)


def select_all(selector: str, **options) -> Pick:
    """Build a ``Pick`` for all matches of the selector, in document order. See ``first`` for the options."""
    return Pick((selector,), False, **options)


class ParsedPage:
    """A tokenized HTML page. Elements are identified by their start tag index, which ``ends`` maps to the end index."""

    def __init__(self, source: str):
        tokens = _MARKUP.split("<html>" + source)
        tags = [tag and tag.lower() for tag in tokens[3::5]]
        self.attribute_sources = tokens[4::5]
        self.texts = [
            (_BREAK if tag and tag not in INLINE_TAGS else "")
            + (html.unescape(text) if "&" in text else text)
            for tag, text in zip(tags, tokens[5::5])
        ]
        self.ends: dict[int, int] = {}
        self.by_tag = defaultdict(list)
        self.selections: dict[str, list[int]] = {}
        self._nest(tags, tokens[2::5])
        if not self.by_tag["body"]:
            start = self.ends[self.by_tag["head"][0]] if self.by_tag["head"] else 0
            self.by_tag["body"], self.ends[start] = [start], len(tags)
            self.attribute_sources.append("")

    def _nest(self, tags: list[str | None], end_markers: list[str | None]) -> None:
        """Pair start and end tags. Unmatched end tags are ignored; matched ones also close any open descendants."""
        stack = []
        open_count = defaultdict(int)
        ends = self.ends
        for index, (tag, is_end) in enumerate(zip(tags, end_markers)):
            if is_end:
                closed_tag = None
                while closed_tag != tag and open_count[tag]:
                    closed_tag, start = stack.pop()
                    ends[start] = index
                    open_count[closed_tag] -= 1
            elif tag:
                while (
                    tag in IMPLIED_ENDS and stack and stack[-1][0] in IMPLIED_ENDS[tag]
                ):
                    closed_tag, start = stack.pop()
                    ends[start] = index
                    open_count[closed_tag] -= 1
                self.by_tag[tag].append(index)
                if tag in VOID_TAGS:
                    ends[index] = index
                else:
                    ends[index] = len(tags)
                    stack.append((tag, index))
                    open_count[tag] += 1

    def attribute(self, element: int, name: str) -> str | None:
        """Return the value of the element's first attribute called ``name``, with HTML entities decoded."""
        for (
            attribute_name,
            double_quoted,
            single_quoted,
            unquoted,
        ) in _ATTRIBUTE.findall(self.attribute_sources[element]):
            if attribute_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _COMPLETE_ENTITY.sub(lambda entity: html.unescape(entity[0]), value)
                    if "&" in value
                    else value
                )
        return None

    def lines(self, element: int) -> str | None:
        """Return the element's non-empty lines with whitespace collapsed, joined by newlines."""
        lines = "".join(self.texts[element : self.ends[element]]).split(_BREAK)
        return (
            "\n".join([" ".join(words) for words in map(str.split, lines) if words])
            or None
        )

    def select(self, selector: str) -> list[int]:
        """Return the elements matching the selector, in document order."""
        if selector not in self.selections:
            ancestor_selector, _, step = selector.rpartition(" ")
            matches = self._matching(*_SELECTOR_STEP.fullmatch(step).groups())
            self.selections[selector] = (
                self._within(self.select(ancestor_selector), matches)
                if ancestor_selector
                else matches
            )
        return self.selections[selector]

    def _within(self, ancestors: list[int], elements: list[int]) -> list[int]:
        descendants, last_end = [], 0
        for ancestor in ancestors:
            if ancestor >= last_end:
                last_end = self.ends[ancestor]
                descendants += _between(elements, ancestor, last_end)
        return descendants

    def _matching(
        self, tag, class_name, element_id, name, operator, expected
    ) -> list[int]:
        candidates = self.by_tag[tag] if tag else list(self.ends)
        name = "class" if class_name else "id" if element_id else name
        if not name:
            return candidates
        expected = class_name or element_id or expected

        def is_match(value: str | None) -> bool:
            if value is None or expected is None:
                return value is not None
            if class_name:
                return class_name in value.split()
            if operator == "^":
                return value.startswith(expected)
            return expected in value if operator == "*" else expected == value

        # Only parse attributes whose raw text contains the expected value or an entity that could encode it.
        raw_attrs = self.attribute_sources
        substring = expected or ""
        prefiltered = [
            element
            for element in candidates
            if substring in raw_attrs[element] or "&" in raw_attrs[element]
        ]
        return [
            element
            for element in prefiltered
            if is_match(self.attribute(element, name))
        ]

    def take(self, pick: Pick, scope: int | None = None) -> list[dict]:
        """Extract the elements matching ``pick`` from the page, or from within the ``scope`` element if given."""
        start, end = (
            (-1, len(self.texts)) if scope is None else (scope, self.ends[scope])
        )
        if pick.after:
            start = next(
                (
                    self.ends[preceding]
                    for preceding in _between(self.select(pick.after), start, end)
                ),
                end,
            )
            start -= 1
        records = []
        for selector in pick.selectors:
            for element in _between(self.select(selector), start, end)[
                : 1 if pick.only_first else None
            ]:
                record = {
                    name: self.take(child, element)
                    for name, child in pick.inside.items()
                }
                record["lines"] = self.lines(element) if pick.text else None
                record["attribute"] = pick.attribute and self.attribute(
                    element, pick.attribute
                )
                records.append(record)
        return records


def _between(elements: list[int], start: int, end: int) -> list[int]:
    return elements[bisect_right(elements, start) : bisect_left(elements, end)]


def pick_elements(
    source: bytes | None, picks: dict[str, Pick]
) -> dict[str, list[dict]]:
    """Extract the elements for each named pick. An unparseable page yields an empty dict instead of failing the job."""
    if not source or not picks:
        return {}
    try:
        page = ParsedPage(source.decode("utf-8", "replace"))
    except ValueError:
        return {}
    return {name: page.take(pick) for name, pick in picks.items()}
