"""Parse a web page into a tree of its visible content, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard that are relevant to text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"ul", "ol", "menu"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"p", "blockquote", "dl", "figure", "hr", "pre", "table"}
)
BLOCK_TAGS = (
    SPACED_BLOCK_TAGS
    | TABLE_PART_TAGS
    | set(
        "address article aside center dd details dialog div dt fieldset figcaption".split()
    )
    | set("footer form header hgroup legend li main nav section summary".split())
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title "
    "video".split()
)

_SCOPE_TAGS = CELL_TAGS | {"table", "caption", "button", "object", "template"}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, {"table"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS)),
}

# As in browsers, elements nested deeper than this are flattened into an ancestor.
MAX_DEPTH = 128

_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)"
)


@dataclass
class Element:
    """An HTML element whose children are text nodes and nested elements."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)
    shows_text: bool = True


def parse_page(html: str) -> tuple[Element, str]:
    """Parse HTML and return the tree of visible content and the page title."""
    builder = _TreeBuilder()
    builder.feed(re.sub(r"\r\n?", "\n", html.replace("\0", "")).removeprefix("\ufeff"))
    builder.close()
    title_nodes = builder.title.children if builder.title else []
    return builder.root, " ".join(
        "".join(node for node in title_nodes if isinstance(node, str)).split()
    )


class _TreeBuilder(HTMLParser):
    """Builds the element tree. Hidden elements are tracked on the stack but never attached."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Element("body")
        self.title: Element | None = None
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._find({"table"})
        ):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, _SCOPE_TAGS)
        while tag in _IMPLICIT_CLOSE_RULES and self._end(*_IMPLICIT_CLOSE_RULES[tag]):
            pass
        if tag in CELL_TAGS and not self._find({"tr"}, {"table"}):
            self._begin("tr", {})
        self._begin(tag, {name: value or "" for name, value in reversed(attrs)})

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in TABLE_PART_TAGS or tag == "table":
            self._end({tag}, {"table"})
        elif tag in NON_RENDERED_TAGS:
            self._end({tag}, set())
        else:
            was_open = self._end(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
            )
            if not was_open and tag in ("p", "br"):
                self.handle_starttag(tag, [])
                self._end({tag}, _SCOPE_TAGS)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.shows_text and not _is_collapsed(parent):
            parent.children.append(data)

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        style = dict(
            _CSS_DECLARATION_PATTERN.findall(attributes.get("style", "").lower())
        )
        visibility = {"visible": True, "hidden": False, "collapse": False}
        shows_text = visibility.get(style.get("visibility"), parent.shows_text)
        element = Element(tag, attributes, [], style, shows_text)
        if tag == "title" and self.title is None and not self._find({"svg"}):
            self.title = element
        if _is_displayed(element) and (tag == "summary" or not _is_collapsed(parent)):
            if len(self._open) < MAX_DEPTH or tag in VOID_TAGS:
                parent.children.append(element)
            else:
                parent.children.append(Element("div" if tag in BLOCK_TAGS else "span"))
                element.children = parent.children
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _find(self, tags: set[str], scope_tags: set[str] = frozenset()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope_tags) else 0

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _end(self, tags: set[str], scope_tags: set[str]) -> bool:
        if depth := self._find(tags, scope_tags):
            while len(self._open) > depth:
                element = self._open.pop()
                is_flattened = self._depths[element.tag].pop() >= MAX_DEPTH
                if is_flattened and element.tag in BLOCK_TAGS:
                    # The block was flattened into an ancestor but still needs its trailing line break.
                    element.children.append(Element("div"))
        return depth > 0


def _is_displayed(element: Element) -> bool:
    if element.tag in NON_RENDERED_TAGS:
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return not (is_closed_dialog or "hidden" in element.attributes)


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
