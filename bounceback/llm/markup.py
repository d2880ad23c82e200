"""Parse possibly malformed HTML into the tokens used for template inference.

A token identifies a block element or text block together with its path, the names of its ancestor elements.
Identical markup in different parts of a page therefore produces different tokens.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

from xxhash import xxh64_intdigest

# Token kinds: text, page or article title, body text element, container without and with a class or id, and
# container marked as the main content or as an article.
TEXT, HEADLINE, FLOW, BOX, NAMED_BOX, MAIN, ARTICLE = range(7)

# HTML tags grouped by parsing behavior.
_CONTAINER_TAGS = {
    "body",
    "center",
    "div",
    "form",
    "html",
    "table",
    "tbody",
    "td",
    "tr",
}
_BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "footer",
    "form",
    "head",
    "header",
    "menu",
    "nav",
    "title",
}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend "
        "li main ol p pre section summary tfoot th thead ul".split()
    )
)
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = set(
    "audio button canvas label noscript object select svg template video".split()
)
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_ROW_GROUPS = {"table", "tbody", "tfoot", "thead"}
_PARENTS_IN_TABLE = {
    "tr": _ROW_GROUPS,
    "td": _ROW_GROUPS | {"tr"},
    "th": _ROW_GROUPS | {"tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate or as article content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "post", "section", "story"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)-\S*|([A-Z]?[a-z]+|[A-Z]+)")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """A token occurrence, with subtree counts of non-link (`prose`) and link (`linked`) characters and of `blocks`."""

    token: int
    kind: int
    parent: int
    depth: int
    tag: str = ""
    is_furniture: bool = False
    text: str = ""
    prose: int = 0
    linked: int = 0
    blocks: int = 0


def _classify_element(
    tag: str, raw_attrs: str, in_article: bool
) -> tuple[str, int, bool]:
    """Return an element's name (stable across pages), its kind, and whether its markup flags it as boilerplate."""
    name, words, role, hidden = "", set(), tag, False
    if raw_attrs and (tag != "a" or raw_attrs.count("=") > 1):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = (
            ""
            if tag in ("html", "body")
            else " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        name = re.sub(r"[0-9]+|\s.*", "", names.strip(), flags=re.DOTALL)
        words = set(map(str.lower, _NAME_WORD.findall(names)))
        role = attrs.get("role", tag)
        hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article or words & _ARTICLE_WORDS:
        boilerplate_hints.discard("header")
    kind = (
        NAMED_BOX
        if name and (tag in _CONTAINER_TAGS or tag == "section")
        else BOX if tag in _CONTAINER_TAGS else FLOW
    )
    return (
        f"{tag}.{name}",
        {"article": ARTICLE, "main": MAIN}.get(role, kind),
        hidden or bool(boilerplate_hints),
    )


class _PageParser:
    """Builds nodes from a stack of open elements, implicitly closing those whose end tags are optional in HTML."""

    def __init__(self):
        self.nodes = [Node(0, BOX, 0, 0)]
        # One entry per open element: (tag, enclosing block index, is inside a link, text is suppressed).
        self._open = [("", 0, False, False)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces, self._linked = [], 0

    def add_text(self, text: str) -> None:
        _, _, in_link, suppressed = self._open[-1]
        if not suppressed:
            self._pieces.append(
                html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked += len(self._pieces[-1].strip()) if in_link else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            kind = HEADLINE if self._block().tag in ("h1", "title") else TEXT
            link_chars = min(self._linked, len(text)) if kind == TEXT else 0
            self._add(
                f" {text}", kind, "", False, text, len(text) - link_chars, link_chars, 1
            )
        self._pieces, self._linked = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.end_block()
            while not self._may_hold(parent_tag := self._block().tag, tag):
                self.end(parent_tag)
        elif tag in _VOID_TAGS or (tag != "a" and raw_attrs.endswith("/")):
            return
        name, kind, is_boilerplate = _classify_element(
            tag, raw_attrs, self._open_tags["article"] + self._open_tags["main"] > 0
        )
        _, block, in_link, suppressed = self._open[-1]
        if is_block:
            if kind == BOX:
                # Distinguish unnamed containers by their position among unnamed siblings with the same tag.
                self._siblings[block, name] += 1
                name += str(self._siblings[block, name])
            block = self._add(name, kind, tag, is_boilerplate)
        else:
            suppressed = suppressed or is_boilerplate or tag in _CONTROL_TAGS
        self._open.append(
            (
                tag,
                block,
                in_link or (tag == "a" and "href" in raw_attrs.lower()),
                suppressed,
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif self._open[-1][0] in _BLOCK_TAGS and tag not in _CONTROL_TAGS:
            return
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop()[0]] -= 1

    def _may_hold(self, parent_tag: str, child_tag: str) -> bool:
        if child_tag in _PARENTS_IN_TABLE and self._open_tags["table"]:
            return parent_tag in _PARENTS_IN_TABLE[child_tag]
        if parent_tag == "head":
            return child_tag == "title"
        return parent_tag not in (
            "p",
            "title",
        ) and parent_tag not in _IMPLIED_END_TAGS.get(child_tag, ())

    def _block(self) -> Node:
        return self.nodes[self._open[-1][1]]

    def _add(self, name: str, kind: int, *node_fields) -> int:
        parent = self._block()
        token = xxh64_intdigest(name.encode(), parent.token) >> 1
        self.nodes.append(
            Node(token, kind, self._open[-1][1], parent.depth + 1, *node_fields)
        )
        return len(self.nodes) - 1


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants and roll up the counts of the remaining nodes.

    A container that wraps a title and most of the page's text is not treated as boilerplate.
    """
    prose = [node.prose for node in nodes]
    has_title = [node.kind == MAIN or node.tag == "h1" for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        prose[nodes[index].parent] += prose[index]
        has_title[nodes[index].parent] |= has_title[index]
    for index, node in enumerate(nodes):
        is_wrapper = (
            has_title[index] and node.kind > FLOW and 2 * prose[index] > prose[0]
        )
        node.is_furniture = nodes[node.parent].is_furniture or (
            node.is_furniture and not is_wrapper
        )
    for node in nodes[:0:-1]:
        if node.is_furniture:
            node.prose = node.linked = node.blocks = 0
        else:
            parent = nodes[node.parent]
            parent.prose += node.prose
            parent.linked += node.linked
            parent.blocks += node.blocks


def parse_page(page: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root. Scripts, styles and comments are skipped."""
    parser, position = _PageParser(), 0
    page = page.removeprefix("\ufeff")
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if (tag := (match[3] or "").lower()) in _BREAK_TAGS:
            parser.end_block()
        elif match[2]:
            parser.end(tag)
        elif tag:
            parser.start(tag, match[4])
    parser.add_text(page[position:])
    parser.end_block()
    _propagate_boilerplate(parser.nodes)
    return parser.nodes
