"""Split possibly malformed HTML into leaf text blocks with ancestor and text features."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

# Block-level tags that end a text block, tags whose content is never rendered as text, and the
# open elements that certain start tags implicitly close.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?|!(?=--).*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$)|display\s*:\s*none|aria-hidden=["']?true""", re.I
)
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element spanning the leaf blocks in the range [``first``, ``end``)."""

    tag: str
    attributes: str
    parent: "_Element | None"
    first: int
    end: int = 0
    inherited: frozenset = frozenset()
    # Levels from the headline up to the lowest common ancestor, then down to this element.
    up: int = 4
    down: int = 0

    def level(self) -> int:
        """Return 0 if the parent is only a wrapper spanning the same leaf blocks, otherwise 1."""
        return int((self.first, self.end) != (self.parent.first, self.parent.end))


@dataclass(frozen=True)
class Blocks:
    """A page's leaf blocks in order: text, features and transition type from the previous block."""

    texts: list[str]
    features: list[list[str]]
    joints: list[str]


def _normalise_whitespace(text: str) -> str:
    if "&" in text:
        # Truncate numeric character references to stay within Python's integer parsing limit.
        # Eight digits already exceed the Unicode range.
        text = unescape(_LONG_NUMBER.sub(r"&#\1", text))
    return " ".join(text.split())


def _find_hidden_element_ends(
    tags: list[str], attributes: list[str | None]
) -> dict[int, tuple[int, bool]]:
    """Map each non-rendered element's start index to (end index, whether explicitly closed).

    An end tag implicitly closes any descendants that are still open.
    """
    ends, stack, open_counts = {}, [], Counter()
    if _NON_RENDERED_TAGS.isdisjoint(tags):
        return ends
    for idx, tag in enumerate(tags):
        if tag.startswith("/"):
            name, closed_tag = tag[1:], None
            while open_counts[name] and closed_tag != name:
                start = stack.pop()
                closed_tag = tags[start]
                open_counts[closed_tag] -= 1
                if closed_tag in _NON_RENDERED_TAGS:
                    ends[start] = idx, closed_tag == name
        elif tag and tag not in _VOID_TAGS:
            if tag in _NON_RENDERED_TAGS:
                if attributes[idx].endswith("/"):
                    continue
                ends[idx] = len(tags), False
            stack.append(idx)
            open_counts[tag] += 1
    return ends


def _iter_visible_markup(html: str) -> Iterator[tuple]:
    """Yield (raw tag, raw text, tag, attributes, trailing text), skipping non-rendered elements.

    An unclosed non-rendered element ends with its enclosing element or at the next block tag, so a
    missing end tag cannot hide the article.
    """
    parts = [None] * 4 + _MARKUP.split(html)
    tags = parts[2::5] = [tag.lower() if tag else "" for tag in parts[2::5]]
    ends = _find_hidden_element_ends(tags, parts[3::5])
    closed_end = unclosed_end = 0
    for idx, token in enumerate(zip(*[iter(parts)] * 5)):
        if idx < closed_end:
            continue
        if idx in ends:
            end, is_closed = ends[idx]
            if is_closed:
                closed_end = end
            else:
                unclosed_end = max(unclosed_end, end)
        elif idx >= unclosed_end or tags[idx].lstrip("/") in _BLOCK_TAGS:
            unclosed_end = 0
            yield token


def _parse(html: str) -> tuple[list[tuple[str, float, _Element]], list[_Element], str]:
    """Return the leaves as (text, link density, element), all elements in order, and the title."""
    stack = [_Element("", "", None, 0)]
    elements, leaves, title = stack[:], [], ""
    open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
    text_buffer, link_chars, link_depth = [], 0, 0

    def flush() -> None:
        nonlocal link_chars
        raw = "".join(text_buffer)
        if text := _normalise_whitespace(raw):
            leaves.append((text, link_chars / len(raw), stack[-1]))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal link_depth
        element = stack.pop()
        element.end = len(leaves)
        open_counts[element.tag] -= 1
        if link_depth > len(stack):
            link_depth = 0
        return element.tag

    for raw_tag, raw_text, tag, attributes, text in _iter_visible_markup(html):
        name = tag.lstrip("/")
        if name in _BLOCK_TAGS:
            if text_buffer:
                flush()
            if tag != name:
                while open_counts[name] and close_element() != name:
                    pass
            else:
                while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                if tag != "hr":
                    stack.append(_Element(tag, attributes, stack[-1], len(leaves)))
                    elements.append(stack[-1])
                    open_counts[tag] += 1
        elif name == "a":
            link_depth = len(stack) if "href" in attributes.lower() else 0
        elif name == "br":
            text_buffer.append(" ")
        elif raw_tag and not title and raw_tag.lower() == "title":
            title = _normalise_whitespace(raw_text)
        if text:
            text_buffer.append(text)
            link_chars += len(text) if link_depth else 0
    flush()
    for element in stack:
        element.end = len(leaves)
    return leaves, elements, title


@lru_cache(4096)
def _element_features(tag: str, attributes: str, prefix: str) -> frozenset:
    """Return features for the tag, hidden state and word stems in class, id, role and itemprop."""
    words = _NAME_PART.findall(" ".join(_NAMING_ATTRIBUTE.findall(attributes)))
    stems = [f".{word.lower().removesuffix('s')[:6]}" for word in words]
    features = [tag, *stems, *([".hidden"] if _HIDDEN.search(attributes) else [])]
    return frozenset(prefix + feature for feature in features)


def _find_headline(leaves: list[tuple], title: str) -> int | None:
    """Return the index of the best heading matching the title, or else of the longest ``h1``."""
    candidates = [
        (
            bool(title) and (text in title or title in text),
            element.tag == "h1",
            len(text),
            -idx,
        )
        for idx, (text, _, element) in enumerate(leaves)
        if element.tag in ("h1", "h2")
    ]
    best = max(candidates, default=(False, False))
    return -best[3] if any(best[:2]) else None


def _transition_type(previous: _Element | None, element: _Element) -> str:
    if previous is None or previous.parent is not element.parent:
        return "apart"
    same_markup = (previous.tag, previous.attributes) == (
        element.tag,
        element.attributes,
    )
    return "twins" if same_markup else "siblings"


def extract_page_blocks(
    html: str | None, vocabulary: frozenset | None = None
) -> Blocks:
    """Extract a page's leaf blocks, restricting ancestor features to ``vocabulary`` if given."""
    leaves, elements, title = _parse(html or "")
    headline_idx = _find_headline(leaves, title)
    prose_cumsum = [
        0.0,
        *accumulate(len(text) * (1 - link_density) for text, link_density, _ in leaves),
    ]

    def prose_fraction(element: _Element) -> float:
        return (prose_cumsum[element.end] - prose_cumsum[element.first]) / (
            prose_cumsum[-1] or 1
        )

    headline_ancestors, levels_up = set(), 0
    element = elements[0] if headline_idx is None else leaves[headline_idx][2]
    while element.parent:
        headline_ancestors.add(element)
        element.up, levels_up, element = (
            levels_up,
            levels_up + element.level(),
            element.parent,
        )
    for element in elements[1:]:
        # A class such as "with-sidebar" has a different meaning when its element wraps the article.
        prefix = (
            "around "
            if element in headline_ancestors and prose_fraction(element) > 0.5
            else "in "
        )
        own_features = _element_features(element.tag, element.attributes, prefix)
        own_features = own_features if vocabulary is None else own_features & vocabulary
        inherited = element.parent.inherited
        element.inherited = (
            inherited if own_features <= inherited else inherited | own_features
        )
        if element not in headline_ancestors:
            element.up, element.down = element.parent.up, element.parent.down + 1

    # Without a headline, fall back to the elements that contain most of the non-link text.
    containers = headline_ancestors or {e for e in elements if prose_fraction(e) > 0.5}
    landmarks = [
        e for e in elements if e.tag in ("article", "main") and e in containers
    ][-1:]
    features = []
    transitions = []
    previous = None
    run_start = 0
    for idx, (text, link_density, element) in enumerate(leaves):
        transitions.append(_transition_type(previous, element))
        # A long article extends to the bottom of the page, so consecutive siblings with identical
        # markup all use the page position of the first block in their run.
        if transitions[-1] != "twins":
            run_start = idx
        parent = element.parent or element
        headline_side = (
            "no"
            if headline_idx is None
            else (idx > headline_idx) - (idx < headline_idx)
        )
        block_features = [
            "any",
            f"tag {element.tag}",
            f"length {min(len(text).bit_length(), 10)}",
            f"links {round(3 * link_density)}",
            f"stop {text[-1] in '.!?。'}",
            f"headline {headline_side} {min(element.up, 3)}",
            f"path {headline_side} {min(element.up, 3)} {min(element.down, 3)}",
            f"siblings {round(4 * prose_fraction(parent))} {parent.tag in ('', 'body')}",
            f"page {5 * run_start // len(leaves)}",
            *(f"inside {e.tag} {e.first <= idx < e.end}" for e in landmarks),
            *element.inherited,
        ]
        features.append(
            [*block_features, "copyright"] if "©" in text else block_features
        )
        previous = element
    return Blocks([text for text, _, _ in leaves], features, transitions)
