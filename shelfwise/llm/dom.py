"""Text blocks of a web page and the tree of elements that holds them."""

from __future__ import annotations

import re
from collections.abc import Generator
from enum import Enum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

#: Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements without content, which are never closed.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the main text if a page has them.
MAIN = frozenset(["article", "main"])
#: Elements, and words in an element's class, id or role, that mark what isn't main text.
ASIDE_TAGS = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object select svg template".split())
ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promotion related reply replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words at the end of a compound name that say how something is laid out and not what it is.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons container content group header inner item items left link links list panel posts "
    "right row section slot text title top unit wrap wrapper".split()
)
#: Elements that end an open element of the same kind.
_SELF_ENDING = frozenset("p li dt dd tr td th option".split())
_NEVER_ASIDE = frozenset(["html", "body", *MAIN])
#: Elements that a form around a whole page holds, and a form to fill in doesn't.
_PAGE_PARTS = frozenset(["article", "footer", "h1", "header", "nav"])

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|xmp|iframe|noembed|noframes)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^'\">]|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


class Block(NamedTuple):
    """A text and its ``path``: the elements around it, by tag and classes.

    ``!`` follows an element that names itself as something beside the main text.
    """

    path: tuple[str, ...]
    text: str


def _names_an_aside(word: str) -> bool:
    """Whether the part of a compound name that says what an element is stands for no main text."""
    named = re.split(r"[-_]+", word)
    while len(named) > 1 and named[-1] in LAYOUT_NAMES:
        named.pop()
    return named[-1] in ASIDE_NAMES - {"header"}


@lru_cache(maxsize=4096)
def _element(tag: str, rest: str) -> tuple[str, bool, bool]:
    """An element's name with its classes, and whether it marks something beside the main text.

    The first answer holds outside main text, the second inside: a page's header
    isn't main text, an article's is. Inside, a compound name has to name the element
    itself, as "cookie-notice" does and "share-price" doesn't.
    """
    names = [(kind.lower(), word) for kind, *values in _NAMES.findall(rest) for word in "".join(values).lower().split()]
    label = ".".join([tag, *(word for kind, word in names if kind == "class")])
    if tag in _NEVER_ASIDE:
        return label, False, False
    if tag == "header":
        return label, True, False
    # "has-sidebar" says something about an element, "sidebar-left" says what it is.
    words = [word for _, word in names if not re.match(r"(has|with|without|no)[-_]", word)]
    marks = {part for word in words for part in re.split(r"[-_]+", word)} & ASIDE_NAMES
    return label, tag in ASIDE_TAGS or bool(marks), tag in ASIDE_TAGS or any(map(_names_an_aside, words))


def text_blocks_of(page: str) -> list[Block]:
    """All blocks of text that a page shows, in page order.

    Character references are decoded, white space is one space. Missing end tags
    are filled in as browsers do for paragraphs, list items and table cells; a
    page that breaks off is read up to its end.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool, bool]] = []  # tag, label, inside a marked line part, inside main text
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(pieces).split()) if pieces else ""
        pieces.clear()
        if text:
            blocks.append(Block(tuple(label for tag, label, _, _ in stack if tag not in INLINE), text))

    def close(at: int) -> None:
        if any(entry[0] not in INLINE for entry in stack[at:]):
            end_block()
        del stack[at:]

    position = 0
    for found in _MARKUP.finditer(page):
        if found.start() > position and not (stack and stack[-1][2]):
            piece = page[position : found.start()]
            pieces.append(unescape(piece) if "&" in piece else piece)
        position = found.end()
        tag = found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if found["end"]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if at is not None:
                close(at)
            elif tag not in INLINE:
                end_block()
            continue
        label, *asides = _element(tag, found["rest"])
        inside = stack[-1] if stack else ("", "", False, False)
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif asides[inside[3]] and tag not in VOID:
                stack.append((tag, label, True, inside[3]))
            continue
        end_block()
        if tag == "body":
            stack.clear()
            inside = ("", "", False, False)
        elif stack:
            # An open paragraph ends before any block, an item before the next item of its list.
            last = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE), None)
            if last is not None and (stack[last][0] == "p" or tag in _SELF_ENDING and stack[last][0] == tag):
                del stack[last:]
                inside = stack[-1] if stack else ("", "", False, False)
        if tag not in VOID:
            stack.append((tag, f"{label}!" if asides[inside[3]] else label, False, inside[3] or tag in MAIN))
    if not (stack and stack[-1][2]):
        piece = page[position:]
        pieces.append(unescape(piece) if "&" in piece else piece)
    end_block()
    return blocks


class Tree(NamedTuple):
    """An element and the elements below it.

    ``number`` counts a page's elements in order, so a tree has the numbers up to
    ``number + size - 1``. Trees of one ``shape`` are equal.
    """

    label: str
    number: int
    size: int
    shape: int
    children: tuple[Tree, ...]


def tree_of(paths: list[tuple[str, ...]]) -> tuple[str, list[int]]:
    """The tree of elements around a page's blocks as text, and each block's element.

    Neighbours of one label are one element, so a list of any length looks the
    same. The text has a line per element: its depth and its label.
    """
    lines, places, last = ["0 "], [], []
    for path in paths:
        same = 0
        while same < min(len(path), len(last)) and last[same][0] == path[same]:
            same += 1
        del last[same:]
        for label in path[same:]:
            last.append((label, len(lines)))
            lines.append(f"{len(last)} {label}")
        places.append(last[-1][1] if last else 0)
    return "\n".join(lines), places


def _grow(lines: list[str], shapes: dict[tuple, int]) -> Tree:
    """The tree that :func:`tree_of` wrote; ``shapes`` numbers what was seen so far."""
    entries = [(int(depth), label) for depth, _, label in (line.partition(" ") for line in lines)]
    waiting: list[list[Tree]] = [[] for _ in range(max(depth for depth, _ in entries) + 2)]
    for number in range(len(entries) - 1, -1, -1):
        depth, label = entries[number]
        children = tuple(reversed(waiting[depth + 1]))
        shape = shapes.setdefault((label, *(child.shape for child in children)), len(shapes))
        waiting[depth].append(Tree(label, number, 1 + sum(child.size for child in children), shape, children))
        waiting[depth + 1].clear()
    return waiting[0][0]


class Part(Enum):
    MAIN = "inside an element that holds main text by its name"
    ASIDE = "inside an element that names itself as something else"
    OPEN = "neither"


def _judge(entries: list[tuple[int, str, bool]], frames: set[int]) -> tuple[Part, ...]:
    """What each element is if the names of ``frames`` say nothing about what they hold."""
    found: list[Part] = []
    above: list[Part] = []
    for number, (depth, tag, aside) in enumerate(entries):
        del above[depth:]
        part = above[-1] if above else Part.OPEN
        if aside and not (part is Part.OPEN and number in frames):
            part = Part.ASIDE
        elif part is Part.OPEN and tag in MAIN:
            part = Part.MAIN
        above.append(part)
        found.append(part)
    return tuple(found)


@lru_cache(maxsize=4096)
def parts(tree: str) -> tuple[Part, ...]:
    """What each element of a tree is by the names around it.

    A name from the aside list doesn't count on an element that frames the page's
    main text ("content-sidebar-wrap"): one that holds a ``main``, a form around a
    whole page, or, if no main text is found otherwise, one that holds both an
    ``article`` and a headline. Lists of comments or teasers have no headline.
    """
    entries: list[tuple[int, str, bool]] = []
    below: dict[int, set[str]] = {}  # the tags that an element with such a name holds
    above: list[int] = []
    for number, line in enumerate(tree.split("\n")):
        depth, _, label = line.partition(" ")
        aside, tag = label.endswith("!"), label.rstrip("!").partition(".")[0]
        del above[int(depth) :]
        for outer in above:
            if outer in below:
                below[outer].add(tag)
        if aside and (tag == "form" or tag not in ASIDE_TAGS and tag != "header"):
            below[number] = set()
        above.append(number)
        entries.append((int(depth), tag, aside))
    frames = {number for number, tags in below.items() if "main" in tags or entries[number][1] == "form" and tags & _PAGE_PARTS}
    found = _judge(entries, frames)
    if Part.MAIN not in found:
        frames |= {number for number, tags in below.items() if {"article", "h1"} <= tags}
        found = _judge(entries, frames)
    return found


#: Number of matched elements, and the matches: runs of elements as (left, right, length), or pairs of matches.
Match = tuple[int, tuple]


def _match(left: Tree, right: Tree) -> Generator[Generator, Match, Match]:
    """Simple tree matching: the largest set of pairs that keeps order and parents.

    Equal trees match as a whole, and equal children at both ends are taken off
    before the rest is compared. Yields the comparisons it needs the results of.
    """
    if left.label != right.label:
        return 0, ()
    if left.shape == right.shape:
        return left.size, (left.number, right.number, left.size)
    ones, others = left.children, right.children
    size, found = 1, (left.number, right.number, 1)
    start, end = 0, 0
    while start < min(len(ones), len(others)) and ones[start].shape == others[start].shape:
        start += 1
    while end < min(len(ones), len(others)) - start and ones[-1 - end].shape == others[-1 - end].shape:
        end += 1
    for one, other in [*zip(ones[:start], others), *zip(ones[len(ones) - end :], others[len(others) - end :])]:
        size, found = size + one.size, (found, (one.number, other.number, one.size))
    others = others[start : len(others) - end]
    row: list[Match] = [(0, ())] * (len(others) + 1)
    for child in ones[start : len(ones) - end] if others else ():
        above, row = row, [(0, ())]
        for place, other in enumerate(others):
            best = max(above[place + 1], row[place], key=lambda entry: entry[0])
            if child.label == other.label:
                more, pairs = yield _match(child, other)
                if above[place][0] + more > best[0]:
                    best = above[place][0] + more, (above[place][1], pairs)
            row.append(best)
    return size + row[-1][0], (found, row[-1][1])


@lru_cache(maxsize=4096)
def align(page: str, wrapper: str) -> dict[int, int]:
    """The wrapper's element for each element of a page that has one."""
    if page == wrapper:
        return {number: number for number in range(page.count("\n") + 1)}
    shapes: dict[tuple, int] = {}
    # Comparisons wait on a list and not on the interpreter's stack, so pages may be nested as deep as they like.
    open_, result = [_match(_grow(page.split("\n"), shapes), _grow(wrapper.split("\n"), shapes))], None
    while open_:
        try:
            open_.append(open_[-1].send(result))
            result = None
        except StopIteration as done:
            open_.pop()
            result = done.value
    found, waiting = {}, [result[1]]
    while waiting:
        entry = waiting.pop()
        if entry and isinstance(entry[0], int):
            found.update(zip(range(entry[0], entry[0] + entry[2]), range(entry[1], entry[1] + entry[2])))
        else:
            waiting.extend(entry)
    return found
