"""A small tree of an HTML page's elements, and the alignment of two such trees."""

from __future__ import annotations

import html
import re

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|iframe|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Names lose their digits, so that blocks numbered by page, as in postid-17, are alike on all pages.
NO_DIGITS = {ord(digit): None for digit in "0123456789"}

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow inside a line of text; all others start a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Blocks that an open element of the given name ends at.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
#: Levels down to which two trees are aligned; pages may be deeper.
ALIGNED_LEVELS = 256
#: An end tag or a new item looks for its element no further up than these.
SCOPES = frozenset("article aside body div footer header html main nav ol section table td th ul".split())


class Block:
    """A block element: its tag, its names from class, id and role, and its texts and blocks in page order."""

    __slots__ = ("tag", "names", "parts")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.parts = tag, names, []

    def blocks(self) -> list[Block]:
        return [part for part in self.parts if isinstance(part, Block)]

    def own_text(self) -> str:
        """The text directly in this block, white space turned into single spaces."""
        return " ".join(" ".join(part for part in self.parts if isinstance(part, str)).split())


def _close(path: list[Block], tags: set[str] | frozenset[str]) -> None:
    """Ends the innermost open element of one of these tags, unless a scope lies between."""
    for depth in range(len(path) - 1, 0, -1):
        if path[depth].tag in tags:
            del path[depth:]
            return
        if path[depth].tag in SCOPES:
            return


def parse_page(source: str) -> Block:
    """The page's blocks, with character references decoded; scripts, styles, comments and the title are left out."""
    path = [Block("root")]
    for token in TOKEN.finditer(source):
        tag = token[3]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                text = html.unescape(text) if "&" in text else text
                path[-1].parts.append(text)
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                path[-1].parts.append(" ")
            continue
        if token[2]:
            if tag in SCOPES:
                for depth in range(len(path) - 1, 0, -1):
                    if path[depth].tag == tag:
                        del path[depth:]
                        break
            else:
                _close(path, {tag})
            continue
        if tag in ENDS:
            _close(path, ENDS[tag])
        elif tag in ENDS_PARAGRAPH:
            _close(path, {"p"})
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])).lower().translate(NO_DIGITS) if token[4] else ""
        block = Block(tag, names)
        path[-1].parts.append(block)
        if tag not in VOID:
            path.append(block)
    return path[0]


def _same_leaf(a: Block, b: Block) -> bool:
    """Whether two blocks without inner blocks match; a best matching can always pair those at the ends of two lists."""
    return a.tag == b.tag and a.names == b.names and not a.blocks() and not b.blocks()


def _weight(a: Block, b: Block, known: dict, level: int) -> tuple[int, list[tuple[Block, Block]]]:
    """Size of the largest top-down matching of two subtrees, and the pairs of children in it."""
    if a.tag != b.tag or a.names != b.names:
        return 0, []
    key = id(a), id(b)
    if key in known:
        return known[key]
    if level == ALIGNED_LEVELS:
        return 1, []
    left, right = a.blocks(), b.blocks()
    start = 0
    while start < min(len(left), len(right)) and _same_leaf(left[start], right[start]):
        start += 1
    end = 0
    while end < min(len(left), len(right)) - start and _same_leaf(left[-1 - end], right[-1 - end]):
        end += 1
    pairs = [*zip(left[:start], right[:start], strict=True), *zip(left[len(left) - end :], right[len(right) - end :], strict=True)]
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)] if left and right else [[0]]
    for i, x in enumerate(left if right else ()):
        row, above = best[i + 1], best[i]
        for j, y in enumerate(right):
            row[j + 1] = max(above[j + 1], row[j], above[j] + _weight(x, y, known, level + 1)[0])
    weight = 1 + len(pairs) + best[-1][-1]
    i, j = (len(left), len(right)) if left and right else (0, 0)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    known[key] = weight, pairs
    return known[key]


def match_trees(model: Block, page: Block) -> list[tuple[Block, Block]]:
    """Simple tree matching: pairs of blocks of the model and the page, each in one pair at most, in no set order."""
    known: dict = {}
    pairs, todo = [], [(model, page, 0)]
    while todo:
        first, second, level = todo.pop()
        pairs.append((first, second))
        todo += [(*pair, level + 1) for pair in _weight(first, second, known, level)[1]]
    return pairs


def numbered(tree: Block) -> dict[int, int]:
    """Each block's place in page order, by its identity."""
    places, todo = {}, [tree]
    while todo:
        block = todo.pop()
        places[id(block)] = len(places)
        todo += reversed(block.blocks())
    return places
