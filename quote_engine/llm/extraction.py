"""Extracts the main text of web pages with wrappers learned from pages of the same host.

One page of each layout of a host serves as the model. Every other page of the layout is aligned with it by simple tree
matching. Blocks of the model whose text stays the same on most pages are the template; the slots whose text varies are
content. What a page itself marks as navigation, advert, form, notice or reader comment is left out as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.page_tree import Block, match_trees, numbered, parse_page
from quote_engine.session import stored

#: A model's block is template when pages of at least so many other main texts have it, this share of them with its text.
MIN_PAGES = 5
SAME_SHARE = 0.8
#: Layouts with fewer different pages (about) are aligned with the model of the host's most frequent layout.
LAYOUT_PAGES = 10
#: The model is the layout's page whose size is nearest to this: small enough to align fast, with room for a template.
MODEL_CHARS = 4_000
#: Models are broadcast up to this many characters in all, and joined through a shuffle beyond it.
BROADCAST_CHARS = 32 << 20

#: Elements that hold no main text.
SIDE_TAGS = frozenset("aside button datalist dialog footer form head menu nav object select".split())
#: Words in class, id or role that mark side content.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr hidden menu modal nav navbar navigation newsletter notice "
    "notification paywall popup promo promoted related replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: A page's header is side content; an article's own header holds its title.
HEADER_NAMES = frozenset(["header", "masthead", "topbar"])
#: Words that only say where a block stands, or what holds it; they may run together with the others, as in commentlist.
PLACE_NAMES = "area bar block body bottom box container form inner item items left link links list page panel right section site thread top wrap wrapper"
#: A name with one of these words describes the block around side content, such as has-sidebar and comments-open.
STATE_NAMES = frozenset("closed disabled enabled free has no off on open with without".split())
#: Adverts and reader comments are side content however long they are.
NEVER_MAIN = frozenset("ad ads advert advertisement advertising adverts comment comments disqus replies respond sponsored".split())
WORD = re.compile(r"[a-z][a-z0-9]*")
_SIDE, _PLACE = "|".join(sorted(SIDE_NAMES | HEADER_NAMES, key=len, reverse=True)), PLACE_NAMES.replace(" ", "|")
TOGETHER = re.compile(f"({_SIDE})(?:{_PLACE})|(?:{_PLACE})({_SIDE})")


@lru_cache(maxsize=20_000)
def named_words(name: str) -> frozenset[str]:
    """First and last word of a class, id or role, also where such a word runs together with one for a place."""
    words = WORD.findall(name)
    if not words or STATE_NAMES.intersection(words):
        return frozenset()
    ends = {words[0], words[-1]}
    parted = [found.groups("") for found in map(TOGETHER.fullmatch, ends) if found]
    return frozenset(ends.union(*parted)) - {""}


def has_name(block: Block, wanted: frozenset[str]) -> bool:
    """Whether a class, id or role starts or ends with one of these words."""
    return any(not wanted.isdisjoint(named_words(name)) for name in block.names.split())


def is_side(block: Block, in_article: bool) -> bool:
    if block.tag in SIDE_TAGS or has_name(block, SIDE_NAMES):
        return block.tag not in ("html", "body", "main")
    return not in_article and (block.tag == "header" or has_name(block, HEADER_NAMES)) and block.tag not in ("html", "body")


def bulk_blocks(tree: Block) -> set[int]:
    """Identities of the blocks that hold most of the page's text, which no name or form makes side content."""
    blocks, above, sizes = [tree], [0], []
    for place, block in enumerate(blocks):
        sizes.append(sum(len(part.strip()) for part in block.parts if isinstance(part, str)))
        for inner in block.blocks():
            never = has_name(inner, NEVER_MAIN) and inner.tag not in ("html", "body", "main")
            if (inner.tag == "form" or inner.tag not in SIDE_TAGS) and not never:
                blocks.append(inner)
                above.append(place)
    for place in range(len(blocks) - 1, 0, -1):
        sizes[above[place]] += sizes[place]
    return {id(block) for block, size in zip(blocks, sizes, strict=True) if 2 * size > sizes[0]}


def main_parts(tree: Block, bulk: set[int]) -> list[Block]:
    """The page's articles; without any its main element; without either the whole page."""
    found: dict[str, list[Block]] = {"article": [], "main": []}
    todo = [tree]
    while todo:
        block = todo.pop()
        if is_side(block, False) and block.tag != "header" and id(block) not in bulk:
            continue
        kind = "article" if block.tag == "article" or "articlebody" in block.names else block.tag
        if block.tag == "main" or block.names == "main":
            kind = "main"
        if kind in found:
            found[kind].append(block)
        if kind != "article":
            todo += reversed(block.blocks())
    return found["article"] or found["main"][:1] or [tree]


def part_text(main: Block, template: set[int], bulk: set[int]) -> str:
    """Texts of the blocks in one main part, one a line, without side content and the blocks whose identity is given."""
    lines = [""]
    todo: list[tuple[Block | str | None, bool]] = [(main, main.tag != "root")]
    while todo:
        part, in_article = todo.pop()
        if isinstance(part, str):
            lines[-1] += part
        elif part is None:
            lines.append("")
        elif part is main or id(part) in bulk or not is_side(part, in_article):
            in_article = in_article or part.tag == "article"
            own = id(part) not in template
            parts = [x for x in part.parts if own or isinstance(x, Block)]
            todo += [(x, in_article) for x in [None, *reversed(parts), None]]
        else:
            lines.append("")
    return "\n".join(line for line in (" ".join(line.split()) for line in lines) if line)


def page_text(tree: Block, template: set[int]) -> str:
    """Texts of all main parts. An article that consists of template blocks only keeps them."""
    bulk, texts = bulk_blocks(tree), []
    for main in main_parts(tree, bulk):
        text = part_text(main, template, bulk)
        if not text and template and (main.tag == "article" or "articlebody" in main.names):
            text = part_text(main, set(), bulk)
        texts.append(text)
    return "\n".join(filter(None, texts))


def text_key(tree: Block) -> int:
    """A 64-bit hash of the page's main text as its own markup shows it."""
    digest = hashlib.blake2b(page_text(tree, set()).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


@lru_cache(maxsize=64)
def _model(source: str) -> tuple[Block, dict[int, int], int]:
    tree = parse_page(source)
    return tree, numbered(tree), text_key(tree)


def met_slots(source: str, model_source: str) -> tuple[int, list[int]] | None:
    """The page's text key, and twice the number of each slot of the model it has, plus one if the slot's text is the same.

    None for a page with the model's main text, which cannot tell template from content.
    """
    model, places, model_key = _model(model_source)
    if source == model_source or (key := text_key(tree := parse_page(source))) == model_key:
        return None
    pairs = [(places[id(known)], known.own_text(), block.own_text()) for known, block in match_trees(model, tree)]
    return key, sorted(2 * place + (text == own) for place, text, own in pairs if text)


def extract_text(source: str | None, model_source: str | None, template: list[int] | None) -> str:
    """A page's main text, given its host's model and the slots of it that are template."""
    if not source:
        return ""
    tree = parse_page(source)
    fixed: set[int] = set()
    if model_source and template:
        model, places, _ = _model(model_source)
        slots = set(template)
        for known, block in match_trees(model, tree):
            if places[id(known)] in slots and known.own_text() == block.own_text():
                fixed.add(id(block))
    return page_text(tree, fixed)


def layout_key(html_col: str) -> Column:
    """A hash of a page's upper tags: the first block of its body, numbers aside, and the kinds of page sections it has."""
    first = F.lower(F.regexp_extract(html_col, r"(?i)<body\b[^>]*>[^<]*<([a-z][^>]*)>", 1))
    names = F.regexp_extract(first, r"""\bclass\s*=\s*["']?([^"'>]*)""", 1)
    sections = F.regexp_extract_all(html_col, F.lit(r"(?i)<(header|nav|main|article|aside|footer)\b"), F.lit(1))
    sections = F.array_sort(F.array_distinct(F.transform(sections, F.lower)))
    return F.xxhash64(F.regexp_extract(first, r"^\w+", 0), F.regexp_replace(names, "[0-9]+", ""), sections)


def layout_models(pages: DataFrame) -> DataFrame:
    """The model page of every host and layout, and in ``home`` the layout that the model belongs to."""
    nearest = F.struct(F.abs(F.length("html") - MODEL_CHARS), F.xxhash64("html"))
    found = pages.groupBy("host", "layout").agg(
        F.min_by("html", nearest).alias("own"), F.approx_count_distinct(F.xxhash64("html")).alias("n")
    )
    found = stored(found, "extraction")
    common = found.groupBy("host").agg(F.max_by(F.struct("layout", "own"), F.struct("n", "layout")).alias("common"))
    frequent = F.col("n") >= LAYOUT_PAGES
    return found.join(common, "host").select(
        "host",
        "layout",
        F.when(frequent, F.col("layout")).otherwise(F.col("common.layout")).alias("home"),
        F.when(frequent, F.col("own")).otherwise(F.col("common.own")).alias("model"),
    )


def _with_models(pages: DataFrame, models: DataFrame, chars: int) -> DataFrame:
    return pages.join(F.broadcast(models) if chars <= BROADCAST_CHARS else models, ["host", "layout"], "left")


def extract_pages(pages: DataFrame, keep: list[str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The columns ``keep`` with the page's main ``text`` for every row; an empty string if it has none.

    Null and empty pages have no text. Pages without a host, and pages of hosts with few pages, are judged by their own
    markup alone. Pages with the same main text count once when template is told from content. ``keep`` must not hold ``text``.

    Pages are aligned in place, twice: once to count which slots vary, once to extract. Only slot numbers and counts are
    shuffled.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"://([^/?#]*)", 1)), F.lit(""))
    kept = {f"kept_{place}": name for place, name in enumerate(keep)}
    rows = pages.select(
        *(F.col(name).alias(new) for new, name in kept.items()), host.alias("host"), F.col(html_col).cast("string").alias("html")
    )
    rows = rows.withColumn("layout", layout_key("html"))
    filled = rows.where("host IS NOT NULL AND html <> ''").select("host", "layout", "html")
    models = stored(layout_models(filled), "extraction")
    chars = models.agg(F.sum(F.length("model"))).first()[0] or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, homes, keys, slots = [], [], [], []
            for host, home, source, model_source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if met := met_slots(source, model_source):
                    hosts.append(host)
                    homes.append(home)
                    keys.append(met[0])
                    slots.append(met[1])
            columns = [pa.array(hosts, pa.string()), pa.array(homes, pa.int64()), pa.array(keys, pa.int64())]
            columns.append(pa.array(slots, pa.list_(pa.int32())))
            yield pa.record_batch(columns, names=["host", "home", "text_key", "slots"])

    layout = ["host", "home"]
    met = _with_models(filled, models, chars).select(*layout, "html", "model")
    met = met.mapInArrow(count, "host string, home long, text_key long, slots array<int>")
    met = met.groupBy(*layout, "text_key").agg(F.min("slots").alias("slots")).select(*layout, F.explode("slots").alias("met"))
    counts = met.groupBy(*layout, F.shiftright("met", 1).alias("slot")).agg(F.count("*").alias("n"), F.sum(F.col("met") % 2).alias("same"))
    fixed = counts.where((F.col("n") >= MIN_PAGES) & (F.col("same") >= SAME_SHARE * F.col("n")))
    templates = models.join(fixed.groupBy(*layout).agg(F.collect_list("slot").alias("template")), layout)
    templates = stored(templates, "extraction")

    fields = [T.StructField(name, rows.schema[new].dataType) for new, name in kept.items()]
    schema = T.StructType([*fields, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = zip(*(column.to_pylist() for column in batch.columns[len(keep) :]), strict=True)
            texts = pa.array([extract_text(*source) for source in sources], pa.string())
            yield pa.record_batch([*batch.columns[: len(keep)], texts], names=schema.names)

    rows = _with_models(rows, templates, chars).select(*kept, "html", "model", "template")
    return rows.mapInArrow(extract, schema)
