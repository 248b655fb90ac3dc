"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text at block-level markup. Elements that hold page
furniture by their tag, role or class (menus, footers, forms, adverts, comments) are
left out with all they contain. A class or id is a hint only, since wrappers of whole
pages have names such as ``has-sidebar``: an element isn't left out for its name if it
holds the ``main`` element or most of the running text. The other blocks are classified twice:

1. Each block by itself. Many links make it furniture. A long block is running text if it
   has enough stop words or hardly any links, as text in other languages. Short blocks stay
   open, as they can be both.
2. Open blocks take the label of the nearest decided block of the same region, where
   an ``article`` or ``main`` element is one region and the rest of the page another.
   Without a decided neighbour, an open block counts as text, as does one without links
   inside an article, which is how headings and one-line paragraphs look.

Where a page marks its article, only that region is returned.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridgeline.session import read_table

# The most frequent function words of each language.
STOP_WORDS = frozenset(
    # English
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she so that the their "
    "they this to was we were what when which who will with would you "
    # German
    "als am auch auf aus bei das dem den der des die ein eine einen er es für hat im in ist mit nach nicht noch sich "
    "sie sind so über um und von war wie wird zu zum zur "
    # French
    "au aux avec ce dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que "
    "qui sa se ses son sont sur un une vous "
    # Spanish
    "al como con de del el ella en es esta este fue ha la las lo los más me no o para pero por que se si sin su sus un "
    "una y ya".split())
TEXT_CHARS = 70  # from this length on, a block can be recognised as running text
STOP_WORD_SHARE = 0.15
LINK_SHARE = 0.5
PLAIN_LINK_SHARE = 0.2  # the same for long blocks without stop words

FURNITURE_TAGS = frozenset("nav footer aside form menu dialog select button head".split())
FURNITURE_ROLES = frozenset(
    "navigation banner contentinfo complementary dialog alert alertdialog search form menu menubar".split())
# Parts of class names and ids that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification popup promo "
    "promoted recommended related replies reply respond responses share sharing sidebar signup site-header social "
    "sponsor sponsored subscribe subscription toolbar widget".split())
# Names of parts that can hold more running text than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond responses".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split())
PHRASE_TAGS = frozenset("a abbr b cite code em font i label mark q s small span strong sub sup time u".split())  # never hold an article
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element that ends without a closing tag where one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "option": {"option"}, "p": BLOCK_TAGS}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^'\">]|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-z][a-z0-9:-]*)((?:[^'\">]+|\"[^\"]*\"|'[^']*')*+)>"
    r"|[!?][^>]*>)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"\w+")


@dataclass
class Named:
    """An element whose class or id looks like furniture."""
    for_comments: bool
    holds_main: bool = False
    holds_article: bool = False


@dataclass
class Block:
    in_article: bool
    named: tuple[Named, ...] = ()  # the elements around it that may be furniture by their name
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool | Named:
    """Whether an element is furniture for sure, or a ``Named`` if only its name says so."""
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes.strip() or tag in ("html", "body", "main", "article") and "comment" not in attributes.lower():
        return False
    names: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value in FURNITURE_ROLES:
            return True
        if name == "style" and "display:none" in value.replace(" ", ""):
            return True
        if name in ("class", "id"):
            for word in value.split():
                names |= FURNITURE_NAMES.intersection([word, *re.split(r"[-_]+", word)])
    if not names or tag in PHRASE_TAGS:
        return bool(names)
    return Named(not names.isdisjoint(COMMENT_NAMES))


def _without_named_furniture(blocks: list[Block]) -> list[Block]:
    """The blocks outside elements that are furniture by their name."""
    if not any(b.named for b in blocks):
        return blocks
    running = [len(b.text) if _first_pass(b) else 0 for b in blocks]
    if not any(running):
        running = [len(b.text) - b.link_chars for b in blocks]
    held: dict[int, int] = {}
    for block, chars in zip(blocks, running):
        for element in block.named:
            held[id(element)] = held.get(id(element), 0) + chars

    def is_kept(element: Named) -> bool:
        return element.holds_main or 2 * held[id(element)] > sum(running) and (element.holds_article or not element.for_comments)

    return [b for b in blocks if all(map(is_kept, b.named))]


def cut_blocks(page: str) -> list[Block]:
    """Blocks of text outside furniture, in page order, decoded and with single spaces."""
    blocks = [Block(False)]
    open_tags: list[tuple[str, bool, bool, tuple[Named, ...]]] = []  # tag, inside furniture, inside an article, named elements
    furniture = in_article = in_link = False
    named: tuple[Named, ...] = ()

    def add(raw: str) -> None:
        if raw and not furniture:
            blocks[-1].parts.append(raw)
            if in_link:
                blocks[-1].link_chars += len(html.unescape(raw).strip())

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        closing, tag, attributes = found[2], found[3].lower(), found[4]
        if tag == "a":
            in_link = not closing
        if tag == "br":
            add(" ")
        if not closing and tag in BLOCK_TAGS:
            while open_tags and tag in ENDED_BY.get(open_tags[-1][0], ()):
                open_tags.pop()
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        _, furniture, in_article, named = open_tags[-1] if open_tags else ("", False, False, ())
        if not closing and tag not in VOID_TAGS and not attributes.endswith("/"):
            found_here = furniture or _is_furniture(tag, attributes, in_article)
            by_name = isinstance(found_here, Named)
            if tag in ("article", "main") and not found_here:
                for element in named:
                    element.holds_main |= tag == "main"
                    element.holds_article = True
            if tag in BLOCK_TAGS or found_here != furniture:
                in_article = in_article or tag in ("article", "main")
                furniture = found_here is True
                named = (*named, found_here) if by_name else named
                open_tags.append((tag, furniture, in_article, named))
        if tag in BLOCK_TAGS or blocks[-1].named != named:
            in_link = in_link and not (closing and tag in BLOCK_TAGS)
            blocks.append(Block(in_article, named))
    add(page[at:])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return _without_named_furniture([b for b in blocks if b.text])


def _first_pass(block: Block) -> bool | None:
    link_share = block.link_chars / len(block.text)
    if link_share > LINK_SHARE:
        return False
    if len(block.text) < TEXT_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    return link_share <= PLAIN_LINK_SHARE or sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words)


def _second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    decided = [i for i, label in enumerate(labels) if label is not None]
    result = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            after = bisect(decided, i)
            near = decided[max(0, after - 1):after + 1]
            closest = min((abs(j - i) for j in near), default=0)
            label = (not near or block.in_article and not block.link_chars
                     or any(labels[j] for j in near if abs(j - i) == closest))
        result.append(bool(label))
    return result


def main_text(page: str) -> str:
    """The page's article: its blocks in order, joined by an empty line; empty if there is none."""
    blocks = cut_blocks(page)
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    labels = _second_pass(blocks, [_first_pass(b) for b in blocks])
    return "\n\n".join(b.text for b, is_text in zip(blocks, labels) if is_text)


def extract_main_text(pages: DataFrame, carried: Sequence[str] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The ``carried`` columns with text and n_chars, for every row of ``pages``.

    The whole page is read, however long or broken. A null or empty page gives an empty
    text. Repeated rows come back as often as given; columns that aren't carried are
    ignored, whatever their names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                  [*batch.schema.names[:-1], "text", "n_chars"])

    chosen = pages.select(*carried, F.col(html_col).alias("html"))
    schema = StructType([*chosen.schema.fields[:-1], StructField("text", StringType()), StructField("n_chars", LongType())])
    return chosen.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Main text of every page, with its address."""
    return extract_main_text(read_table(spark, data, "pages"))
