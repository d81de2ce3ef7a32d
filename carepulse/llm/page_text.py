"""Main text of web pages, with the help of what the pages of a host have in common.

Pages of one host come from a template.  What belongs to it shows in the occurrence vectors of a host's tokens, that is, of its elements, its texts and the
page itself: how often each page has the token.  Tokens with the same vector form an equivalence class.  A text in the class of the page, which is on every page,
or in that of an element was not written for any one page.  The classes nest as their elements do, and together they are the template; all other texts
fill its slots.  Pages with the same article count once, since copies of an article repeat its texts as a template would.  Vectors are
compared by fingerprints that add up over pages, so a host may have any number of them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import run_dir

SHARED_PAGES = 2  # fewest different articles that show what all pages of a host repeat
TEMPLATE_PAGES = 10  # the same for what only some pages repeat, and for texts within an article: few articles may share a heading by chance

#: Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are not text of the page.
UNREAD = frozenset("script style noscript template textarea iframe object svg math canvas audio video title select".split())
#: Elements, and whole class names and roles, that hold something beside the main text.
BESIDE = frozenset("nav aside footer form menu dialog button head".split())
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus footer menu modal nav navbar "
    "navigation newsletter notice notices popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that say the same as part of a longer class name, such as site-footer or comment-list, and in the id of a container.
BESIDE_PARTS = frozenset("ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu navbar newsletter sidebar".split())
#: What may follow such a word in a name that means the thing itself, and words that make a name tell of something else.
BESIDE_ENDS = frozenset("area banner bar block box container content form inner links list notice popup section thread widget widgets wrap wrapper".split())
ABOUT = frozenset("has have is no not with without".split())
CONTAINERS = frozenset("div section ol ul dl table td".split())
#: Elements that hold a line of an article even if all of it is a link.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote dd figcaption".split())
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z!/][^>]*\Z""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGIT = re.compile(r"\d")
_CLOSED_BY_BLOCK = frozenset({"p"})
BESIDE_TEXT, DOUBTFUL = 1, 2


def _beside(name: str, named: list[tuple[str, str]]) -> bool:
    """Whether the class names, role or id of an element say that it stands beside the main text."""
    for kind, value in named:
        for whole in value.split():
            parts = re.split("[-_]+", whole)
            if kind != "id" and whole in BESIDE_WORDS:
                return True
            if (kind != "id" or name in CONTAINERS) and ABOUT.isdisjoint(parts) and (
                    parts[-1] in BESIDE_PARTS or parts[0] in BESIDE_PARTS and BESIDE_ENDS.issuperset(parts[1:])):
                return True
    return False


@dataclass
class Block:
    """A run of text within one block element."""

    element: int  # fingerprint of the elements around it, outermost first
    text: str
    main: bool  # within an article or main element
    linked: bool  # nothing but links, and no line of an article
    doubtful: bool = False  # within an article that stands in an element beside the main text


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page in their order, without those that stand beside the main text.

    An article in a sidebar or the like may be a teaser, or the element may enclose the whole page.  Such articles count
    as ordinary text, and only if no other text is marked as an article.
    """
    out: list[Block] = []
    open_tags: list[tuple[str, int, bool, int]] = []  # name, fingerprint, in main text, beside it (or DOUBTFUL)
    parts: list[str] = []
    loose = False
    place = (0, False, 0, "")

    def flush() -> None:
        nonlocal loose
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and place[2] != BESIDE_TEXT:
                doubtful = place[2] == DOUBTFUL
                out.append(Block(place[0], text, place[1] and not doubtful, not loose and place[3] not in LINES, doubtful))
        parts.clear()
        loose = False

    def add(text: str) -> None:
        nonlocal loose, place
        if not parts:
            block = next((x for x in reversed(open_tags) if x[0] not in INLINE), ("", 0, False, 0))
            place = (block[1], block[2], open_tags[-1][3] if open_tags else 0, block[0])
        parts.append(text)
        loose |= bool(text.strip()) and not any(x[0] == "a" for x in open_tags)

    at = 0
    while tag := _MARKUP.search(page, at):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if name not in INLINE:
            flush()
        if tag[1]:
            found = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if found is not None:
                if any(x[0] not in INLINE for x in open_tags[found:]):
                    flush()
                del open_tags[found:]
            continue
        if name in UNREAD:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in EMPTY or tag[3].endswith("/"):
            continue
        if name not in INLINE and (found := next((i for i, x in enumerate(open_tags) if x[0] in _CLOSED_BY_BLOCK), None)) is not None:
            del open_tags[found:]
        named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(tag[3])]
        _, outer, inside, beside = open_tags[-1] if open_tags else ("", 0, False, 0)
        main = inside or name in ("article", "main")
        if name == "main":
            beside = 0
        elif name == "article" and not inside:
            beside = beside and DOUBTFUL
        elif name in BESIDE or (name == "header" and not main) or (
                name not in ("html", "body", "article") and _beside(name, named)):
            beside = BESIDE_TEXT
        # numbers, and ids within an article, name the one page or heading and not its place in the template
        kinds = " ".join(x for kind, value in named if not (main and kind == "id") for x in value.split() if not _DIGIT.search(x))
        open_tags.append((name, xxhash.xxh64_intdigest(f"{outer} {name} {kinds}") >> 1, main, beside))
    if at < len(page):
        add(page[at:])
    flush()
    return [x for x in out if not x.doubtful] if any(x.main for x in out) else out


def _text_key(block: Block) -> int:
    return xxhash.xxh64_intdigest(block.text, block.element) >> 1


def _article(blocks: list[Block], template: Collection[int] = frozenset()) -> str:
    marked = any(x.main for x in blocks)
    return "\n".join(x.text for x in blocks if (x.main if marked else not x.linked) and _text_key(x) not in template)


def main_text(page: str | None, template: Collection[int] = frozenset()) -> str:
    """The slots of a page that hold its main text, one block per line.

    If the page marks its article, that is all of it; else any block counts but mere links.  Texts in ``template`` are left out.
    """
    return _article(page_blocks(page or ""), template)


def host_templates(pages: DataFrame) -> DataFrame:
    """Per ``host`` the keys of the texts that are part of its ``template``."""
    def count(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                hosts, rows = [], []
                for host, page in zip(part["host"].to_pylist(), part["html"].to_pylist()):
                    blocks = page_blocks(page or "")
                    article = xxhash.xxh64_intdigest(_article(blocks)) >> 1
                    keys = [(x.element, _text_key(x), int(x.main)) for x in blocks]
                    whole = xxhash.xxh64_intdigest(repr(keys)) >> 1
                    # the page itself is a token too, element 0
                    seen = Counter([(0, 0, 0), *((element, 0, 0) for element, _, _ in keys), *keys])
                    rows += [(element, text, main, article, whole, n) for (element, text, main), n in seen.items()]
                    hosts += [host] * len(seen)
                columns = zip(*rows) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(x, pa.int64()) for x in columns)], ["host", "element", "text", "main", "article", "page", "n"])

    tokens = pages.select("host", "html").mapInArrow(count, "host string, element bigint, text bigint, main bigint, article bigint, page bigint, n bigint")
    # of the pages with one article, one stands for all
    once = tokens.groupBy("host", "element", "text", "main", "article").agg(F.max(F.struct("page", "n")).alias("seen"))
    part = F.xxhash64("article", "seen").cast("decimal(20,0)")  # a sum, unlike an exclusive or, does not cancel out
    vectors = once.groupBy("host", "element", "text", "main").agg(F.sum(part).alias("vector"), F.count("*").alias("pages")).filter(F.col("pages") >= SHARED_PAGES)
    path = run_dir(pages.sparkSession, "page_tokens")
    vectors.write.parquet(path)
    vectors = pages.sparkSession.read.parquet(path)
    structure = vectors.filter("text = 0").groupBy("host", "vector").agg(F.some(F.col("element") == 0).alias("everywhere"))
    enough = (F.col("pages") >= TEMPLATE_PAGES) | (F.col("everywhere") & (F.col("main") == 0))
    return vectors.filter("text <> 0").join(structure, ["host", "vector"]).filter(enough).groupBy("host").agg(F.collect_set("text").alias("template"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in code points of every row of ``pages``.

    A null page counts as empty, and a page without main text has an empty one.  Pages without a valid url share a template.
    """
    host = F.coalesce(F.lower(F.expr("try_parse_url(url, 'HOST')")), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    path = run_dir(pages.sparkSession, "page_templates")
    host_templates(pages).write.parquet(path)
    templates = pages.sparkSession.read.parquet(path)  # as a table its size is known, which decides on the join

    def extract(batches):
        for batch in batches:
            texts = []
            for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
                texts.append(main_text(page, set(template or ())))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_texts(spark.read.parquet(f"{root}/pages.parquet"))
