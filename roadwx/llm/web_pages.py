"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.texts import by_batch
from roadwx.session import configure
from roadwx.sources.tables import scan

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead title tr ul".split())
#: Elements that never hold main text.
NEVER = frozenset(
    "aside button canvas dialog embed fieldset footer form head header iframe label menu nav noscript object option "
    "script search select style svg template textarea title".split())
#: Words in class, id or role that mark what surrounds an article.
AROUND_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar|widget)")
AROUND = re.compile(AROUND_WORDS)
PARTLY_AROUND = re.compile(rf"(?:^|[^a-z]){AROUND_WORDS}(?:$|[^a-z])")
#: Names of what readers wrote. They hide long text too, unless a wrapper only says that it has such a part.
READERS = re.compile(r"(?<!has-)(?<!with-)(?<!no-)(?<![a-z])(?:comments?|disqus|replies|respond)(?![a-z])(?![-_]?(?:open|closed|enabled|disabled))")
ARTICLE = frozenset({"article", "main"})
#: Elements that may hold a whole article.
CONTAINERS = frozenset("article body center div main section td".split())
#: An open element of the key's kind ends when one of its values begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")

#: Share of a neighbouring path's ratio that each step up the tree passes on.
SMOOTHING = 0.5
#: Smallest fused score of a content path, relative to the page's typical one.
THRESHOLD = 0.05
#: The article's container is the innermost one with this share of the content.
CONTAINER_SHARE = 0.8
#: Text inside an article or main element counts this many times.
ARTICLE_WEIGHT = 20


#: A text block: tags and numbers of the block elements around it, and its text.
Block = tuple[tuple[str, ...], tuple[int, ...], str]


class BlockParser(HTMLParser):
    """Splits a page into text blocks, each with its path of block elements.

    Elements whose names are in ``wrappers`` show although part of a name says that they surround the article.
    """

    def __init__(self, wrappers: frozenset[str] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.open: list[tuple[str, int, bool, bool]] = []
        self.text: list[str] = []
        self.blocks: list[Block] = []
        self.elements = self.hidden = 0
        #: Names of the open elements that only part of a name hides, outermost first, and the text that elements
        #: with these names hold together.
        self.doubtful: tuple[str, ...] = ()
        self.held: dict[tuple[str, ...], int] = defaultdict(int)

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            around = [(tag, number) for tag, number, *_ in self.open if tag in BLOCKS]
            self.blocks.append((tuple(tag for tag, _ in around), tuple(number for _, number in around), text))

    def pop_to(self, depth: int) -> None:
        for _, _, hides, doubtful in self.open[depth:]:
            self.hidden -= hides
            if doubtful:
                self.doubtful = self.doubtful[:-1]
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth][0]
                if name == "p" or tag in CLOSED_BY.get(name, ()):
                    self.pop_to(depth)
                elif name in BLOCKS:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self.elements += 1
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
            hides = tag in NEVER or any(name in ("hidden", "aria-hidden") and value != "false" for name, value in attrs)
            doubtful = False
            if names and not hides and tag not in ("html", "body", *ARTICLE):
                # The id of a section in an article is where links to its heading lead, not what it is for.
                said = dict(attrs).get("class") or "" if tag == "section" and any(name in ARTICLE for name, *_ in self.open) else names
                hides = any(map(AROUND.fullmatch, said.lower().split())) or bool(READERS.search(said.lower()))
                doubtful = not hides and names not in self.wrappers and bool(PARTLY_AROUND.search(said.lower()))
            if doubtful:
                self.doubtful += (names,)
            self.open.append((tag, self.elements, hides, doubtful))
            self.hidden += hides

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.pop_to(depth)
                break
            if tag not in BLOCKS and self.open[depth][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.held[self.doubtful] += len(data.strip())
            if not self.doubtful:
                self.text.append(data)


def page_blocks(html: str, wrappers: frozenset[str] = frozenset()) -> list[Block]:
    """Visible text blocks. Elements of equal names that hold most of the text are wrappers, as are those around them."""
    parser = BlockParser(wrappers)
    parser.feed(html)
    parser.close()
    parser.flush()
    fullest = max(parser.held, key=parser.held.__getitem__, default=())
    if fullest and 2 * parser.held[fullest] > sum(parser.held.values()):
        return page_blocks(html, wrappers.union(fullest))
    return parser.blocks


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Text length times punctuation per block of each path, smoothed over paths that share containers."""
    counts: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text in blocks:
        marks = len(PUNCTUATION.findall(text))
        for depth in range(len(path) + 1):
            own = counts[path[:depth]]
            own[0] += 1
            own[1] += len(text)
            own[2] += marks
    scores = {}
    for path in {path for path, *_ in blocks}:
        length = punctuation = 0.0
        for depth in range(len(path), 0, -1):
            blocks_here, chars, marks = counts[path[:depth]]
            weight = SMOOTHING ** (len(path) - depth)
            length += weight * chars / blocks_here
            punctuation += weight * marks / blocks_here
        scores[path] = length * (1 + punctuation) ** 0.5 * (ARTICLE_WEIGHT if ARTICLE.intersection(path) else 1)
    return scores


def main_text(html: str) -> str:
    """Text blocks of the content paths and of the article's container in page order, joined by an empty line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    scores = path_scores(blocks)
    weights = [len(text) * (ARTICLE_WEIGHT if ARTICLE.intersection(path) else 1) for path, _, text in blocks]
    half, typical = sum(weights) / 2, 0.0
    for score, weight in sorted((scores[path], weight) for (path, *_), weight in zip(blocks, weights)):
        typical, half = score, half - weight
        if half <= 0:
            break
    content = [scores[path] >= THRESHOLD * typical for path, *_ in blocks]
    held: dict[int, int] = defaultdict(int)
    for (path, numbers, _), weight, kept in zip(blocks, weights, content):
        for tag, number in zip(path, numbers):
            held[number] += weight * (kept and tag in CONTAINERS)
    least = CONTAINER_SHARE * sum(weight for weight, kept in zip(weights, content) if kept)
    container = max((number for number, weight in held.items() if weight >= least), default=0)
    return "\n\n".join(text for (_, numbers, text), kept in zip(blocks, content) if kept or container in numbers)


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the article without navigation, adverts, forms, comments and markup.

    Text blocks are grouped by their root-to-leaf path of block elements. Text length and punctuation
    per block are smoothed along shared containers and multiplied. Blocks on paths far below the page's
    typical one are left out, unless they stand in the container that holds most of the content. White space inside a block becomes one space. Returns ``page_id``,
    ``url``, ``text``, ``n_chars``, one row per input row; null, empty or textless pages give an
    empty text. The id must be a whole number.
    """
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).alias("html"))
    return by_batch(rows, extract_batches, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    configure(spark)
    return extract_text(scan(spark, folder, "pages"))
