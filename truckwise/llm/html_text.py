"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not. A node
depends on its parent and shows some features: tag, words of its class and id,
amount of text and share of linked text. The tables of probabilities are
counted from labelled pages. Sum-product messages go up the tree and down
again, and text stays where the marginal of "content" exceeds a half.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import WHITE, map_batches, read

SILENT = {"script", "style", "head", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe"}
# What may stand in a head; anything else ends it.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template",
           "title"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Opening one of these closes an open element of the named kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Words in class and id that hint at what an element holds.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "cookie", "consent",
               "disqus", "footer", "form", "header", "login", "menu", "nav", "navigation", "newsletter", "notice", "popup",
               "promo", "related", "reply", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
               "toolbar", "widget"}
MAIN_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}

# Labelled pages, made up for training. Text that belongs to the article says "keep".
LONG = "keep these words of a longer paragraph, which goes on for a while and says what the page is about. " * 3
LABELLED_PAGES = [
    f"<body><nav><ul><li><a href=/>home</a><li><a href=/a>news</a></ul></nav><div class=ad>buy now</div><article><h1>keep"
    f"</h1><p>{LONG}</p><p>keep short</p><ul><li>keep item</li></ul></article><footer>imprint of the site</footer></body>",
    f"<body><header><div>site name</div><ul><li><a>home</a></li></ul></header><main><h1>keep</h1><div><p>{LONG}<p>keep</div>"
    f"<div class='comments'><h3>comments</h3><p>a reader says something about it, at some length</p></div></main>"
    f"<aside><h3>more</h3><p><a>another story</a></p></aside><footer><p>all rights reserved</p></footer></body>",
    f"<body><div id=menu><a>home</a> <a>about</a></div><div id=content><h2>keep</h2><p>{LONG}</p><blockquote><p>keep quote"
    f"</p></blockquote><table><tr><td>keep cell</td></tr></table></div><div class=sidebar><p>popular posts of the week</p>"
    f"</div><div id=footer>contact <a>us</a></div></body>",
    f"<body><div class='cookie notice'><p>we use cookies to improve your visit, please accept them all</p></div>"
    f"<article><header><h1>keep</h1></header><section><h2>keep</h2><p>{LONG}</p></section><form><p>your email address</p>"
    f"</form><div class=ad><p>sponsored words</p></div><pre>keep code</pre></article></body>",
    f"<body><div class=page><div class='post-body'><p>{LONG}</p><p>keep</p><figure><figcaption>keep caption</figcaption>"
    f"</figure></div><section class=comments><ol><li><p>first comment by a reader</p></li></ol></section></div>"
    f"<footer><div>about the site</div></footer></body>",
    f"<body><p>keep</p><p>{LONG}</p></body>",
    "<body><nav><a>home</a></nav><div class=ad>buy this now</div><article><h1>keep</h1><p>keep a few words</p></article>"
    "<footer>all rights reserved</footer></body>",
    "<body><div class=nav>home</div><div><p>keep a short text</p></div><div class=comments><p>a reader agrees</p></div>"
    "</body>",
    "<body><div><div><p>keep a short text</p><p>keep</p></div></div></body>",
    f"<body><div><h1>keep</h1><p>{LONG}</p><div><p>keep {LONG}</p></div></div><form class=search><div>search the site</div>"
    f"</form><div class=share><a>share</a></div></body>",
]


class Page(HTMLParser):
    """Block elements as (parent, tag, words of class and id) in page order, and the text runs they hold."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str, frozenset[str]]] = [(-1, "html", frozenset())]
        self.blocks: list[list] = []  # [node, text, linked characters]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.places: dict[str, list[int]] = {}  # positions in ``open`` by tag, without the root
        self.silent = self.links = 0
        self.run: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.blocks.append([self.open[-1][1], text, self.linked])
        self.run, self.linked = [], 0

    def pop(self, at: int) -> None:
        """Close the open element ``at`` and all within it."""
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self.end_block()
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.places[tag].pop()
        del self.open[at:]

    def last_open(self, tags: set[str], within: set[str]) -> int:
        """Position of the innermost open element among ``tags`` that no element of ``within`` encloses more closely."""
        at, border = (max((self.places[t][-1] for t in some if self.places.get(t)), default=0) for some in (tags, within))
        return at if at >= border else 0

    def end_head(self) -> None:
        """Close the head if it is the innermost open element; its end tag may be left out."""
        if self.open[-1][0] == "head":
            self.pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "hr":
            self.end_block()
            return
        if tag in EMPTY:
            self.run.append(" ")
            return
        node = self.open[-1][1]
        if tag not in INLINE:
            if at := self.last_open({"p"}, {"table", "td", "th", "button", "object"}):
                self.pop(at)
            if at := self.last_open(CLOSES.get(tag, set()), {"ul", "ol", "dl", "table", "select"}):
                self.pop(at)
            self.end_block()
            words = frozenset(re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id")).lower()))
            self.nodes.append((self.open[-1][1], tag, words))
            node = len(self.nodes) - 1
        self.silent += tag in SILENT
        self.links += tag == "a"
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if at := self.last_open({tag}, set()):
            self.pop(at)

    def handle_data(self, data: str) -> None:
        if data.strip(WHITE):
            self.end_head()
        if not self.silent:
            self.run.append(data)
            self.linked += len(data) if self.links else 0

    def features(self) -> list[tuple]:
        """For each node: tag, hint, amount of text and share of linked text, with all that it encloses."""
        size, linked = [0] * len(self.nodes), [0] * len(self.nodes)
        for node, text, links in self.blocks:
            size[node] += len(text)
            linked[node] += links
        for node in range(len(self.nodes) - 1, 0, -1):
            size[self.nodes[node][0]] += size[node]
            linked[self.nodes[node][0]] += linked[node]
        return [(("tag", tag), ("hint", "aside" if words & ASIDE_WORDS else "main" if words & MAIN_WORDS else ""),
                 ("size", (size[i] > 0) + (size[i] > 200)), ("links", round(2 * min(1, linked[i] / max(1, size[i])))))
                for i, (_, tag, words) in enumerate(self.nodes)]


class Model:
    """Log probabilities counted from labelled pages, with one added to every count."""

    def __init__(self, pages: list[str], marker: str = "keep"):
        self.shown, self.moves, states = Counter(), Counter(), Counter()
        self.values: dict[str, set] = {}
        for html in pages:
            page = Page(html)
            content = [0] * len(page.nodes)
            for node, text, _ in page.blocks:
                while node >= 0 and text.startswith(marker):
                    content[node], node = 1, page.nodes[node][0]
            for i, features in enumerate(page.features()):
                states[content[i]] += 1
                self.moves[content[page.nodes[i][0]] if i else 1, content[i]] += 1
                for name, value in features:
                    self.shown[content[i], name, value] += 1
                    self.values.setdefault(name, set()).add(value)
        self.states = states

    def evidence(self, features: tuple, state: int) -> float:
        return sum(math.log((self.shown[state, name, value] + 1) / (self.states[state] + len(self.values[name]) + 1))
                   for name, value in features)

    def move(self, parent: int, child: int) -> float:
        return (self.moves[parent, child] + 1) / (self.moves[parent, 0] + self.moves[parent, 1] + 2)

    def marginals(self, page: Page) -> list[float]:
        """The probability that each node is content, given the whole page."""
        move = [[self.move(p, c) for c in (0, 1)] for p in (0, 1)]
        own = []
        for features in page.features():
            logs = [self.evidence(features, s) for s in (0, 1)]
            own.append([math.exp(x - max(logs)) for x in logs])
        below = [list(x) for x in own]  # evidence of a node and all below it
        up: list[list[float]] = [[1.0, 1.0]] * len(own)  # message to the parent
        for i in range(len(own) - 1, 0, -1):
            message = [sum(move[p][c] * below[i][c] for c in (0, 1)) for p in (0, 1)]
            up[i] = [m / max(message) for m in message]
            parent = below[page.nodes[i][0]]
            parent[:] = [max(parent[s] * up[i][s], 1e-200) for s in (0, 1)]
            top = max(parent)
            parent[:] = [x / top for x in parent]
        whole = [list(x) for x in below]
        for i in range(1, len(own)):
            parent = whole[page.nodes[i][0]]
            rest = [parent[p] / max(up[i][p], 1e-200) for p in (0, 1)]
            whole[i] = [below[i][c] * sum(rest[p] * move[p][c] for p in (0, 1)) for c in (0, 1)]
            total = sum(whole[i]) or 1.0
            whole[i] = [x / total for x in whole[i]]
        return [w[1] / ((w[0] + w[1]) or 1.0) for w in whole]


@functools.cache
def trained_model() -> Model:
    return Model(LABELLED_PAGES)


def main_text(html: str | None, model: Model | None = None) -> str:
    """The article's blocks in page order, one a line; empty for a null page or one without content."""
    page = Page(html or "")
    if not page.blocks:
        return ""
    content = (model or trained_model()).marginals(page)
    return "\n".join(text for node, text, _ in page.blocks if content[node] > 0.5)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row; null pages give an empty text, other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_pages(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
