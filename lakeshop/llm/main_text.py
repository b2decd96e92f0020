"""The main text of web pages, from flat blocks and a small decision tree.

A page is read once into text blocks.  Each block is described by its words,
the share of them inside links, the same of its neighbours and the kinds of
containers it stands in.  A decision tree, trained on the labelled pages
below, says which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.arrow_batches import bounded_slices, texts
from lakeshop.llm.trees import fit_tree, predict_tree

# Elements whose content is never text, comments, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>|<[!?][^>]*>", re.I | re.S)
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"address", "article", "aside", "blockquote", "body", "div", "footer", "form", "header", "main", "menu",
              "nav", "ol", "section", "table", "ul"}
CHROME = {"nav": "menu", "menu": "menu", "header": "header", "footer": "menu", "aside": "side", "form": "form",
          "dialog": "side", "button": "form"}
ARTICLE = {"article", "main"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Words of class names, ids and roles that tell what an element is for.
NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo pagination tag tags toc",
    "side": "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar complementary widget cookie cookies "
            "consent notice alert popup modal newsletter subscribe share social related comment comments replies respond "
            "discussion disqus",
    "header": "header masthead title",
}
KIND_OF = {word: kind for kind, words in NAMES.items() for word in words.split()}
# Words that may stand beside them in a name and say nothing else about the element.
NEUTRAL = set("site page main top bottom left right primary secondary global wrapper wrap container box block area section "
              "list bar inner outer content links items form".split())
KINDS = ["menu", "side", "form", "header", "article", "heading"]

# Made-up pages to learn from: pieces of markup and whether their text is part of the article.
LABELLED_PAGES = [
    [("<header><div>Daily Harbour</div></header>", 0), ("<nav><a href=/>Home</a> <a href=/n>News</a></nav>", 0),
     ("<article><h1>Ferry returns</h1>", 1), ("<p>The old ferry is back on the river after two years of work.</p>", 1),
     ("<p>Rain.</p>", 1), ("<p>See <a href=/t>the timetable</a></p></article>", 1),
     ("<footer>All rights reserved by the publisher of this page</footer>", 0)],
    [("<div class=menu><ul><li><a href=/a>Food</a></li><li><a href=/b>Travel</a></li></ul></div>", 0),
     ("<div class=content><h2>A short walk</h2>", 1),
     ("<p>We left the village early and followed the stream up to the first bridge.</p>", 1),
     ("<p>There the path divides, and both ways lead to the same wide meadow.</p></div>", 1),
     ("<div class=sidebar>Popular this week on our pages: a list of ten things to read next</div>", 0),
     ("<div id=comments><p>I walked there last year and liked the meadow very much indeed.</p></div>", 0)],
    [("<div class=ad>Buy two lamps and get one more lamp without paying for it</div>", 0),
     ("<main><h1>Lamps</h1>", 1), ("<p>A lamp needs a stand, a shade and a bulb that suits the room it lights.</p>", 1),
     ("<form>Your name and your address please <button>Send</button></form>", 0),
     ("<aside>Read also what others wrote about shades and stands</aside>", 0), ("<p>Good light.</p></main>", 1),
     ("<div class='cookie notice'>We use cookies to make this page work better for you</div>", 0)],
    [("<p><a href=/x>Next</a> <a href=/y>Previous</a> <a href=/z>Up</a></p>", 0),
     ("<p>Bees keep their hive at the same warmth through the whole winter by moving together.</p>", 1),
     ("<p>In spring the first of them fly out as soon as the willow flowers.</p>", 1),
     ("<p><a href=/x>Contact</a> <a href=/y>Imprint</a></p>", 0)],
    [("<article><header><h1>Bread</h1></header>", 1), ("<p>Flour.</p>", 1), ("<p>Water and salt.</p>", 1),
     ("<blockquote>Patience is the best leaven.</blockquote>", 1), ("<ul><li>knead</li>", 1), ("<li>wait</li></ul>", 1),
     ("<div class=share>Share this recipe with your friends</div>", 0),
     ("<section class=comments><p>Mine was too dry, so I would take more water than this.</p></section></article>", 0),
     ("<footer><p>Written and printed in a small town by the sea</p></footer>", 0)],
    [("<article><h1>Snow</h1>", 1), ("<p>It fell all night and lay deep on the roofs in the morning.</p>", 1),
     ("<p>Nobody went out.</p></article>", 1)],
    [("<nav>Here you are in the part on weather and its history</nav>", 0),
     ("<article><p>Fog</p>", 1), ("<p><a href=/w>Read the whole report of the station</a></p></article>", 1),
     ("<footer>Numbers without warranty</footer>", 0), ("<footer>Published by the weather office of the port</footer>", 0)],
    [("<header><p>The paper for the whole valley since the year of the flood</p></header>", 0),
     ("<nav><p>News and sports and culture and opinion</p></nav>", 0), ("<p>The mill burns.</p>", 1),
     ("<p>Everyone came with buckets and saved the house beside it.</p>", 1),
     ("<form><p>Write us what you saw there on that evening</p></form>", 0), ("<p>It will be built again.</p>", 1),
     ("<div class=footer><p>Office hours are from nine to noon on every weekday</p></div>", 0)],
    [("<article><nav><a href=#1>First part</a> <a href=#2>Second part</a></nav>", 0), ("<h2>First part</h2>", 1),
     ("<p>Short.</p>", 1), ("<div class=ad>The best boots for every walk in every weather</div>", 0),
     ("<h2>Second part</h2>", 1), ("<p>Shorter.</p>", 1),
     ("<footer>Filed under walks and weather by the editor</footer></article>", 0)],
]


def _named_kind(name: str) -> str | None:
    """What a name such as ``site-footer`` or ``cookie_notice`` makes an element.

    Every part of the name must be known.  Names such as ``has-sidebar``,
    ``comments-open`` or ``tag-news`` tell about a page or its subject and
    are no evidence.
    """
    parts = re.split("[-_]+", name.lower())
    kinds = [KIND_OF[p] for p in parts if p in KIND_OF]
    return kinds[0] if kinds and all(p in KIND_OF or p in NEUTRAL for p in parts) and name != "title" else None


def _kinds(name: str, attributes: str) -> set[str]:
    kinds = {CHROME[name]} if name in CHROME else {"article"} if name in ARTICLE else set()
    if attributes and "=" in attributes and name != "body":
        found = {_named_kind(word) for values in NAMED.findall(attributes) for word in "".join(values).split()}
        kinds |= found - {None}
    return kinds


def text_blocks(page: str) -> list[tuple[str, int, int, frozenset]]:
    """Flat blocks of a page: text, words, words in links, kinds of container.

    Inline elements and line breaks do not end a block; every other tag does.
    Character references are decoded and white space becomes single spaces.
    Unclosed and stray tags are allowed.
    """
    blocks, parts, linked, in_link = [], [], 0, False
    stack: list[tuple[str, frozenset]] = []
    kinds: frozenset = frozenset()
    heading = False

    def close():
        nonlocal parts, linked
        words = html.unescape("".join(parts)).split() if parts else []
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)),
                           kinds | {"heading"} if heading else kinds))
        parts, linked = [], 0

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            piece = page[at:tag.start()]
            parts.append(piece)
            if in_link:
                linked += len(piece.split())
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        opens = not tag[2]
        if name == "a":
            in_link = opens
        elif name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        close()
        if re.fullmatch("h[1-6]", name):
            heading = opens
        elif name in CONTAINERS or name in CHROME:
            heading = False
            if opens:
                stack.append((name, kinds))
                kinds = kinds | _kinds(name, tag[4])
            elif any(name == open_name for open_name, _ in stack):
                while True:
                    open_name, kinds = stack.pop()
                    if open_name == name:
                        break
    if at < len(page):
        parts.append(page[at:])
    close()
    return blocks


def block_features(blocks: list) -> list[list[float]]:
    """Each block's containers, then words and link density of it and its neighbours.

    The first and the last block stand in for the neighbour they lack.
    """
    size = [(n, linked / n) for _, n, linked, _ in blocks]
    around = [*size[:1], *size, *size[-1:]]
    return [[*(float(k in blocks[i][3]) for k in KINDS), *around[i + 1], *around[i], *around[i + 2]]
            for i in range(len(blocks))]


@lru_cache(maxsize=1)
def article_tree():
    """The decision tree learnt from the labelled pages."""
    rows, labels = [], []
    for page in LABELLED_PAGES:
        features = block_features(text_blocks("".join(markup for markup, _ in page)))
        for markup, label in page:
            labels += [label] * len(text_blocks(markup))
        rows += features
    return fit_tree(np.array(rows), np.array(labels, dtype=float), depth=8, least=1)


def main_text(page: str) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks = text_blocks(page)
    tree = article_tree()
    return "\n\n".join(b[0] for b, row in zip(blocks, block_features(blocks)) if predict_tree(tree, row) >= 0.5)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    The text is empty for a page without an article and for a NULL or empty
    page.  Every row gives one row, repeated ones too.
    """
    def extract(batches):
        for part in bounded_slices(batches, "html"):
            found = [main_text(t) for t in texts(part, "html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())],
                                             names=["page_id", "url", "text"])

    return (pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(body).alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string"))
