"""Main text of web pages by sequence labelling of their text blocks.

A page becomes the series of its innermost blocks of text.  A linear-chain
conditional random field marks each as content or not, from the tags and class
names around it and from the look of the text.  It is trained on labelled pages
that :mod:`reelhouse.llm.html_training` lays out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import crf
from reelhouse.llm.html_training import MAIN_MARK, labelled_pages
from reelhouse.llm.rows import in_small_batches

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as part of the page's text.
HIDDEN = frozenset("script style template noscript svg iframe object button".split())
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big br canvas cite code data del dfn em font i img ins kbd label mark math meter output"
    " picture progress q rp rt ruby s samp small source span strike strong sub sup time track tt u var video wbr".split()
)
#: Elements that may stand within a line of text.
FLOWING = INLINE | HIDDEN
#: Start tags that end an open element of the same kind, up to the given container.
CLOSES = {
    **{t: ({"p"}, frozenset()) for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()},
    "li": ({"li", "p"}, frozenset({"ul", "ol"})),
    "dt": ({"dt", "dd", "p"}, frozenset({"dl"})),
    "dd": ({"dt", "dd", "p"}, frozenset({"dl"})),
    "tr": ({"tr", "td", "th"}, frozenset({"table"})),
    "td": ({"td", "th"}, frozenset({"tr", "table"})),
    "th": ({"td", "th"}, frozenset({"tr", "table"})),
    "option": ({"option"}, frozenset({"select"})),
}

#: Words in tag names, classes, ids and roles that tell what a part of a page is for.
PARTS = {
    "menu": "nav|navigation|navbar|menu|breadcrumbs?|pagination|pager|toc|tabs?|skip|toolbar|tags?|categories",
    "header": "header|masthead|banner|topbar|logo|branding",
    "footer": "footer|bottom|copyright|colophon|legal|imprint",
    "side": "aside|sidebar|side|related|widgets?|complementary|recommended|recommendations|trending|popular|teasers?|more|author|bio",
    "advert": "ads?|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|affiliate",
    "notice": "cookies?|consent|notice|notices|gdpr|alert|alerts|popup|modal|overlay|dialog|newsletter|subscribe|subscription|paywall|warning|disclaimer",
    "form": "form|button|select|textarea|label|fieldset|search|login|signup|contact|share|sharing|social",
    "comments": "comments?|reply|replies|respond|disqus|discussion|responses|reviews?|feedback",
    "head": "head|title",
    "main": "article|main|content|post|entry|story|body|text|blog|page",
}
_PART = {name: regex.compile(rf"(?:^|[\s_-])(?:{words})(?=$|[\s_-])", regex.I) for name, words in PARTS.items()}
_CAMEL = regex.compile(r"(?<=[a-z])(?=[A-Z])")
# Names such as has-sidebar or comments-open tell what else a page has, not what the element is.
_STATE = regex.compile(
    r"(?<!\S)(?:has|have|no|not|with|without|hide|show|supports?)[-_]\S+|\S+[-_](?:open|opened|closed|enabled|disabled|active|inactive)(?!\S)",
    regex.I,
)


@lru_cache(maxsize=10_000)
def _parts(tag: str, names: str) -> frozenset[str]:
    """The kinds of page parts that an element's tag and names speak of."""
    text = f"{tag} {_STATE.sub('', _CAMEL.sub('-', names))}"
    found = {part for part, words in _PART.items() if words.search(text)}
    # The page's own elements name the site or its layout, not a part of it.
    return frozenset() if tag in ("html", "body") else frozenset(found)


class _Blocks(HTMLParser):
    """Collects the innermost text blocks of a page with what surrounds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], bool]] = []
        self.blocks: list[tuple[str, frozenset[str], str, float, bool]] = []
        self.text: list[str] = []
        self.linked = 0
        self.hidden = 0
        self.article_seen = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = frozenset().union(*(parts for _, parts, _ in self.open))
            block = next((tag for tag, _, _ in reversed(self.open) if tag not in INLINE), "")
            main = any(mark for _, _, mark in self.open)
            self.blocks.append((text, around, block, min(1, self.linked / len(text)), main))
        self.text, self.linked = [], 0

    def _close(self, depth: int) -> None:
        hidden = sum(tag in HIDDEN for tag, _, _ in self.open[depth:])
        shown = takewhile(lambda tag: tag not in HIDDEN, (tag for tag, _, _ in self.open[depth:]))
        if self.hidden == hidden and any(tag not in INLINE for tag in shown):
            self._end_block()
        self.hidden -= hidden
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        kinds, limits = CLOSES.get(tag, ((), frozenset()))
        if kinds and not self.hidden:
            for depth in reversed(range(len(self.open))):
                if self.open[depth][0] in limits or self.open[depth][0] in ("div", "section", "article", "body"):
                    break
                if self.open[depth][0] in kinds:
                    self._close(depth)
        if tag not in FLOWING and not self.hidden:
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in ("article", "main") and not self.article_seen:
            # What holds the article is a wrapper, whatever its names speak of.
            self.open = [(name, frozenset(), mark) for name, _, mark in self.open]
            self.article_seen = True
        if tag not in VOID:
            named = dict(attrs)
            names = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
            self.open.append((tag, _parts(tag, names), MAIN_MARK in named))
            self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "span", "a"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in reversed(range(len(self.open))):
            if self.open[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if any(tag == "a" for tag, _, _ in self.open[-3:]):
                self.linked += len(data.strip())


def text_blocks(html: str | None) -> list[tuple[str, frozenset[str], str, float, bool]]:
    """Each block's text, surrounding page parts, own tag, share of linked text and training mark."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


def block_features(blocks: list[tuple[str, frozenset[str], str, float, bool]]) -> np.ndarray:
    """One row of features for each block of a page."""
    rows = []
    for text, around, tag, linked, _ in blocks:
        words = text.count(" ") + 1
        rows.append(
            [
                1.0,
                *(part in around for part in PARTS),
                not around,
                tag == "p",
                tag[:1] == "h" and tag[1:].isdigit(),
                tag in ("li", "dt", "dd"),
                tag in ("td", "th"),
                linked,
                linked > 0.6,
                min(np.log1p(words), 5) / 5,
                words < 4,
                text[-1] in ".!?…:;\"'”»",
                "©" in text or "copyright" in text.lower(),
            ]
        )
    return np.array(rows, dtype=float).reshape(len(rows), 12 + len(PARTS))


def _features_of(pages: list[list]) -> tuple[np.ndarray, np.ndarray]:
    first = np.cumsum([0, *map(len, pages)])
    return block_features([b for blocks in pages for b in blocks]), first


def train_block_model() -> crf.ChainModel:
    """Fit the model to the labelled pages."""
    pages = [text_blocks(html) for html in labelled_pages()]
    features, first = _features_of(pages)
    return crf.fit(features, np.array([int(b[-1]) for blocks in pages for b in blocks]), first, rounds=300)


def extract_main_text(pages: DataFrame, model: crf.ChainModel | None = None) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms, comments and the like.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Character references
    are decoded, white space inside a block becomes one space, and the blocks
    stand in page order, one to a line.  A null or empty page has an empty text.
    """
    model = model or train_block_model()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 256):
                found = [text_blocks(html) for html in batch["html"].iloc[start : start + 256]]
                features, first = _features_of(found)
                labels = model.decode(features, first)
                for blocks, a in zip(found, first.tolist()):
                    texts.append("\n".join(b[0] for b, main in zip(blocks, labels[a : a + len(blocks)]) if main))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    found = in_small_batches(pages).select(F.col("page_id").cast("long"), "url", "html").mapInPandas(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
