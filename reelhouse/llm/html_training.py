"""Labelled web pages to train the block model on.

Pages are laid out by rule from the building blocks of common site templates.
Elements that hold the article carry the attribute ``data-main``; parts inside an
article that do not belong to it stand between such elements.  The words are
random letters: the model never looks at them, only at lengths and punctuation.
"""

from __future__ import annotations

import random

MAIN_MARK = "data-main"

#: Layouts: S is a short phrase, L a list of links and P a long paragraph.
BEFORE = [
    "<nav><ul>L</ul></nav>",
    "<header><a href='/'>S</a><p>S</p></header>",
    "<div class='navbar menu'><ul>L</ul></div>",
    "<div id='cookie-notice'><p>P</p><button>S</button></div>",
    "<div class='consent banner' role='dialog'>P</div>",
    "<div class='ad'>S.</div>",
    "<div class='ad'>P</div>",
    "<div class='advertisement'><p>P</p></div>",
    "<form role='search'><label>S</label><button>S</button></form>",
    "<div class='breadcrumb'><a href='/'>S</a> &gt; <a href='/'>S</a></div>",
    "<div class='site-header'><h1>S</h1><p>S</p></div>",
    "<div class='alert notice'>P</div>",
]
INSIDE = [
    "<div class='ad'>P</div>",
    "<aside><p>P</p></aside>",
    "<aside class='related'><h3>S</h3><ul>L</ul></aside>",
    "<div class='share social'><a href='/'>S</a><a href='/'>S</a></div>",
    "<form class='newsletter'><p>P</p><input><button>S</button></form>",
    "<nav class='toc'><ul>L</ul></nav>",
    "<div class='promo'><p>P</p></div>",
]
AFTER = [
    "<footer>&copy; S &middot; P</footer>",
    "<footer><p>P</p><ul>L</ul></footer>",
    "<div id='footer'>&copy; S P</div>",
    "<section id='comments'><h3>S</h3><div class='comment'><p>P</p></div><div class='comment'><p>P</p><p>P</p></div></section>",
    "<div class='comments'><ul><li>P</li><li>P</li></ul><form><label>S</label></form></div>",
    "<div class='comment-content'><p>P</p></div>",
    "<aside><h3>S</h3><p>P</p></aside>",
    "<div class='sidebar widget'><h3>S</h3><ul>L</ul><p>P</p></div>",
    "<div class='related-posts'><h2>S</h2><p>P</p><p>P</p></div>",
    "<div class='newsletter-signup'><p>P</p></div>",
    "<div class='popup modal'><p>P</p></div>",
]
CONTAINERS = [
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ("<main><article>", "</article></main>"),
    ("<div class='content'>", "</div>"),
    ("<div id='main-content'><div class='post entry'>", "</div></div>"),
    ("<div class='article-body'>", "</div>"),
    ("<section>", "</section>"),
    ("<div>", "</div>"),
    ("", ""),
]
#: Elements around a whole page, named after its layout.
WRAPPERS = [
    ("", ""),
    ("<div class='has-sidebar'>", "</div>"),
    ("<div class='layout with-sidebar'><div class='inner'>", "</div></div>"),
    ("<div class='single-post comments-open'>", "</div>"),
    ("<div id='page' class='site'>", "</div>"),
]
CONTENT = [
    "<p data-main>P</p>",
    "<p data-main>P</p>",
    "<p data-main>P</p>",
    "<p data-main>S.</p>",
    "<p data-main>S</p>",
    "<p data-main>P <a href='/'>S</a> P</p>",
    "<div data-main>P</div>",
    "<h2 data-main>S</h2>",
    "<h3 data-main>S</h3>",
    "<ul data-main><li>S</li><li>P</li><li>S.</li></ul>",
    "<blockquote data-main><p>P</p></blockquote>",
    "<table data-main><tr><td>S</td><td>S</td></tr></table>",
    "<pre data-main>P</pre>",
    "<figure data-main><figcaption>S.</figcaption></figure>",
]
TITLES = ["<h1 data-main>S</h1>", "<h1 data-main>P</h1>", "<header data-main><h1>S</h1></header>", ""]


def _phrase(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(1, 11))) for _ in range(words))


def _fill(rng: random.Random, layout: str) -> str:
    out = []
    for char in layout:
        if char == "S":
            out.append(_phrase(rng, rng.randint(1, 6)).capitalize())
        elif char == "P":
            out.append(_phrase(rng, rng.randint(6, 120)).capitalize() + rng.choice(["."] * 4 + ["", "!", "?"]))
        elif char == "L":
            out.append("".join(f"<li><a href='/'>{_phrase(rng, rng.randint(1, 4))}</a></li>" for _ in range(rng.randint(2, 8))))
        else:
            out.append(char)
    return "".join(out)


def labelled_pages(n: int = 600, seed: int = 8) -> list[str]:
    """``n`` pages in HTML; the same seed gives the same pages."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        begin, end = rng.choice(CONTAINERS)
        body = [rng.choice(TITLES), *rng.choices(CONTENT, k=rng.randint(1, 12))]
        for extra in rng.sample(INSIDE, rng.choice([0, 0, 1, 2])):
            body.insert(rng.randint(1, len(body)), extra)
        before, after = rng.sample(BEFORE, rng.randint(0, 4)), rng.sample(AFTER, rng.randint(0, 4))
        opening, closing = rng.choice(WRAPPERS)
        layout = "".join([opening, *before, begin, *body, end, *after, closing])
        head = f"<head><title>{_phrase(rng, 5)}</title></head>"
        pages.append(f"<html>{head}<body>{_fill(rng, layout)}</body></html>")
    return pages
