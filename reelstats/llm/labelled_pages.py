"""Made-up web pages with each text block labelled, for training the block tagger.

Pages are put together by rule from the containers that sites commonly use for
an article and for everything around it.  Words are random letters, so only
structure and the shape of a text can be learned.
"""

from __future__ import annotations

import random

# Put at the start of each block of main text; taken off again when the page is read.
MAIN_MARK = "\ue000"

MAIN_CONTAINERS = (
    "<article>", "<main>", "<main><article>", '<div class="post">', '<div class="entry-content">', '<div id="content">',
    '<div class="article-body">', '<section class="story">', '<div id="main"><div class="text">', "<div>", "<div><div>", "",
)
AROUND = {
    "links": ("<nav>", '<ul class="menu">', '<div class="breadcrumbs">', '<div id="navigation">', '<div class="related links">', '<aside class="sidebar">', '<div class="tags share social">', '<div class="pagination pager">'),
    "sentence": (
        '<div class="ad">', '<div class="advert sponsored">', '<div class="promo banner">', '<div class="cookie-notice">', '<div id="consent" role="dialog">',
        '<div class="newsletter subscribe">', '<div class="popup modal">', "<header>", "<footer>", '<div id="footer">', '<div class="copyright legal">', "<aside>",
        "<form>", '<form class="search"><label>', '<div class="notice alert">', '<div class="header top">', '<div class="author-bio byline">',
    ),
    "paragraphs": ('<section class="comments">', '<div id="comments"><div class="comment">', '<ol class="comment-list"><li>', '<div class="replies discussion">', '<div class="sidebar widget">', "<aside>"),
}


def _closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(opening.split("<")[1:]))


def _sentence(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice((".", ".", ".", "?", "", "", " |", "%"))


def _surroundings(rng: random.Random) -> str:
    kind = rng.choices(list(AROUND), weights=(3, 4, 2))[0]
    opening = rng.choice(AROUND[kind])
    if kind == "links":
        inner = "".join(f'<li><a href="/x">{_sentence(rng, 1, 3).rstrip('.?')}</a></li>' for _ in range(rng.randint(2, 8)))
    elif kind == "sentence":
        inner = _sentence(rng, 3, 20)
    else:
        inner = "".join(f"<p>{_sentence(rng, 3, 40)}</p>" for _ in range(rng.randint(1, 4)))
    return opening + inner + _closing(opening)


def labelled_page(rng: random.Random) -> str:
    """One page whose main blocks start with MAIN_MARK."""
    container = rng.choice(MAIN_CONTAINERS)
    blocks = [f"<h1>{MAIN_MARK}{_sentence(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        tag = rng.choices(("p", "h2", "li", "blockquote", "pre", "td"), weights=(20, 2, 2, 1, 1, 1))[0]
        text = _sentence(rng, 1, 5) if tag == "h2" or rng.random() < 0.2 else _sentence(rng, 5, 90)
        blocks.append(f"<{tag}>{MAIN_MARK}{text}</{tag}>")
        if rng.random() < 0.06:
            blocks.append(_surroundings(rng))
    if rng.random() < 0.2:
        blocks.append(_surroundings(rng))
    before = "".join(_surroundings(rng) for _ in range(rng.randint(0, 4)))
    after = "".join(_surroundings(rng) for _ in range(rng.randint(0, 4)))
    return f"<html><body>{before}{container}{''.join(blocks)}{_closing(container)}{after}</body></html>"


def labelled_pages(count: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
