"""Made-up page layouts to learn text extraction from.

Real pages differ without end in how they name and nest the same few parts. Each page here draws its parts, their
order, elements and class names at random, and marks the text of the article, so the learner sees which clues hold
across layouts: names where there are some, link share, length and neighbours where there are none.
"""

from __future__ import annotations

import random

MARK = "¤"  # starts every run of text that belongs to the article

_CONTENT = ["article", 'div class="article-body"', 'div class="post-content"', 'div class="entry"', 'div id="content"',
            'div class="story"', "main", 'section class="text"', 'div itemprop="articleBody"', "div", 'div class="main"',
            'article class="post"', 'div role="main"', "section", 'td class="content"']
_NAMES = {
    "menu": ["nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="navbar"', "ul", "div"],
    "header": ["header", 'div class="header"', 'div id="masthead"', 'div class="topbar"'],
    "footer": ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright legal"', 'div role="contentinfo"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div role="complementary"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div class="advert promo"', 'div class="sponsored"', 'aside class="promo"',
               'div class="banner"', 'p class="advertisement"'],
    "notice": ['div class="cookie-notice"', 'div id="consent"', 'div class="notice"', 'div class="alert gdpr"',
               'section class="popup"', 'div class="modal"', 'p class="notice"'],
    "comments": ['section class="comments"', 'div id="comments"', 'ol class="commentlist"', 'div class="disqus reply"',
                 'div class="comment"', 'section id="comments"'],
    "form": ["form", 'form class="newsletter"', 'div class="subscribe form"', 'form id="search"', 'form class="signup"'],
    "related": ['div class="related"', 'ul class="more"', 'section class="recommended"', 'div class="popular"'],
    "share": ['div class="share"', 'ul class="social"', 'div class="tags"', 'p class="breadcrumbs"', 'div class="pagination"'],
}


def _words(rng: random.Random, low: int, high: int) -> str:
    count = int(low * (high / low) ** rng.random())
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(count)) + rng.choice(["", ".", "."])


def _wrap(opening: str, inside: str) -> str:
    return f"<{opening}>{inside}</{opening.split()[0]}>"


def _part(rng: random.Random, kind: str) -> str:
    """A part of a page that isn't the article."""
    opening = rng.choice(_NAMES[kind])
    if kind in ("menu", "related", "share"):
        item = "li" if opening.startswith(("ul", "ol", "nav")) or rng.random() < 0.5 else "span"
        items = "".join(f'<{item}><a href="#">{_words(rng, 1, 9 if kind == "related" else 3)}</a></{item}>'
                        for _ in range(rng.randint(2, 9)))
        inside = f"<ul>{items}</ul>" if item == "li" and not opening.startswith(("ul", "ol")) else items
    elif kind == "comments":
        inside = "".join(f'<{tag}><p>{_words(rng, 3, 80)}</p></{tag}>' for tag in
                         [rng.choice(["div", 'div class="comment"', "li"]).split()[0]] * rng.randint(1, 6))
        inside = rng.choice(["", f"<h3>{_words(rng, 1, 3)}</h3>"]) + inside
    elif kind == "form":
        inside = f"<label>{_words(rng, 1, 5)}</label><input name=q><button>{_words(rng, 1, 2)}</button>"
        inside = rng.choice(["", f"<p>{_words(rng, 3, 20)}</p>"]) + inside
    elif kind in ("sidebar", "header"):
        inside = "".join(rng.choice([lambda: f"<h3>{_words(rng, 1, 4)}</h3>", lambda: f"<p>{_words(rng, 2, 40)}</p>",
                                     lambda: _part(rng, "menu"), lambda: _words(rng, 1, 12)])() for _ in range(rng.randint(1, 4)))
    else:
        text = _words(rng, 3, 45)
        inside = rng.choice([text, text, f"<p>{text}</p>", f'{text} <a href="#">{_words(rng, 1, 3)}</a>'])
        inside = ("&copy; " if kind == "footer" and rng.random() < 0.6 else "") + inside
    return _wrap(opening, inside)


def _article(rng: random.Random) -> str:
    blocks = [f"<h{rng.choice('112')}>{MARK}{_words(rng, 2, 16)}</h1>"] if rng.random() < 0.8 else []
    blocks = [b.replace("</h1>", f"</h{b[2]}>") for b in blocks]
    for _ in range(int(1 * 25 ** rng.random())):
        text = MARK + _words(rng, 1, 160)
        blocks.append(rng.choices([
            f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<p>{text} <a href='#'>{_words(rng, 1, 4)}</a></p>",
            f"<blockquote>{text}</blockquote>", f"<h2>{MARK}{_words(rng, 1, 8)}</h2>", f"<ul><li>{text}</li><li>{MARK}{_words(rng, 1, 20)}</li></ul>",
            f"<div>{text}</div>", f"<pre>{text}</pre>", f"<table><tr><td>{text}</td><td>{MARK}{_words(rng, 1, 5)}</td></tr></table>",
        ], [40, 4, 4, 8, 3, 8, 5, 5, 1, 2])[0])
    for kind in rng.choices(["advert", "share", "related", "form", "notice"], k=rng.choice([0, 0, 0, 1, 2])):
        blocks.insert(rng.randint(0, len(blocks)), _part(rng, kind))
    if rng.random() < 0.15:
        blocks.append(_part(rng, "comments"))
    return _wrap(rng.choice(_CONTENT), "".join(blocks))


def training_page(rng: random.Random) -> str:
    """One page, with :data:`MARK` before every run of article text."""
    before = [_part(rng, k) for k in ("header", "menu", "notice", "advert", "share", "form") if rng.random() < 0.4]
    after = [_part(rng, k) for k in ("share", "related", "comments", "sidebar", "advert", "form", "notice") if rng.random() < 0.35]
    rng.shuffle(before)
    rng.shuffle(after)
    if rng.random() < 0.3:
        before.append(_part(rng, "sidebar"))
    if rng.random() < 0.8:
        after.append(_part(rng, "footer"))
    middle = _article(rng)
    if rng.random() < 0.4:
        split = rng.randint(0, len(after))
        middle, after = _wrap(rng.choice(["div", 'div class="page"', "main", 'div id="main"']), middle + "".join(after[:split])), after[split:]
    page = "".join([*before, middle, *after])
    return f"<body>{_wrap('div', page) if rng.random() < 0.3 else page}</body>"
