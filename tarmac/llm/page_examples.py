"""Labelled pages to train main-text extraction on, assembled from common page parts.

All pages are invented.  An element with ``data-main="yes"`` belongs to the main text, one with
``data-main="no"`` does not; elements inside inherit the label.
"""

from __future__ import annotations

import random

# Names that sites give to the parts around an article, with the elements that carry them.
AROUND = {
    "nav div ul": "nav menu navigation navbar breadcrumb breadcrumbs pagination toc skip links tabs dropdown",
    "header div": "header masthead topbar logo branding banner site top",
    "footer div": "footer copyright legal bottom colophon imprint site",
    "aside div": "sidebar side widget rail related recommended recommendations popular trending more aside complementary tags",
    "div aside section": "ad ads advert advertisement advertising sponsor sponsored promo promotion dfp banner commercial",
    "div section p": "cookie cookies consent notice gdpr alert disclaimer popup modal overlay paywall warning message privacy",
    "form div": "form search login newsletter subscribe signup subscription contact register feedback",
    "div section ul ol": "comments comment reply replies respond discussion disqus responses commentlist thread",
    "div ul": "share sharing social follow buttons toolbar tools print meta actions",
}
MAIN = "article content main post entry story body text blog news page document prose copy hentry"
WRAPPERS = "wrapper container page outer layout row col grid wrap inner site app root"
PLAIN_TAGS = ("p", "p", "p", "p", "p", "h2", "h3", "ul", "ol", "blockquote", "pre", "table", "figure", "div", "dl")


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(w + rng.choice(("",) * 9 + (",", ".")) for w in words)


def _name(rng: random.Random, names: str) -> str:
    chosen = "-".join(rng.sample(names.split(), rng.choice((1, 1, 2))))
    return rng.choice((f' class="{chosen}"', f' class="{chosen}"', f' id="{chosen}"', f' class="x{rng.randint(1, 99)}"', ""))


def _main_block(rng: random.Random) -> str:
    tag = rng.choice(PLAIN_TAGS)
    if tag in ("ul", "ol"):
        return f"<{tag}>" + "".join(f"<li>{_words(rng, 3, 25)}</li>" for _ in range(rng.randint(2, 6))) + f"</{tag}>"
    if tag == "table":
        cells = "".join(f"<tr><td>{_words(rng, 1, 3)}</td><td>{_words(rng, 1, 6)}</td></tr>" for _ in range(3))
        return f"<table>{cells}</table>"
    if tag == "dl":
        return f"<dl><dt>{_words(rng, 1, 3)}</dt><dd>{_words(rng, 4, 20)}</dd></dl>"
    if tag == "figure":
        return f"<figure><img><figcaption>{_words(rng, 3, 15)}</figcaption></figure>"
    text = _words(rng, 1, 9) if tag[0] == "h" else _words(rng, 1, 90)
    return f"<{tag}>{text} <a>{_words(rng, 1, 3)}</a></{tag}>" if rng.random() < 0.2 else f"<{tag}>{text}</{tag}>"


def _around(rng: random.Random, kinds: list[str]) -> str:
    kind = rng.choice(kinds)
    tag, name = rng.choice(kind.split()), _name(rng, AROUND[kind])
    if not name and tag in ("div", "section", "p", "ul", "ol"):
        name = f' class="{rng.choice(AROUND[kind].split())}"'
    if "comments" in AROUND[kind] or rng.random() < 0.25:
        item = "li" if tag in ("ul", "ol") else "div"
        inside = "".join(f"<{item}><p>{_words(rng, 2, 40)}</p></{item}>" for _ in range(rng.randint(1, 4)))
    elif rng.random() < 0.5:
        inside = "<ul>" + "".join(f"<li><a>{_words(rng, 1, 5)}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>"
    else:
        inside = _words(rng, 1, 15) + (f" <a>{_words(rng, 1, 4)}</a>" if rng.random() < 0.5 else "")
    return f'<{tag}{name} data-main="no">{inside}</{tag}>'


def example_pages(number: int = 600, seed: int = 1) -> list[str]:
    """Labelled pages with an article among menus, adverts, forms, comments and the like."""
    rng = random.Random(seed)
    kinds = list(AROUND)
    pages = []
    for _ in range(number):
        blocks = [_main_block(rng) for _ in range(rng.randint(1, 14))]
        title = f"<h1>{_words(rng, 2, 12)}</h1>"
        blocks.insert(0, f"<header>{title}</header>" if rng.random() < 0.2 else title)
        if rng.random() < 0.4:  # parts that do not belong to the article stand inside it
            for _ in range(rng.randint(1, 2)):
                blocks.insert(rng.randint(1, len(blocks)), _around(rng, kinds))
        tag = rng.choice(("article", "article", "main", "div", "div", "section"))
        name = _name(rng, MAIN)
        if tag in ("div", "section") and not name:
            name = f' class="{rng.choice(MAIN.split())}"'
        if rng.random() < 0.15:  # the article stands in the body itself
            around = [_around(rng, kinds) for _ in range(rng.choice((0, 1, 1, 2)))]
            pages.append(f'<html><body data-main="yes">{"".join(around + blocks)}</body></html>')
            continue
        main = f'<{tag}{name} data-main="yes">{"".join(blocks)}</{tag}>'
        parts = [_around(rng, kinds) for _ in range(rng.randint(1, 4))] + [main] + [
            _around(rng, kinds) for _ in range(rng.randint(1, 4))]
        page = "".join(parts)
        for _ in range(rng.randint(0, 2)):
            page = f"<div{_name(rng, WRAPPERS)}>{page}</div>"
        pages.append(f"<html><body>{page}</body></html>")
    return pages
