"""Labelled example pages for training the block labeller, composed at random from page parts."""

from __future__ import annotations

import random

_SYLLABLES = "an ber con da el fi gra ho in jo ka lo mi nu or pe qui ra sto tu ve wi xa yo ze ch th ent ion".split()

# Class or id names that sites give to the article and to what surrounds it.
_MAIN = "content post entry article story main-content post-body article-body entry-content page-content text body".split()
_AROUND = {
    "menu": "nav menu navbar navigation breadcrumbs main-menu tabs".split(),
    "header": "header masthead top-bar site-header branding".split(),
    "footer": "footer site-footer bottom copyright legal colophon".split(),
    "sidebar": "sidebar aside widget related recommended trending popular more-stories".split(),
    "notice": "cookie cookie-banner notice consent alert banner gdpr disclaimer popup modal".split(),
    "advert": "ad ads advert advertisement sponsored promo sponsor partner-offer".split(),
    "form": "newsletter subscribe signup search-form login contact-form".split(),
    "comments": "comments comment reply discussion comment-list responses disqus".split(),
    "share": "share social share-buttons follow tags byline-links".split(),
}
# What such parts often say.
_SAYINGS = {
    "menu": ["Home", "About us", "Contact", "News", "Products", "Sign in", "Sitemap"],
    "header": ["Welcome to our site", "Skip to content", "Search", "Menu"],
    "footer": ["© 2024 All rights reserved.", "Privacy policy", "Terms of use", "Imprint", "Powered by us"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Recent posts"],
    "notice": ["We use cookies to improve your experience.", "Accept all cookies", "This site uses cookies", "Please enable scripts."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save", "Limited offer"],
    "form": ["Subscribe to our newsletter", "Your email address", "Send", "Sign up"],
    "comments": ["Leave a reply", "3 comments", "Reply", "Great post, thanks!", "Log in to comment"],
    "share": ["Share on social media", "Tweet", "Print this page", "Follow us"],
}


def _prose(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    for i in range(rng.randint(5, 12), len(words), rng.randint(6, 14)):
        words[i - 1] += rng.choice([".", ".", ",", ";"])
    return " ".join(words).capitalize() + rng.choice([".", ".", "?", ""])


def _part(rng: random.Random, kind: str) -> list[tuple[str, str | None]]:
    tag = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}.get(kind, "div")
    tag = tag if rng.random() < 0.6 else rng.choice(["div", "section", "div"])
    plain = tag not in ("div", "section") and rng.random() < 0.5
    name = "" if plain else f' {rng.choice(["class", "id"])}="{rng.choice(_AROUND[kind])}"'
    listed = kind in ("menu", "share") or rng.random() < 0.3
    out: list[tuple[str, str | None]] = [(f"<{tag}{name}>" + "<ul>" * listed, None)]
    for _ in range(rng.randint(1, 7 if listed else 3)):
        long = kind in ("comments", "sidebar", "notice", "advert", "footer") and rng.random() < 0.5
        text = _prose(rng, 4, 40) if long else rng.choice(_SAYINGS[kind]) if rng.random() < 0.6 else _prose(rng, 1, 5)
        inner = "li" if listed else rng.choice(["p", "div", "span", "h3", "p"])
        link = kind in ("menu", "share") or rng.random() < 0.3
        out += [(f"<{inner}>" + '<a href="/x">' * link, None), (text, "around"), ("</a>" * link + f"</{inner}>", None)]
        if inner == "span":
            out.append(("<br><hr>", None))
    return out + [("</ul>" * listed + f"</{tag}>", None)]


def _article(rng: random.Random) -> list[tuple[str, str | None]]:
    tag = rng.choice(["article", "article", "main", "div", "div", "section", "td"])
    name = "" if tag in ("article", "main") and rng.random() < 0.6 else f' {rng.choice(["class", "id"])}="{rng.choice(_MAIN)}"'
    out: list[tuple[str, str | None]] = [(f"<{tag}{name}>", None)]
    if rng.random() < 0.8:
        out += [("<h1>", None), (_prose(rng, 3, 14), "main"), ("</h1>", None)]
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        inner = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "div", "td"])
        low, high = (2, 8) if inner == "h2" else (3, 20) if inner in ("li", "td") else rng.choice([(1, 1), (1, 4), (3, 12), (20, 120)])
        bold = rng.random() < 0.1
        out += [(f"<{inner}>" + "<b>" * bold, None), (_prose(rng, low, high), "main"), (f"</{inner}>" * (not bold), None)]
        if rng.random() < 0.07:
            out += _part(rng, rng.choice(["advert", "share", "sidebar", "form"]))
    if rng.random() < 0.2:
        out += _part(rng, rng.choice(["comments", "share"]))
    return out + [(f"</{tag}>", None)]


def example_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page, and for each of its text blocks whether it belongs to the article."""
    before = [k for k in ("notice", "header", "menu", "advert", "sidebar", "form") if rng.random() < 0.45]
    after = [k for k in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.45]
    parts = [p for kind in before for p in _part(rng, kind)] + (_article(rng) if rng.random() < 0.97 else [])
    parts += [p for kind in after for p in _part(rng, kind)]
    wrapped = rng.random() < 0.4
    page = "<html><body>" + '<div class="wrapper">' * wrapped + "".join(text for text, _ in parts) + "</body></html>"
    return page, [label == "main" for _, label in parts if label]
