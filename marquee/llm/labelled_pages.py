"""Labelled example pages for training the main-text model.

The pages are put together from layouts that are common on the web, with
invented words. Main text carries ``data-main="1"``, everything else
``data-main="0"``.
"""

from __future__ import annotations

import random

#: Names that sites give to containers of the main text.
MAIN_NAMES = ("content", "post", "entry", "article", "story", "text", "body", "main", "post-content", "article-body", "entry-content", "")
#: Names of containers around it, by what they hold.
OTHER_NAMES = {
    "menu": ("nav", "menu", "navigation", "navbar", "breadcrumbs", "toolbar", "toc", "tabs", "pagination"),
    "header": ("header", "masthead", "topbar", "site-header", "banner", "logo", "branding"),
    "footer": ("footer", "site-footer", "copyright", "legal", "bottom", "colophon", "credits"),
    "side": ("sidebar", "aside", "widget", "related", "recommended", "trending", "popular", "more-stories", "tags", "right-column"),
    "notice": ("cookie", "cookie-notice", "consent", "notice", "alert", "gdpr", "popup", "modal", "overlay", "message", "warning"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "sponsor", "banner-ad"),
    "form": ("newsletter", "subscribe", "signup", "login", "search", "contact-form", "register"),
    "comments": ("comments", "comment", "comment-list", "responses", "discussion", "replies", "reader-comments", "disqus", "reply"),
    "share": ("share", "social", "follow", "share-buttons", "author-bio", "byline"),
}
_SYLLABLES = ("an", "be", "co", "der", "el", "fi", "gra", "ho", "in", "ja", "ku", "lo", "mi", "na", "or", "pe", "qui", "ra", "so", "ti", "un", "ve", "wi", "xa", "yo", "zu")


class _Writer:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def sentence(self, least: int, most: int, end: str = ".") -> str:
        words = ["".join(self.pick.choices(_SYLLABLES, k=self.pick.randint(1, 4))) for _ in range(self.pick.randint(least, most))]
        return " ".join(words).capitalize() + end

    def prose(self) -> str:
        return " ".join(self.sentence(1, 20) for _ in range(self.pick.choice((1, 1, 2, 4, 8))))

    def links(self) -> str:
        items = "".join(f'<li><a href="/x">{self.sentence(1, 5, "")}</a></li>' for _ in range(self.pick.randint(2, 7)))
        return f"<ul>{items}</ul>"

    def box(self, kind: str, inner: str, tags: tuple[str, ...]) -> str:
        tag = self.pick.choice(tags)
        name = self.pick.choice(OTHER_NAMES[kind])
        given = f' {self.pick.choice(("class", "class", "id"))}="{name}"' if tag in ("div", "section", "ul") or self.pick.random() < 0.5 else ""
        return f'<{tag}{given} data-main="0">{inner}</{tag}>'

    def other(self, kind: str) -> str:
        say = self.pick.random() < 0.5
        if kind == "menu":
            return self.box(kind, self.links(), ("nav", "nav", "div", "ul"))
        if kind == "header":
            return self.box(kind, f'<a href="/">{self.sentence(1, 3, "")}</a><p>{self.sentence(2, 8)}</p>', ("header", "div"))
        if kind == "footer":
            return self.box(kind, f"&copy; {self.sentence(1, 4, '')} &middot; {self.sentence(2, 9)}" + (self.links() if say else ""), ("footer", "footer", "div"))
        if kind == "side":
            return self.box(kind, f"<h3>{self.sentence(1, 4, '')}</h3>" + (self.links() if say else f"<p>{self.prose()}</p>"), ("aside", "aside", "div", "section"))
        if kind == "form":
            return self.box(kind, f"<p>{self.sentence(3, 12)}</p><label>{self.sentence(1, 2, '')}</label><input><button>{self.sentence(1, 2, '')}</button>", ("form", "form", "div"))
        if kind == "comments":
            name = self.pick.choice(("comment", "reply", "response"))
            tag = self.pick.choice(("div", "article", "li"))
            said = [f'<{tag} class="{name}"><b>{self.sentence(1, 2, "")}</b><p>{self.prose()}</p></{tag}>' for _ in range(self.pick.randint(1, 4))]
            return self.box(kind, f"<h3>{self.sentence(1, 3, '')}</h3>" + "".join(said), ("div", "section"))
        if kind == "share":
            return self.box(kind, self.links() if say else f"<span>{self.sentence(1, 6, '')}</span>", ("div",))
        return self.box(kind, self.prose() if say else f"<p>{self.prose()}</p>", ("div", "div", "section", "aside"))

    def piece(self) -> str:
        kind = self.pick.random()
        if kind < 0.7:
            return f"<p>{self.prose()}</p>"
        if kind < 0.78:
            return f"<h2>{self.sentence(1, 7, '')}</h2>"
        if kind < 0.84:
            return "<ul>" + "".join(f"<li>{self.sentence(2, 12)}</li>" for _ in range(3)) + "</ul>"
        if kind < 0.88:
            return f"<blockquote>{self.prose()}</blockquote>"
        if kind < 0.92:
            return f"<pre>{self.sentence(3, 12, '')}</pre>"
        if kind < 0.95:
            return f"<table><tr><td>{self.sentence(1, 3, '')}</td><td>{self.sentence(1, 3, '')}</td></tr></table>"
        if kind < 0.97:
            return f"<figure><img><figcaption>{self.sentence(3, 9)}</figcaption></figure>"
        return f'<p>{self.sentence(2, 9)} <a href="/y">{self.sentence(1, 4, "")}</a> {self.sentence(2, 9)}</p>'

    def page(self) -> str:
        some = lambda kinds, share: [self.other(k) for k in kinds if self.pick.random() < share]
        inner = [f"<h1>{self.sentence(2, 10, self.pick.choice(('', '.')))}</h1>"] + [self.piece() for _ in range(self.pick.randint(1, 9))]
        if self.pick.random() < 0.2:
            inner[0] = f"<header>{inner[0]}</header>"
        for extra in some(("advert", "share", "side", "form", "notice"), 0.15):
            inner.insert(self.pick.randint(1, len(inner)), extra)
        inner += some(("comments", "share"), 0.2)
        tag, name = self.pick.choice(("article", "article", "main", "div", "section")), self.pick.choice(MAIN_NAMES)
        if tag in ("div", "section"):
            name = name or "content"
        main = f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""} data-main="1">{"".join(inner)}</{tag}>'
        before = some(("header", "menu", "notice", "advert", "form", "side"), 0.5)
        after = some(("comments", "side", "advert", "share", "form", "menu", "notice"), 0.35) + some(("footer",), 0.85)
        self.pick.shuffle(before)
        body = "".join(before) + main + "".join(after)
        if self.pick.random() < 0.3:
            body = f'<div class="{self.pick.choice(("wrapper", "container", "page", "layout"))}">{body}</div>'
        return f"<html><head><title>x</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 600, seed: int = 5) -> list[str]:
    """``count`` different pages; the same ones for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
