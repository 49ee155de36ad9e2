"""Synthetic labelled training pages: placeholder text in random layouts.

Useful when no labelled data is available. A model trained on a crawl of a few sites overfits to
their templates. These pages vary the way real ones do: semantic tags, descriptive or opaque class
names, and the boilerplate around and inside the article. Node features do not depend on the actual
words, so placeholder text works as well as real prose.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Maps each page component to its semantic tag, if any, and commonly used class names.
_MARKUP = {
    "article": ("article", "post entry story article-body content main-content"),
    "text": ("section", "entry-content post-body story-text"),
    "main": ("main", "main page container"),
    "title": ("header", "entry-header post-title title"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu navbar breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget related-posts right-rail"),
    "footer": ("footer", "footer site-footer legal"),
    "advert": ("div", "ad advert promo sponsored ad-slot"),
    "notice": ("div", "cookie-banner notice consent popup"),
    "form": ("form", "newsletter subscribe search"),
    "social": ("div", "share social-links tags"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment reply item"),
}
_SYLLABLES = "la mi ro ten sua vel dor in et qui".split()


class _PageGenerator:
    """Generates one random page. ``main_text`` collects the text blocks of its article."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._random.choice((0, 0, 0.6, 1, 1))
        self._named = self._random.choice((0, 0.7, 1, 1))
        self._paragraph_tag = self._random.choice(("p", "p", "p", "p", "div"))
        self._wraps_paragraphs = self._chance(0.1)
        self.main_text: list[str] = []

    def html(self) -> str:
        article = self._article()
        comments_inside = self._chance(0.3)
        comments = self._maybe(0.5, self._comments)
        if self._chance(0.93):
            article = self._part("article", article + comments * comments_inside)
        column = self._maybe(0.2, self._menu) + self._maybe(0.3, self._advert) + article
        column += self._maybe(0.2, self._sidebar) + comments * (not comments_inside)
        columns = [self._part("main", column) if self._chance(0.5) else column]
        columns.insert(self._random.randint(0, 1), self._maybe(0.6, self._sidebar))
        if self._chance(0.1):
            rows = [
                [self._links()],
                columns,
                [self._random.choice((self._footer, self._blurb))()],
            ]
            return f"<table>{''.join('<tr><td>' + '<td>'.join(row) for row in rows)}</table>"
        body = [self._maybe(0.6, self._header), self._maybe(0.7, self._menu)]
        body += [self._maybe(0.3, self._advert), self._nested("".join(columns))]
        body += [self._maybe(0.2, self._form), self._maybe(0.85, self._footer)]
        body.insert(
            self._random.choice((0, 2, len(body))), self._maybe(0.4, self._notice)
        )
        if self._chance(0.06):
            return article
        return f"<html><body>{self._nested(''.join(body))}</body></html>"

    def bare_html(self) -> str:
        """Generate a page with main text only and no boilerplate."""
        return self._maybe(
            0.5, lambda: self._kept("h1", self._words(2, 9))
        ) + self._paragraphs(0)

    def empty_html(self) -> str:
        """Generate a page with boilerplate only and no article."""
        self._semantic = self._named = 1
        parts = (
            self._header,
            self._menu,
            self._advert,
            self._form,
            self._notice,
            self._footer,
        )
        return "".join(
            self._maybe(0.5, part) for part in (*parts, self._sidebar, self._comments)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, generate) -> str:
        return generate() if self._chance(probability) else ""

    def _several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        def make_word() -> str:
            return (
                "".join(self._random.choices(_SYLLABLES, k=self._random.randint(1, 3)))
                + " "
            )

        return self._several(min_words, max_words, make_word).strip().capitalize()

    def _prose(self, max_words: int = 60) -> str:
        return self._words(
            1, self._random.choice((4, max_words // 3, max_words))
        ) + "." * self._chance(0.85)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.3):
            return self._several(2, 6, lambda: self._link(max_words))
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _nested(self, content: str) -> str:
        depth = self._random.choice((0, 0, 0, 1, 2))
        return "<div>" * depth + content + "</div>" * depth

    def _part(self, kind: str, content: str) -> str:
        semantic_tag, class_names = _MARKUP[kind]
        tag = semantic_tag if self._chance(self._semantic) else "div"
        semantic_tag_only = tag not in ("div", "section") and self._chance(0.5)
        has_descriptive_class = self._chance(self._named) and not semantic_tag_only
        class_name = (
            self._random.choice(class_names.split()) if has_descriptive_class else "x1"
        )
        if tag == "div" and "<" not in content and self._chance(0.3):
            return f'<p class="{class_name}">{content}</p>'
        return f'<{tag} class="{class_name}">{self._nested(content)}</{tag}>'

    def _kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        words = text.split()
        if len(words) > 4 and self._chance(0.25):
            link_end = self._random.randint(1, min(5, len(words) // 2))
            text = f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        if tag == "p" and self._wraps_paragraphs:
            return f"<div><p>{text}</p></div>"
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<br><br>"

    def _article(self) -> str:
        tag = self._random.choice(("h1", "h1", "h1", "h1", "h2"))
        title = self._maybe(0.9, lambda: self._kept(tag, self._prose(12)))
        if title and self._chance(0.2):
            title = self._part("title", title)
        text = self._paragraphs(self._random.choice((0, 0, 0.25)))
        text = self._part("text", text) if self._chance(0.3) else text
        if self._chance(0.15):
            text += self._maybe(0.5, self._advert) + self._part(
                "text", self._paragraphs(0)
            )
        return (
            title
            + text
            + self._maybe(0.2, self._social)
            + self._maybe(0.1, self._footer)
        )

    def _paragraphs(self, boilerplate_rate: float) -> str:
        tag = "" if self._chance(0.08) else self._paragraph_tag

        def make_table_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._kept('td', self._words(1, 4)))}</tr>"

        extras = (
            lambda: self._kept(
                self._random.choice(("h2", "h3", "h4")), self._words(1, 8)
            ),
            lambda: f"<ul>{self._several(1, 4, lambda: self._kept('li', self._prose(30)))}</ul>",
            lambda: f"<ol>{self._several(1, 4, lambda: self._kept('li', self._prose(30)))}</ol>",
            lambda: f"<blockquote>{self._kept('p', self._prose())}</blockquote>",
            lambda: self._kept(
                self._random.choice(("blockquote", "pre")), self._prose()
            ),
            lambda: f"<figure><img>{self._kept('figcaption', self._prose(20))}</figure>",
            lambda: f"<table>{self._several(1, 2, make_table_row)}</table>",
        )
        boilerplate = (
            self._advert,
            self._advert,
            self._social,
            self._form,
            self._related,
        )

        def make_paragraph() -> str:
            text = self._kept(tag, self._prose(120)) + self._maybe(
                0.2, self._random.choice(extras)
            )
            return text + self._maybe(
                boilerplate_rate * self._named, self._random.choice(boilerplate)
            )

        return self._several(1, self._random.choice((2, 6, 14)), make_paragraph)

    def _blurb(self, max_words: int = 30) -> str:
        return self._random.choice(("{}", "<p>{}</p>")).format(self._prose(max_words))

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.6) else self._words(1, 3)
        logo = self._random.choice(("<h1>{}</h1>", "<div>{}</div>", "{}")).format(
            site_name
        )
        extras = self._maybe(0.4, self._blurb) + self._maybe(0.4, self._menu)
        return self._part("header", logo + extras)

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _advert(self) -> str:
        return self._part("advert", self._blurb() + self._maybe(0.4, self._link))

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(45) + "<button>OK</button>" * self._chance(0.5)
        )

    def _form(self) -> str:
        return self._part("form", self._blurb() + "<input><button>Go</button>")

    def _social(self) -> str:
        return self._part(
            "social", self._maybe(0.5, lambda: self._words(1, 2)) + self._links(1)
        )

    def _heading(self) -> str:
        return self._random.choice(("<h2>{}</h2>", "<h3>{}</h3>", "")).format(
            self._words(1, 3)
        )

    def _related(self) -> str:
        return self._part("sidebar", self._heading() + self._links(8))

    def _sidebar(self) -> str:
        def make_widget() -> str:
            content = (
                self._links(8) if self._chance(0.5) else f"<p>{self._prose(90)}</p>"
            )
            return self._nested(self._heading() + content)

        return self._part("sidebar", self._several(1, 3, make_widget))

    def _comments(self) -> str:
        def make_comment() -> str:
            author = self._random.choice((self._link(2), self._words(1, 2), ""))
            text = self._several(1, 2, lambda: f"<p>{self._prose(120)}</p>")
            return self._part(
                "comment", f"<div>{author}</div>{text}{self._maybe(0.3, self._link)}"
            )

        comments = self._heading() + self._several(1, 5, make_comment)
        return self._part("comments", comments + self._maybe(0.3, self._form))

    def _footer(self) -> str:
        return self._part("footer", self._maybe(0.4, self._links) + self._blurb(45))


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` (html, main text) pairs. Some pages have no boilerplate, some no article."""
    for index in range(count):
        page = _PageGenerator(seed * 2**32 + index)
        html = {0: page.bare_html, 1: page.empty_html}.get(index % 16, page.html)()
        yield html, "\n".join(page.main_text)
