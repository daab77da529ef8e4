"""Generate labelled synthetic training pages from common article and boilerplate layouts.

The text is filler, since no feature depends on the words. Each page samples its own rates of semantic tags and
descriptive class names, which may be zero, so the model also learns to classify from structure alone.
"""

import random
from collections.abc import Callable

from amberline.llm.main_text.dom import CUES, DomForest

_FILLER_WORDS = (
    "a an of the some words that stand here without meaning anything whatsoever".split()
)
_NEUTRAL_CLASS_NAMES = (
    "",
    "",
    "box",
    "row",
    "col",
    "inner",
    "container",
    "wrap",
    "block",
    "x7",
)
# Boilerplate-like class names that real pages also use on elements containing the article.
_MISLEADING_CLASS_NAMES = "ads-enabled comments-open content-sidebar-wrap nav-closed page-form site-content widget".split()

FragmentFactory = Callable[[], str]


def composed_page(seed: int) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and main text blocks."""
    generator = _PageGenerator(seed)
    html = generator.page()
    return html, [text for text in DomForest(generator.main).texts if text]


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tag_rate = self.choice((0, 0, 0.6, 1, 1))
        self.name_rate = self.choice((0, 0, 0.7, 0.95, 1, 1))
        self.paragraph_tag = self.choice(["p"] * 6 + ["div"])
        self.clutter = self.choice((0.3, 1, 1))
        self.block_wrappers = self.choice([0] * 10 + [1, 2])
        self.main: list[str] = []

    def page(self) -> str:
        if self.chance(0.06):
            return self.choice(
                (self.article, self.article, self.passages, self.bare_text)
            )()
        article = self.article() if self.chance(0.97) else self.box("article", "")
        suffix = self.some(
            0.3, self.links, self.teasers, self.advert, self.form
        ) + self.some(0.55, self.comments)
        main_column = (
            self.some(0.25, self.menu, self.advert, self.notice) + article + suffix
        )
        columns = [
            self.box("main", main_column) if self.chance(0.6) else main_column,
            self.some(0.6, self.sidebar),
        ]
        self.shuffle(columns)
        top = (
            self.some(0.3, self.notice)
            + self.some(0.7, self.header, self.menu)
            + self.some(0.3, self.advert)
        )
        bottom = (
            self.some(0.2, self.advert, self.form)
            + self.some(0.9, self.footer)
            + self.some(0.2, self.notice)
        )
        if self.chance(0.1):
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([top], columns, [bottom])
            )
            body = "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        else:
            body = top + self.wrapped("".join(columns)) + bottom
        return f"<html><head></head><body>{self.wrapped(body)}</body></html>"

    def article(self) -> str:
        title_tag = self.choice(["h1"] * 6 + ["h2"])
        make_text = self.choice([self.words] * 9 + [self.link])
        title = (
            self.content(f"<{title_tag}>{make_text(1, 14)}</{title_tag}>")
            if self.chance(0.85)
            else ""
        )
        header = title + self.some(
            0.15, lambda: self.content(self.box("byline", self.words(2, 6)))
        )
        if self.chance(0.2):
            header = self.box(self.choice(("header", "header", None)), header)
        if self.chance(0.3):
            count = self.choice((2, 2, 3, 5, 9))
            has_subheadings = self.chance(0.5)
            sections = [
                self.some(has_subheadings, self.subheading) + self.passages(4 / count)
                for _ in range(count)
            ]
            if self.chance(0.5):
                header, sections[0] = "", header + sections[0]
            intro = sections.pop(0) if self.chance(0.25) else ""
            body = intro + self.some(0.4, self.marked(self.advert)).join(
                self.box(None, part) for part in sections
            )
        elif self.chance(0.1):
            # Paragraphs separated only by line breaks are parsed as a single block.
            body = self.content(self.paragraph(self.prose(250)))
        else:
            body = self.passages()
        if self.chance(0.35):
            body = self.box("content", body)
        elif self.chance(0.05):
            # Site builders wrap every part of a page in a widget, including the article.
            header, body = (
                f'<div class="widget">{self.wrapped(part)}</div>'
                for part in (header, body)
            )
        footer = self.some(0.3, self.links) + self.some(
            0.1, self.marked(self.comments), self.marked(self.footer)
        )
        cue = self.choice(("article", "article", "article", "main", "content", None))
        if self.chance(0.1):
            return header + self.box(cue, body + footer)
        return self.box(cue, header + body + footer)

    def passages(self, typical_count: float = 3) -> str:
        parts = [self.block(self.paragraph(self.prose(45)))]
        for _ in range(min(25, int(typical_count * self.lognormvariate(0, 1)))):
            if self.chance(0.12):
                make_boilerplate = self.choice(
                    (self.advert, self.sidebar, self.form, self.notice, None)
                )
                parts.append(
                    self.marked(make_boilerplate)()
                    if make_boilerplate
                    else self.links()
                )
            parts.append(self.some(0.08, self.subheading))
            parts.append(
                self.block(
                    self.inset()
                    if self.chance(0.15)
                    else self.paragraph(self.prose(35))
                )
            )
        return "".join(parts)

    def block(self, markup: str) -> str:
        """Nest an article block in ``block_wrappers`` elements, as a CMS editor might, and label it as main text."""
        for _ in range(self.block_wrappers):
            markup = self.box(None, markup)
        return self.content(markup)

    def subheading(self) -> str:
        return self.content(
            f"<h2>{self.choice([self.words] * 4 + [self.link])(1, 9)}</h2>"
        )

    def bare_text(self) -> str:
        return self.content(self.prose(8))

    def inset(self) -> str:
        items = "".join(f"<li>{self.prose(10)}</li>" for _ in self.times(1, 5))
        rows = "".join(
            f"<tr><td>{self.prose(3)}</td><td>{self.prose(5)}</td></tr>"
            for _ in self.times(1, 3)
        )
        terms = "".join(
            f"<dt>{self.words(1, 4)}<dd>{self.blurb(20)}" for _ in self.times(1, 3)
        )
        quote = self.choice((self.prose(25), self.paragraph(self.prose(25))))
        figure = f"<figure><img><figcaption>{self.prose(9)}</figcaption></figure>"
        blocks = (
            f"<ul>{items}</ul>",
            f"<table>{rows}</table>",
            f"<blockquote>{quote}</blockquote>",
        )
        markup = self.choice(
            (*blocks, f"<dl>{terms}</dl>", f"<pre>{self.prose(20)}</pre>", figure)
        )
        return self.box(None, markup) if self.chance(0.2) else markup

    def menu(self) -> str:
        return self.box("menu", self.link_list(1, 2))

    def links(self) -> str:
        return self.box(
            "related",
            self.some(0.6, self.label) + self.link_list(1, self.choice((2, 9))),
        )

    def header(self) -> str:
        tag = self.choice(("h1", "div", "div", "p"))
        site_name = f"<{tag}>{self.choice((self.link, self.words))(1, 3)}</{tag}>"
        return self.box(
            "header",
            site_name + self.some(0.4, lambda: self.blurb(9), self.menu, self.form),
        )

    def footer(self) -> str:
        return self.box(
            "footer",
            self.some(0.4, self.menu, lambda: self.paragraph(self.prose(25)))
            + self.blurb(12),
        )

    def sidebar(self) -> str:
        factories = (
            self.links,
            self.teasers,
            self.advert,
            lambda: self.label() + self.paragraph(self.prose(30)),
        )
        return self.box(
            "sidebar", "".join(self.choice(factories)() for _ in self.times(1, 3))
        )

    def teasers(self) -> str:
        cue = self.choice(("article", None, None))
        cards = (
            self.box(cue, f"<h3>{self.link(3, 9)}</h3>{self.blurb(18)}")
            for _ in self.times(1, 4)
        )
        return self.box("related", self.some(0.5, self.label) + "".join(cards))

    def notice(self) -> str:
        return self.box(
            "notice",
            self.blurb(22)
            + self.some(0.5, lambda: "<button></button>", lambda: self.link(1, 3)),
        )

    def advert(self) -> str:
        return self.box(
            "advert", self.link(2, 12) if self.chance(0.3) else self.blurb(14)
        )

    def form(self) -> str:
        fields = "".join(
            f"<label>{self.words(1, 3)}</label><input>" for _ in self.times(1, 2)
        )
        return self.box(
            "form",
            self.some(0.5, self.label, lambda: self.paragraph(self.prose(15))) + fields,
        )

    def comments(self) -> str:
        cue = self.choice(("comment", "comment", "article", None))
        is_list = self.chance(0.3)
        has_author = self.chance(0.7)
        has_reply_link = self.chance(0.4)
        typical_words = self.randint(10, 60)

        def make_comment() -> str:
            author = (
                self.box("byline", self.choice((self.link, self.words))(1, 4))
                * has_author
            )
            markup = self.box(
                cue,
                author
                + self.paragraph(self.prose(typical_words))
                + self.link(1, 1) * has_reply_link,
            )
            return f"<li>{markup}</li>" if is_list else markup

        entries = "".join(make_comment() for _ in self.times(1, 6))
        thread = f"<ol>{entries}</ol>" if is_list else entries
        return self.box(
            "comment", self.some(0.7, self.label) + thread + self.some(0.3, self.form)
        )

    def box(self, cue: str | None, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element that may indicate ``cue`` through a semantic tag or class name."""
        tags, class_names = (text.split() for text in CUES.get(cue, ("", "")))
        is_semantic = cue != "byline" and tags and self.chance(self.tag_rate)
        is_named = class_names and self.chance(self.name_rate)
        is_paragraph = is_named and "<" not in inner_html and self.chance(0.4)
        tag = tags[0] if is_semantic else "p" if is_paragraph else "div"
        return f'<{tag} class="{self.choice(class_names if is_named else _NEUTRAL_CLASS_NAMES)}">{inner_html}</{tag}>'

    def marked(self, factory: FragmentFactory) -> FragmentFactory:
        """Wrap ``factory`` to force descriptive class names, which distinguish boilerplate inside an article."""

        def wrapper() -> str:
            original_rate, self.name_rate = self.name_rate, 1
            markup, self.name_rate = factory(), original_rate
            return markup

        return wrapper

    def wrapped(self, inner_html: str) -> str:
        for _ in self.times(0, 2):
            class_name = self.choice(
                _MISLEADING_CLASS_NAMES if self.chance(0.15) else _NEUTRAL_CLASS_NAMES
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def content(self, markup: str) -> str:
        self.main.append(markup)
        return markup

    def link_list(self, min_words: int, max_words: int) -> str:
        links = [self.link(min_words, max_words) for _ in self.times(1, 7)]
        if self.chance(0.35):
            return self.choice((" ", " | ")).join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self.words(min_words, max_words)}</a>"

    def label(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def blurb(self, typical_words: int) -> str:
        text = self.prose(typical_words)
        return self.paragraph(text) if self.chance(0.5) else text

    def paragraph(self, text: str) -> str:
        return f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"

    def prose(self, typical_words: int) -> str:
        count = (
            self.randint(1, 4)
            if self.chance(0.1)
            else 1 + int(typical_words * self.lognormvariate(0, 0.9))
        )
        link = self.link(1, self.choice((4, 4, 12))) if self.chance(0.2) else ""
        return f"{self.words(count, count)} {link}"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(_FILLER_WORDS, k=self.randint(min_words, max_words))
        )

    def some(self, rate: float, *factories: FragmentFactory) -> str:
        """Include each fragment with probability ``rate``, scaled by ``clutter`` for uncommon ones (rate <= 0.5)."""
        return "".join(
            factory()
            for factory in factories
            if self.chance(rate if rate > 0.5 else rate * self.clutter)
        )

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.randint(min_count, max_count))

    def chance(self, rate: float) -> bool:
        return self.random() < rate
