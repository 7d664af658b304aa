"""Synthetic HTML training pages with known block labels.

A sample of real pages covers few templates and can only be weakly labelled where it has semantic
markup. Its words are therefore also used to fill random layouts with full, partial or no semantic
markup. These teach the labeller to use neighbouring blocks when a block's tag path is uninformative.
"""

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

import numpy as np

from tillhouse.llm.html.blocks import (
    ARTICLE_KEYWORDS,
    BOILERPLATE_KEYWORDS,
    Page,
    parse_page,
)

# Private-use character that marks article blocks. Stripped after the page is parsed.
LABEL_MARKER = "\ue000"

# Words typical of notices and footers.
NOTICE_WORDS = "© | · accept all contact cookies copyright policy privacy reserved rights sign subscribe terms".split()


class _PageGenerator:
    """Generates the HTML for one page. ``telling`` is the probability that a region gets semantic markup.

    ``marks_article`` is sampled separately because many sites use semantic markup only for the article.
    """

    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.random = words, rng
        self.telling = rng.choice([1.0, 1.0, 0.6, 0.0, 0.0])
        self.marks_article = rng.random() < 0.5

    def text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        num_words = round(min_words * (max_words / min_words) ** self.random.random())
        return escape(
            " ".join(
                self.words[(start + offset) % len(self.words)]
                for offset in range(num_words)
            )
        )

    def sentence(self, min_words: int, max_words: int) -> str:
        return self.text(min_words, max_words) + self.random.choice([".", ".", ".", ""])

    def some(self, probability: float, *builders) -> str:
        fragments = [
            builder() for builder in builders if self.random.random() < probability
        ]
        return "".join(self.random.sample(fragments, len(fragments)))

    def plain(self, inner_html: str) -> str:
        tag = self.random.choice(["div", "div", "div", "section", "center"])
        class_name = "".join(
            self.random.choices(ascii_lowercase, k=self.random.choice([0, 6, 7]))
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def region(
        self,
        tags: Sequence[str],
        class_names: frozenset[str],
        inner_html: str,
        always_told: bool = False,
    ) -> str:
        if self.random.random() < 0.2:
            inner_html = self.plain(inner_html)
        if not always_told and self.random.random() >= self.telling:
            return self.plain(inner_html)
        if tags and self.random.random() < 0.6:
            return "<{0}>{1}</{0}>".format(self.random.choice(tags), inner_html)
        return (
            f'<div class="{self.random.choice(sorted(class_names))}">{inner_html}</div>'
        )

    def links(self) -> str:
        max_words = self.random.choice([2, 2, 9])
        links = [
            f'<a href="/">{self.text(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        if self.random.random() < 0.3:
            return f"<div>{self.random.choice([' ', ' | ']).join(links)}</div>"
        return "<ul><li>" + "<li>".join(links) + "</ul>"

    def small_print(self) -> str:
        notice_text = " ".join(
            self.random.sample(NOTICE_WORDS, self.random.randint(0, 4))
        )
        return self.random.choice(["{} {}", "<p>{} {}</p>"]).format(
            notice_text, self.sentence(2, 30)
        )

    def menu(self) -> str:
        return self.region(["nav"], BOILERPLATE_KEYWORDS, self.links())

    def masthead(self) -> str:
        logo = self.random.choice(
            ["<div>{}</div>", '<h1><a href="/">{}</a></h1>']
        ).format(self.text(1, 4))
        return self.region(
            ["header"], BOILERPLATE_KEYWORDS, logo + self.some(0.7, self.links)
        )

    def notice(self, always_told: bool = False) -> str:
        return self.region(
            ["aside", "form", "dialog"],
            BOILERPLATE_KEYWORDS,
            self.small_print(),
            always_told,
        )

    def sidebar(self) -> str:
        inner_html = f"<h3>{self.text(1, 4)}</h3>" + self.some(
            0.7, self.links, self.small_print
        )
        return self.region(["aside"], BOILERPLATE_KEYWORDS, inner_html)

    def teaser(self) -> str:
        """Generate boilerplate that differs from an article only in its enclosing markup."""
        inner_html = self.region(
            ["article"],
            ARTICLE_KEYWORDS,
            self.prose(self.random.randint(1, 4)).replace(LABEL_MARKER, ""),
        )
        return self.region(
            ["aside", "footer"], BOILERPLATE_KEYWORDS, inner_html, always_told=True
        )

    def comments(self, always_told: bool = False) -> str:
        num_posts = self.random.randint(1, 4)
        posts = (
            self.plain(f"<div>{self.text(1, 3)}</div><p>{self.sentence(3, 90)}</p>")
            for _ in range(num_posts)
        )
        return self.region(
            [],
            BOILERPLATE_KEYWORDS,
            f"<h3>{self.text(1, 3)}</h3>{''.join(posts)}",
            always_told,
        )

    def footer(self) -> str:
        inner_html = (
            self.some(0.4, self.links)
            + self.random.choice(["© ", ""])
            + self.small_print()
        )
        return self.region(["footer"], BOILERPLATE_KEYWORDS, inner_html)

    def passage(self, tag: str) -> str:
        def make_phrase() -> str:
            return LABEL_MARKER + self.text(1, 14)

        builder_weights = {
            lambda: f"<{tag}>{LABEL_MARKER}{self.sentence(15, 150)}</{tag}>": 20,
            lambda: f"<{tag}>{LABEL_MARKER}{self.sentence(1, 15)}</{tag}>": 6,
            lambda: f'<{tag}>{make_phrase()} <a href="/">{self.text(1, 8)}</a> {self.sentence(1, 40)}</{tag}>': 4,
            lambda: f'<p><a href="/">{make_phrase()}</a></p>': 0.5,
            lambda: "<{0}>{1}</{0}>".format(
                self.random.choice(["h2", "h3", "h4", "pre", "div"]), make_phrase()
            ): 4,
            lambda: f"<blockquote>{self.random.choice(['', '<p>'])}{LABEL_MARKER}{self.sentence(3, 60)}</blockquote>": 1,
            lambda: "<{0}><li>{1}<li>{2}</{0}>".format(
                self.random.choice(["ul", "ol"]), make_phrase(), make_phrase()
            ): 2,
            lambda: f"<table><tr><th>{make_phrase()}<td>{make_phrase()}<tr><td>{make_phrase()}</table>": 0.6,
            lambda: f"<dl><dt>{make_phrase()}<dd>{make_phrase()}</dl>": 0.3,
            lambda: f"<figure><img><figcaption>{make_phrase()}</figcaption></figure>": 0.5,
        }
        return self.random.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def prose(self, num_passages: int) -> str:
        tag = self.random.choice(["p", "p", "p", "p", "div"])
        return "".join(self.passage(tag) for _ in range(num_passages))

    def article(self) -> str:
        heading = self.random.choice(["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""])
        inner_html = heading.format(LABEL_MARKER + self.text(1, 14))
        for _ in range(self.random.choice([1, 1, 2, 3])):
            prose = self.prose(self.random.choice([1, 2, 3, 5, 8]))
            inner_html += self.plain(prose) if self.random.random() < 0.2 else prose
            inner_html += self.some(
                0.1, lambda: self.notice(always_told=True), self.menu, self.teaser
            )
        inner_html += self.some(0.1, lambda: self.comments(always_told=True))
        return self.region(
            ["article", "article", "main"],
            ARTICLE_KEYWORDS,
            inner_html,
            self.marks_article,
        )

    def page(self) -> str:
        main_html = self.some(0.2, self.sidebar, self.notice) + self.article()
        main_html += self.some(
            0.25, self.sidebar, self.comments, self.notice, self.teaser
        )
        if self.random.random() < 0.3:
            main_html = self.region(["main"], ARTICLE_KEYWORDS, main_html)
        body = (
            self.some(0.5, self.masthead, self.menu, self.notice)
            + main_html
            + self.some(0.8, self.footer)
        )
        if self.random.random() < 0.08:
            body = self.prose(self.random.choice([1, 1, 2, 4]))
        elif self.random.random() < 0.02:
            body = LABEL_MARKER + self.sentence(1, 100)
        return self.random.choice(["<html><body>{}</body></html>"] * 4 + ["{}"]).format(
            body
        )


def generate_synthetic_pages(
    words: Sequence[str], num_pages: int
) -> list[tuple[Page, np.ndarray]]:
    """Generate ``num_pages`` (page, block labels) pairs from ``words``. The output is deterministic."""
    rng, examples = Random(0), []
    for _ in range(num_pages):
        page = parse_page(_PageGenerator(words or NOTICE_WORDS, rng).page())
        labels = np.array(
            [block.text.startswith(LABEL_MARKER) for block in page.blocks]
        )
        blocks = [
            block._replace(text=block.text.removeprefix(LABEL_MARKER) or LABEL_MARKER)
            for block in page.blocks
        ]
        examples.append((page._replace(blocks=blocks), labels))
    return examples
