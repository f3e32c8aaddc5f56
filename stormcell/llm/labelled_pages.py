"""Built-in labelled dataset for main-text extraction: common page layouts filled with placeholder words.

The classifier only uses block lengths, links and markup, so the words themselves do not matter. Each layout is
generated with semantic elements, with descriptive class names, with neither, and with a mix of these styles.
"""

from __future__ import annotations

import random

# The semantic element and CSS class name that sites use for each page section.
PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
    "main": ("main", "main"),
    "article": ("article", "post"),
}
LOGO_TEMPLATES = (
    "<div>{}</div>",
    "<a href='/'>{}</a>",
    "<h1><a href='/'>{}</a></h1>",
    "<h1>{}</h1>",
)
MARKUP_STYLES = (
    ("element",),
    ("class",),
    ("element", "class"),
    ("bare",),
    ("element", "class", "bare"),
)


def generate_labelled_pages(
    n_pages: int = 1000, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` rows."""
    rng = random.Random(seed)
    return [
        _PageGenerator(rng, MARKUP_STYLES[i % len(MARKUP_STYLES)]).page()
        for i in range(n_pages)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random, styles: tuple[str, ...]) -> None:
        self._chance = rng
        self._styles = styles
        self._n_texts = 0
        self._named = tuple(style for style in styles if style != "bare")
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        top_sections = self._some(
            header=self._chance.choice(LOGO_TEMPLATES).format(self._words(1, 4))
            + self._paragraphs(0, 1, 12),
            menu=self._links(),
            notice=self._aside(40) + self._link(2),
            advert=self._aside(25),
        )
        comments = "".join(
            f"<div><div>{self._words(1, 4)}</div>{self._aside(60)}</div>"
            for _ in range(3)
        )
        bottom_sections = self._some(
            comments=f"<h3>{self._words(1, 3)}</h3>{comments}",
            sidebar=f"<h3>{self._words(1, 3)}</h3>{self._paragraphs(0, 1, 40)}{self._links()}",
            form=f"{self._aside(20)}<input><button>Send</button>",
        )
        content = self._article() + bottom_sections
        content = (
            self._part("main", content) if self._chance.random() < 0.4 else content
        )
        footer = self._some(
            footer=self._aside(25) + self._links() * self._chance.randint(0, 1)
        )
        return f"<html><body>{top_sections}{content}{footer}</body></html>", "\n".join(
            self._main_blocks
        )

    def _article(self) -> str:
        """Render an optional title and a body, wrapped in one element, in separate elements, or not at all."""
        has_title = self._chance.random() < 0.9
        heading_tag = self._chance.choice(("h1", "h1", "h1", "h2"))
        title = self._main(heading_tag, self._words(1, 14)) if has_title else ""
        if has_title and self._named and self._chance.random() < 0.3:
            title = self._part("header", title + self._paragraphs(0, 1, 8), self._named)
            return self._part("article", title + self._body())
        if has_title and self._chance.random() < 0.15:
            return self._part(
                "article",
                f"<div>{title}{self._paragraph()}</div><div>{self._body()}</div>",
            )
        body = self._body()
        layouts = (
            self._part("article", title + body),
            title + self._part("article", body),
            title + body,
        )
        return self._chance.choices(layouts, (8, 1, 1))[0]

    def _body(self) -> str:
        """Render the article body. Bare pages get no inline adverts, since only markup can identify them."""
        parts = []
        for _ in range(self._chance.choice((1, 1, 2, 3, 5, 9))):
            random_value = self._chance.random()
            heading = self._main("h2", self._words(1, 8)) if random_value < 0.1 else ""
            wrapper = self._chance.choices(
                ("{}", "<section>{}</section>", "<blockquote>{}</blockquote>"),
                (8, 1, 1),
            )[0]
            parts.append(wrapper.format(heading + self._paragraph()))
            if random_value > 0.9:
                parts.append(
                    f"<ul>{''.join(self._main('li', self._words(1, 15)) for _ in range(3))}</ul>"
                )
            elif random_value > 0.85:
                parts.append(self._part("menu", self._links()))
            elif random_value > 0.65 and self._named:
                section = self._chance.choice(("advert", "form", "comments", "footer"))
                parts.append(self._part(section, self._aside(80), self._named))
        return "".join(parts)

    def _aside(self, max_words: int) -> str:
        """Render boilerplate as plain text, a paragraph, or a paragraph with a heading."""
        text = self._words(1, max_words)
        return self._chance.choice(
            (text, f"<p>{text}</p>", f"<h3>{self._words(1, 4)}</h3><p>{text}</p>")
        )

    def _paragraph(self) -> str:
        text = self._words(1, self._chance.choice((4, 20, 60, 200)))
        if self._chance.random() < 0.7 or text.count(" ") < 3:
            return self._main("p", text)
        link_text = self._words(1, 6)
        self._main_blocks.append(f"{text} {link_text}")
        return f"<p>{text} <a href='/'>{link_text}</a></p>"

    def _main(self, tag: str, text: str) -> str:
        self._main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _some(self, **sections: str) -> str:
        selected = [
            self._part(name, content)
            for name, content in sections.items()
            if self._chance.random() < 0.7
        ]
        return "".join(self._chance.sample(selected, len(selected)))

    def _part(self, section: str, content: str, styles: tuple[str, ...] = ()) -> str:
        element, class_name = PAGE_SECTIONS[section]
        opening_tags = {
            "element": element,
            "class": f'div class="{class_name}"',
            "bare": "div",
        }
        opening_tag = opening_tags[self._chance.choice(styles or self._styles)]
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def _paragraphs(self, min_count: int, max_count: int, max_words: int) -> str:
        return "".join(
            f"<p>{self._words(2, max_words)}</p>"
            for _ in range(self._chance.randint(min_count, max_count))
        )

    def _links(self) -> str:
        links = [
            self._link(self._chance.choice((2, 10)))
            for _ in range(self._chance.randint(2, 6))
        ]
        return self._chance.choice(
            (" ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>")
        )

    def _link(self, max_words: int) -> str:
        return f"<a href='/'>{self._words(1, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text that is unique within the page."""
        self._n_texts += 1
        return " ".join(
            [f"w{self._n_texts}"] * self._chance.randint(min_words, max_words)
        )
