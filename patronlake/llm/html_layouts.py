"""Synthetic labelled pages for training the default block classifier.

The pages follow common layouts, using semantic tags, descriptive class names, bare divs, or flat markup with no
containers. The classifier only uses counts and markup, so the words are placeholders.
"""

import random
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from patronlake.operators.frames import create_literal_df

BOXED_STYLES = ("tags", "names", "bare")
STYLES = (*BOXED_STYLES, *BOXED_STYLES, "flat")


def generate_layout_examples(
    spark: SparkSession,
    num_pages: int = 1400,
    seed: int = 0,
    styles: Sequence[str] = STYLES,
) -> DataFrame:
    """Generate a small DataFrame with each page's `html` and expected `main_text`."""
    rng = random.Random(seed)
    rows = [
        _PageGenerator(rng, styles[i % len(styles)]).build() for i in range(num_pages)
    ]
    return create_literal_df(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self._draw = rng
        self._style = style
        self._is_marked = style in ("tags", "names")
        self._serials = count()
        self._main: list[str] = []

    def build(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        body = (
            self._article() if self._draw.random() < 0.2 else self._furnished_article()
        )
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main)

    def _furnished_article(self) -> str:
        header = self._some((self._top, 0.85))
        content = self._article() + self._some(
            (self._related, 0.25), (self._comments, 0.4), (self._form, 0.15)
        )
        if self._draw.random() < 0.5:
            content = self._box("main", "content", content)
        columns = [content, self._some((self._sidebar, 0.5))]
        self._draw.shuffle(columns)
        if self._style != "flat" and self._draw.random() < 0.15:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        footer = self._some((self._bottom, 0.75))
        return "".join([header, *columns, footer])

    def _top(self) -> str:
        return self._some(
            (self._notice, 0.3),
            (self._masthead, 0.6),
            (self._menu, 0.9),
            (self._advert, 0.5),
        )

    def _bottom(self) -> str:
        return self._some(
            (self._advert, 0.2), (self._footer, 0.9), (self._notice, 0.15)
        )

    def _article(self) -> str:
        title = self._some((self._title, 0.8), (self._insert, 0.2))
        if self._is_marked:
            title = self._draw.choice([title, f"<header>{title}</header>"])
        num_sections = self._draw.choice(
            [0, 0, 0, 0, 1, 1, 2, 3, 7] if self._is_marked else [0, 0, 1]
        )
        body = (
            self._times(
                num_sections, num_sections, lambda: f"<div>{self._passage()}</div>"
            )
            or self._passage()
        )
        body += self._some((self._related, 0.15), (self._insert, 0.1))
        if self._is_marked:
            body += self._some(
                (lambda: f'<div class="comments">{self._comments()}</div>', 0.15)
            )
        return self._box("article", "post", title + body)

    def _title(self) -> str:
        text = self._content(1, 14)
        if self._is_marked and self._draw.random() < 0.15:
            return f'<h1><a href="/">{text}</a></h1>'
        return self._heading(text, 1, 1, 1, 1, 2)

    def _passage(self) -> str:
        passage = self._paragraph()
        for _ in range(self._draw.choice([0, 1, 2, 3, 5, 8])):
            passage += (
                self._some(
                    (self._subheading, 0.15), (self._list, 0.08), (self._insert, 0.1)
                )
                + self._paragraph()
            )
        return passage

    def _paragraph(self) -> str:
        words = self._content(
            *self._draw.choice([(1, 4), (3, 20), (15, 60), (30, 150)])
        ).split()
        if len(words) > 5 and self._draw.random() < 0.3:
            num_link_words = self._draw.randint(1, len(words) * 2 // 5)
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        return f"<p>{' '.join(words)}</p>"

    def _subheading(self) -> str:
        return self._heading(self._content(1, 9), 2, 3, 4)

    def _heading(self, text: str, *levels: int) -> str:
        level = self._draw.choice(levels)
        return f"<h{level}>{text}</h{level}>"

    def _list(self) -> str:
        return (
            f"<ul>{self._times(2, 4, lambda: f'<li>{self._content(1, 15)}</li>')}</ul>"
        )

    def _insert(self) -> str:
        if self._is_marked and self._draw.random() < 0.6:
            return f'<div class="ad">{self._words(2, 25)}</div>'
        return self._link(3, 12, "div")

    def _masthead(self) -> str:
        site_name = self._draw.choice(
            [
                self._link(1, 3, "div"),
                self._link(1, 3, "h1"),
                f"<h1>{self._words(1, 6)}</h1>",
            ]
        )
        return self._box(
            "header", "masthead", f"{site_name}<p>{self._words(2, 10)}</p>"
        )

    def _menu(self) -> str:
        return self._box(
            "nav", "menu", f"<ul>{self._times(2, 6, lambda: self._link(1, 3))}</ul>"
        )

    def _notice(self) -> str:
        return self._box(
            "div",
            "cookie-notice",
            f"<p>{self._words(8, 45)} {self._link(1, 3, 'span')}</p>",
        )

    def _advert(self) -> str:
        return self._box("div", "ad", self._words(2, 25))

    def _related(self) -> str:
        return self._box(
            "div", "related", f"<ul>{self._times(2, 4, lambda: self._link(2, 12))}</ul>"
        )

    def _sidebar(self) -> str:
        links = self._times(0, 4, lambda: self._link(1, 9))
        teasers = self._times(0, 2, lambda: f"<p>{self._words(8, 50)}</p>")
        return self._box(
            "aside",
            "sidebar",
            f"{self._heading(self._words(1, 3), 2, 3, 4)}<ul>{links}</ul>{teasers}",
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._draw.choice(
                [self._link(1, 2, "div"), f"<div>{self._words(1, 5)}</div>", ""]
            )
            return f"<div>{author}<p>{self._words(3, 70)}</p></div>"

        return self._box(
            "section",
            "comments",
            self._heading(self._words(1, 3), 2, 3, 4)
            + self._times(1, 4, build_comment),
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 20)}</p><input><button>{self._words(1, 2)}</button></form>"

    def _footer(self) -> str:
        links = self._times(0, 3, lambda: self._link(1, 3))
        return self._box("footer", "footer", f"<p>{self._words(3, 35)}</p>{links}")

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        """Wrap HTML according to the page style. As on real sites, semantic markup is sometimes omitted."""
        if self._style == "flat":
            return f"{inner_html}<hr>"
        if self._style == "bare" or (tag != "article" and self._draw.random() < 0.15):
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _link(self, min_words: int, max_words: int, tag: str = "li") -> str:
        return f'<{tag}><a href="/">{self._words(min_words, max_words)}</a></{tag}>'

    def _content(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return self._main[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self._serials):03}"] * self._draw.randint(min_words, max_words)
        )

    def _some(self, *builders_with_probs) -> str:
        return "".join(
            builder()
            for builder, prob in builders_with_probs
            if self._draw.random() < prob
        )

    def _times(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._draw.randint(min_count, max_count))
        )
