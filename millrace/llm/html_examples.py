"""A small labelled dataset of synthetic pages, for training when no labelled data is available.

Pages use three common markup styles: semantic elements, descriptive class names, and plain layout
elements. Most pages in the last style have no wrapper around the article, so it can only be
identified by block length and link density.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# For each markup style, a mapping from page section to wrapper element.
_STYLES = [
    {
        "header": "header",
        "menu": "nav",
        "article": "article",
        "sidebar": "aside",
        "footer": "footer",
        "advert": "div class=ad",
        "comments": "section id=comments",
    },
    {
        "header": "div id=header",
        "menu": "div class=menu",
        "article": "div class=post",
        "sidebar": "div id=sidebar",
        "footer": "div id=footer",
        "advert": "div class=sponsored",
        "comments": "div class=comments",
    },
    {"header": "header", "menu": "nav", "sidebar": "aside", "footer": "footer"},
    {},
]


def generate_example_pages(spark: SparkSession, n_pages: int = 400) -> DataFrame:
    """Generate a deterministic DataFrame of ``html`` pages and their expected ``main_text``."""
    pages = [_PageGenerator(number) for number in range(n_pages)]
    columns = {
        "html": [page.html for page in pages],
        "main_text": ["\n\n".join(page.main_blocks) for page in pages],
    }
    return spark.createDataFrame(pa.table(columns))


class _PageGenerator:
    def __init__(self, number: int):
        self._draw = rng = random.Random(number)
        self._style = style = _STYLES[number % len(_STYLES)]
        self.main_blocks: list[str] = []
        before = [
            self._part("header", f"<p>{self._words(1, 6)}</p>"),
            self._part("menu", self._links()),
            self._advert(),
        ]
        article = self._article()
        if "article" in style or rng.random() < 0.25:
            article = self._part("article", article)
        teaser = f"<p>{self._words(5, 60)}</p>" if style else ""
        after = [
            self._part(
                "sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links()}{teaser}"
            ),
            self._part("comments", f"<p>{self._words(2, 90)}</p>" * 3)
            * ("comments" in style),
            self._links(),
        ]
        footer = self._part("footer", f"<p>{self._words(2, 9)} {self._link(1, 3)}</p>")
        noise = f"<div>{self._words(2, 60)}</div>" if "article" in style else ""
        self.html = "".join(
            [*self._some(*before, noise), article, *self._some(*after, footer)]
        )

    def _some(self, *parts: str) -> list[str]:
        return [part for part in parts if self._draw.random() < 0.6]

    def _article(self) -> str:
        rng = self._draw
        has_article_markup = "article" in self._style
        parts = [self._main("h1", self._words(1, 14))] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 7)):
            if rng.random() < 0.3:
                parts.append(
                    self._main(rng.choice(["h2", "p", "li"]), self._words(1, 9))
                )
            link = self._words(1, 4) if rng.random() < 0.3 else ""
            min_words, max_words = (
                (1, 12) if has_article_markup and rng.random() < 0.4 else (15, 150)
            )
            parts.append(self._main("p", self._words(min_words, max_words), link))
            if has_article_markup and rng.random() < 0.1:
                parts.append(self._main("p", "", link=self._words(1, 8)))
                parts.append(self._main("p", self._words(1, 80)))
            if rng.random() < 0.1:
                parts.append(self._advert() or self._links())
        return "".join(parts)

    def _main(self, tag: str, text: str, link: str = "") -> str:
        self.main_blocks.append(f"{text} {link}".strip())
        return f"<{tag}>{text} <a href=/>{link}</a></{tag}>"

    def _part(self, name: str, content: str) -> str:
        element = self._style.get(name, "div")
        return f"<{element}>{content}</{element.split()[0]}>"

    def _advert(self) -> str:
        include_ad = "advert" in self._style and self._draw.random() < 0.6
        return self._part("advert", self._words(3, 40)) if include_ad else ""

    def _links(self) -> str:
        items = (
            f"<li>{self._link(1, 7)}</li>" for _ in range(self._draw.randint(3, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self._draw.randint(min_words, max_words)
        return " ".join([f"{self._draw.getrandbits(32):x}", *["x"] * (n_words - 1)])
