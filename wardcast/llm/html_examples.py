"""Synthetic labelled pages for training the block classifier when no hand-labelled crawl is available.

The pages use common layouts, with and without semantic markup, filled with placeholder words. The classifier uses
shallow features such as word count and link density, never the words themselves.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Opening tags per page section. The layouts use semantic elements, class or id names, plain divs, or no wrappers.
_LAYOUTS = (
    {
        "article": "article",
        "menu": "nav",
        "side": "aside",
        "foot": "footer",
        "note": 'div class="notice"',
    },
    {
        "article": 'div id="content"',
        "menu": 'div class="menu"',
        "side": 'div id="sidebar"',
        "foot": 'div id="footer"',
    },
    {"article": "div", "menu": "div", "side": "div", "foot": "div"},
    {},
)


def generate_example_pages(
    spark: SparkSession, n_pages: int = 200, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of page ``html`` and the expected extracted ``text``, one block per line."""
    rng = Random(seed)
    rows = [
        _SyntheticPage(rng, _LAYOUTS[i % len(_LAYOUTS)]).build() for i in range(n_pages)
    ]
    return spark.createDataFrame(rows, "html string, text string")


class _SyntheticPage:
    def __init__(self, rng: Random, layout: dict[str, str]):
        self._random = rng
        self._layout = layout
        self._wanted = []

    def build(self) -> tuple[str, str]:
        before = [
            self._part("note", f"<p>{self._words(6, 14)}. {self._link(2, 4)}</p>"),
            self._links("menu", 1, 2),
        ]
        after = [
            self._links("side", 3, 8),
            self._comments(),
            f'<div class="ad">{self._words(3, 30)}.</div>',
        ]
        footer = [
            f"<div>{self._link(1, 2)} | {self._link(1, 2)}</div>",
            f"<p>© {self._words(2, 9)}</p>",
        ]
        sections = [
            self._some([f"<div>{self._link(1, 3)}</div>", *before]),
            self._part("article", self._article()),
            self._some(after),
            self._part("foot", self._some(footer)),
        ]
        return f"<html><body>{''.join(sections)}</body></html>", "\n".join(self._wanted)

    def _article(self) -> str:
        headline = (
            self._kept("h1", self._words(1, 12)) if self._random.random() < 0.85 else ""
        )
        byline = (
            f"<header>{self._words(2, 5)}</header>"
            if self._random.random() < 0.2
            else ""
        )
        blocks = [headline, byline, self._paragraph(15, 60)]
        for _ in range(self._random.randint(0, 6)):
            random_value = self._random.random()
            if random_value < 0.15:
                blocks.append(self._kept("h2", self._words(1, 7)))
            elif random_value < 0.3:
                blocks.append(
                    f"<ul>{''.join(self._kept('li', self._words(1, 12)) for _ in range(3))}</ul>"
                )
            blocks.append(
                self._paragraph(*self._random.choice([(1, 12), (12, 40), (30, 120)]))
            )
        if self._random.random() < 0.3:
            blocks.append(f"<p>{self._link(1, 4)} {self._link(1, 4)}</p>")
        return "".join(blocks)

    def _paragraph(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        if min_words == 1 or self._random.random() < 0.7:
            return self._kept("p", f"{text}.")
        link_text = self._words(1, 14)
        self._wanted.append(f"{text} {link_text}.")
        return f'<p>{text} <a href="/">{link_text}</a>.</p>'

    def _comments(self) -> str:
        comments = (
            f"<div>{self._link(1, 2)}</div><p>{self._words(3, 50)}.</p>"
            for _ in range(2)
        )
        return f'<div id="comments">{"".join(comments)}</div>'

    def _links(self, section: str, min_words: int, max_words: int) -> str:
        items = "".join(
            f"<li>{self._link(min_words, max_words)}</li>"
            for _ in range(self._random.randint(2, 5))
        )
        title = self._random.choice(["", f"<h3>{self._words(1, 3)}</h3>"])
        return self._part(section, f"{title}<ul>{items}</ul>")

    def _some(self, fragments: list[str]) -> str:
        return "".join(
            self._random.sample(fragments, self._random.randint(0, len(fragments)))
        )

    def _part(self, section: str, html: str) -> str:
        opening_tag = self._layout.get(section)
        return (
            f"<{opening_tag}>{html}</{opening_tag.split()[0]}>" if opening_tag else html
        )

    def _kept(self, tag: str, text: str) -> str:
        self._wanted.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._random.randrange(10**6)}"
            for _ in range(self._random.randint(min_words, max_words))
        )
