"""Generate labelled pages in varied layouts, so a content model does not overfit to the sites in its training sample.

The model uses structure, lengths and links but not wording, so the pages are filled with placeholder words.
Each page uses one of three markup dialects: semantic tags, divs with descriptive class names, or bare divs.
In the first two, some pages still use bare divs for the containers outside the article.
"""

from __future__ import annotations

from random import Random

from reelsmith.llm.main_text import LabelledPage

_SEMANTIC, _NAMED, _BARE = _DIALECTS = range(3)
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()


class _PageGenerator:
    """Generates one random page. Main text is appended to ``lines`` as it is generated, in document order."""

    def __init__(self, seed: int) -> None:
        self._rng = Random(seed)
        self._dialect = self._rng.choice(_DIALECTS)
        self._carelessness = self._rng.choice([0, 0.7])
        self._headline = self._rng.choice(["h1"] * 5 + ["h2"] * 2 + [None])
        # Without a headline or descriptive markup, only length distinguishes an article from a notice.
        self._must_be_long = self._dialect == _BARE and not self._headline
        self._longest = self._rng.choice(
            [150, 200] if self._must_be_long else [4, 10, 30, 80, 200]
        )
        self._in_article = False
        self.lines: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._rng.randint(min_count, max_count))

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._rng.choices(_FILLER_WORDS, k=self._rng.randint(1, max_words))
        )

    def _line(self, max_words: int) -> str:
        self.lines.append(f"{self._words(max_words)}.")
        return self.lines[-1]

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._dialect == _BARE:
            return f"<div>{inner_html}</div>"
        if self._dialect == _SEMANTIC and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _outer_box(self, tag: str, class_name: str, inner_html: str) -> str:
        use_bare_div = (
            self._headline and not self._in_article and self._chance(self._carelessness)
        )
        return (
            f"<div>{inner_html}</div>"
            if use_bare_div
            else self._box(tag, class_name, inner_html)
        )

    def _links(self, max_words: int) -> str:
        links = [f'<a href="/">{self._words(max_words)}</a>' for _ in self._some(2, 7)]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _blurb(self, max_words: int) -> str:
        paragraphs = [f"<p>{self._words(max_words)}</p>" for _ in self._some(1, 3)]
        return self._words(max_words) if self._chance(0.4) else "".join(paragraphs)

    def _caption(self) -> str:
        tag = "h2" if self._headline == "h1" and self._chance(0.4) else "h3"
        return f"<{tag}>{self._words(3)}</{tag}>" if self._chance(0.6) else ""

    def _notice(self) -> str:
        if self._dialect != _BARE and self._chance(0.2):
            return f'<p class="notice">{self._words(30)}</p>'
        return self._outer_box(
            "div",
            self._rng.choice(["ad", "notice"]),
            self._blurb(self._rng.choice([4, 30])),
        )

    def _signup(self) -> str:
        return f"<form>{self._blurb(20)}<input><button>go</button></form>"

    def _related(self) -> str:
        inner_html = self._caption() + self._links(self._rng.choice([2, 8]))
        return (
            f"<div>{inner_html}</div>"
            if self._chance(0.5)
            else self._box("aside", "related", inner_html)
        )

    def _sidebar(self) -> str:
        links = self._links(6) if self._dialect == _BARE or self._chance(0.6) else ""
        return self._outer_box(
            "aside", "sidebar", self._caption() + self._blurb(50) + links
        )

    def _comments(self) -> str:
        author_template = self._rng.choice(
            ['<div><a href="/">{}</a></div>', "<h4>{}</h4>", "<b>{}</b><br>", ""]
        )
        entry_template = self._rng.choice(
            [
                "<div>{}</div>",
                "{}" if self._dialect == _BARE else "<article>{}</article>",
                "{}",
            ]
        )
        max_words = self._rng.choice([15, 50] if self._dialect == _BARE else [15, 150])
        entries = [
            entry_template.format(
                author_template.format(self._words(2)) + self._blurb(max_words)
            )
            for _ in self._some(1, 5)
        ]
        return self._outer_box("div", "comments", self._caption() + "".join(entries))

    def _teasers(self) -> str:
        entry_template = (
            "<div>{}</div>" if self._dialect == _BARE else "<article>{}</article>"
        )
        teasers = [
            f'<h3><a href="/">{self._words(8)}</a></h3>{self._blurb(20)}'
            for _ in self._some(2, 4)
        ]
        return self._outer_box(
            "aside", "related", "".join(map(entry_template.format, teasers))
        )

    def _any_of(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _paragraph(self) -> str:
        words = self._line(self._rng.choice([3, self._longest, self._longest])).split()
        if self._chance(0.2):
            start = self._rng.randrange(len(words))
            end = start + min(3, len(words) // 2)
            words[start:end] = [f'<a href="/">{" ".join(words[start:end])}</a>']
        return " ".join(words)

    def _passage(self, paragraph_template: str) -> str:
        if self._chance(0.75):
            return paragraph_template.format(self._paragraph())
        outer_template, line_template, max_lines, max_words = self._rng.choice(
            [
                ("<h2>{}</h2>", "{}", 1, 8),
                ("<pre>{}</pre>", "{}", 1, 30),
                ("<ul>{}</ul>", "<li>{}</li>", 6, 12),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 40),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 6, 4),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 12),
                ("<section>{}</section>", "<p>{}</p>", 4, self._longest),
            ]
        )
        return outer_template.format(
            "".join(
                line_template.format(self._line(max_words))
                for _ in self._some(1, max_lines)
            )
        )

    def _article(self) -> str:
        has_markup_hints = self._dialect != _BARE
        title = (
            f"<{self._headline}>{self._line(10)}</{self._headline}>"
            if self._headline
            else ""
        )
        if self._headline == "h1" and has_markup_hints and self._chance(0.25):
            title = self._box("header", "header", title)
        paragraph_template = self._rng.choice(
            ["<p>{}</p>"] * 5
            + ["<div>{}</div>", "<br>{}<br>", "<section><p>{}</section>"]
        )
        boilerplate_builders = (
            (self._notice, self._sidebar, self._related, self._signup)
            if has_markup_hints
            else (self._related,)
        )
        max_passages = self._rng.choice([1, 3, 8, 16])
        part_class = self._rng.choice(["entry-content", "text"])

        def build_passages() -> str:
            passage_range = (
                self._some(6, 16) if self._must_be_long else self._some(1, max_passages)
            )
            return "".join(
                self._passage(paragraph_template)
                + self._any_of(0.07, *boilerplate_builders)
                for _ in passage_range
            )

        if has_markup_hints and self._chance(0.1):
            parts = [
                title + build_passages(),
                *(build_passages() for _ in self._some(1, 2)),
            ]
            return self._any_of(0.7, self._notice).join(
                self._box("div", "post", part) for part in parts
            )
        if self._chance(0.35):
            parts = [
                self._box("div", part_class, build_passages())
                for _ in self._some(1, 3 if has_markup_hints else 1)
            ]
            body = self._any_of(0.5, self._notice).join(parts)
        else:
            body = build_passages()
        closing = (
            self._any_of(0.15, self._comments, self._footer) if has_markup_hints else ""
        )
        if title and self._chance(0.1):
            return f"<table><tr><td>{title}{body}<td>{self._blurb(20)}<tr><td>{self._blurb(20)}</table>"
        if title and self._chance(0.3):
            return f"<div>{title}{body}{closing}</div>"
        return self._box(
            self._rng.choice(["article", "article", "main"]),
            "post",
            title + body + closing,
        )

    def _menu(self) -> str:
        return self._outer_box("nav", "menu", self._links(2))

    def _header(self) -> str:
        menu = self._any_of(0.5, self._menu)
        always_has_markup_hints = self._dialect != _BARE and not self._carelessness
        tag = "h1" if (menu or always_has_markup_hints) and self._chance(0.4) else "div"
        return self._outer_box(
            "header", "header", f"<{tag}>{self._words(6)}</{tag}>{menu}"
        )

    def _footer(self) -> str:
        return self._outer_box(
            "footer",
            "footer",
            self._blurb(20) + (self._links(2) if self._chance(0.5) else ""),
        )

    def _stray(self) -> str:
        return f"<div>{self._blurb(20)}</div>"

    def page(self) -> str:
        before = self._any_of(
            0.6, self._header, self._menu, self._notice
        ) + self._any_of(0.2, self._stray)
        self._in_article = True
        content = (
            self._article()
            if self._chance(0.95) or self._dialect == _BARE or self._carelessness
            else ""
        )
        self._in_article = False
        content += self._any_of(0.2, self._related, self._teasers)
        # With bare divs and no headline, comments would be indistinguishable from the article.
        if self._headline or self._dialect != _BARE:
            content += self._any_of(0.5, self._comments)
        if self._chance(0.4):
            content = self._box("main", "content", content)
        content = (
            self._any_of(0.2, self._sidebar)
            + content
            + self._any_of(0.3, self._sidebar, self._signup)
        )
        after = self._any_of(0.85, self._footer) + self._any_of(
            0.2, self._notice, self._stray
        )
        page_template = self._rng.choice(
            ["{}{}{}"] * 3 + ["{}<div>{}</div>{}", "<div>{}<div>{}</div>{}</div>"]
        )
        if self._chance(0.15):
            page_template = self._rng.choice(
                ["<table><tr><td>{}<td>{}<tr><td>{}</table>", "{1}"]
            )
        body = page_template.format(before, content, after)
        return f"<html><body>{self._box('div', 'content', body) if self._chance(0.1) else body}</body></html>"

    def plain_page(self) -> str:
        """Generate a page whose main text is directly inside ``<body>`` or has no enclosing element."""
        title = f"<h1>{self._line(10)}</h1>" if self._chance(0.5) else ""
        paragraph_template = self._rng.choice(["<p>{}</p>", "<p>{}</p>", "<br>{}<br>"])
        body = title + "".join(
            self._passage(paragraph_template)
            for _ in self._some(1, self._rng.choice([1, 8]))
        )
        if self._dialect != _BARE:
            body = (
                self._any_of(0.5, self._menu, self._notice)
                + body
                + self._any_of(0.5, self._footer)
            )
        return self._rng.choice(["{}", "<html><body>{}</body></html>"]).format(body)


def generate_synthetic_pages(n_pages: int = 1000, seed: int = 0) -> list[LabelledPage]:
    """Generate ``n_pages`` labelled pages, deterministically for a given ``seed``."""
    pages = []
    for page_idx in range(n_pages):
        generator = _PageGenerator(seed << 32 | page_idx)
        html = generator.plain_page() if page_idx % 8 == 0 else generator.page()
        pages.append(LabelledPage(html, "\n".join(generator.lines)))
    return pages
