"""Synthetic pages with random layouts and ground-truth articles, used to train default weights."""

import random
import re
from html import escape

from tests.llm.corpora import SYLLABLES

PAGE_LAYOUTS = ("flat", "columns", "wrapped", "table")
BODY_LAYOUTS = ("plain", "sections", "lead", "boxed", "divs", "lines")

# Maps each kind of boilerplate to its semantic tag and candidate class or id names.
_BOILERPLATE_MARKUP = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs topbar"),
    "head": ("header", "masthead site-header header banner"),
    "foot": ("footer", "footer site-footer legal foot copyright"),
    "side": ("aside", "sidebar side rail widget popular trending"),
    "notice": ("dialog", "cookie-banner notice consent alert announcement modal"),
    "advert": ("aside", "ad ad-slot promo sponsored advertisement"),
    "teasers": ("aside", "related recommended related-posts popular"),
    "extras": ("footer", "share social tags author-bio post-meta newsletter feedback"),
    "comments": ("aside", "comments comment-list discussion responses replies"),
}
_SECTION_HEADINGS = [
    "Discussion",
    "Related work",
    "Side effects",
    "Social life",
    "Legal history",
    "Feedback",
]
_LEGAL_NOTICES = [
    "© 2020 Example.",
    "All rights reserved.",
    "We use cookies.",
    "Privacy policy",
]


def random_page(
    seed: int, page_layouts=PAGE_LAYOUTS, bodies=BODY_LAYOUTS
) -> tuple[str, str]:
    """Generate a random page and return its HTML and ground-truth article text."""
    generator = _PageGenerator(seed)
    html = generator.page(generator.pick(page_layouts), generator.pick(bodies))
    return html, "\n\n".join(generator.article)


class _PageGenerator(random.Random):
    pick = random.Random.choice

    def __init__(self, seed: int):
        super().__init__(seed)
        self.article: list[str] = []
        self.style = self.pick(["tags", "names", "bare"])
        self.unmarked_share = 0.0

    def page(self, page_layout: str, body_layout: str) -> str:
        article_html = self.story(body_layout)
        self.unmarked_share = self.pick([0, 0.5])
        header = self.some(
            self.marked(
                "head", self.pick(["<h1>Site</h1>", f"<p>{self.words(2, 6)}</p>"])
            ),
            self.marked("menu", self.links()),
            self.marked(
                "notice",
                f"<p>{self.sentence(30)} {self.pick(['', *_LEGAL_NOTICES])}</p>",
            ),
            self.marked("advert", self.sentence(20)),
        )
        after_article = self.some(
            self.marked("teasers", self.teasers()), self.comments()
        )
        sidebar = self.some(
            self.marked("side", self.some(self.blurb(), self.links(), self.teasers()))
        )
        footer_content = self.some(
            self.pick(_LEGAL_NOTICES), self.links(), self.blurb()
        )
        footer = self.some(self.marked("foot", footer_content))
        wrapper_tag = {"tags": "main", "names": 'div id="content"', "bare": "div"}[
            self.style
        ]
        content = {
            "flat": article_html + after_article + sidebar,
            "columns": _wrap_in_tag(
                "div", sidebar + _wrap_in_tag("div", article_html + after_article)
            ),
            "wrapped": _wrap_in_tag(wrapper_tag, article_html + after_article)
            + sidebar,
            "table": f"<table><tr><td>{self.links()}<td>{article_html}{after_article}<td>{sidebar}</table>",
        }[page_layout]
        title = self.pick(
            [self.article[0][:60], f"{self.article[0][:60]} | Site", "Site"]
        )
        return f"<title>{title}</title><body>{header}{content}{footer}"

    def story(self, body_layout: str) -> str:
        headline = self.kept("h1", self.words(1, 12)) if self.random() < 0.9 else ""
        if headline and self.style != "bare" and self.random() < 0.3:
            byline = f'<p class="byline">By {self.words(2, 2)}</p>'
            headline = _wrap_in_tag(
                "header" if self.style == "tags" else "div", headline + byline
            )
        if body_layout == "sections":
            inner_html = (
                headline + self.paragraphs(self.randint(0, 2)) + self.sections()
            )
        elif body_layout == "lead":
            lead = self.kept("p", self.sentence(50))
            inner_html = _wrap_in_tag("div", headline + lead) + _wrap_in_tag(
                "div", self.paragraphs(self.randint(3, 8))
            )
        elif body_layout == "lines":
            lines = [
                self.kept("span", self.sentence(80)) for _ in range(self.randint(2, 6))
            ]
            inner_html = headline + _wrap_in_tag("div", "<br><br>".join(lines))
        else:
            tags = {"plain": ["p"], "boxed": ["p", "div"], "divs": ["div"]}[body_layout]
            body_html = self.paragraphs(self.randint(1, 9), *tags)
            inner_html = headline + self.pick(
                [body_html, body_html, _wrap_in_tag("div", body_html)]
            )
        if self.style != "bare" and self.random() < 0.5:
            inner_html += self.some(
                self.marked("extras", self.pick([self.links(), self.blurb()]))
            )
            inner_html += self.some(
                self.marked("teasers", self.teasers()), self.comments()
            )
        elif self.random() < 0.2:
            inner_html += _wrap_in_tag("div", self.cards())
        if self.style == "bare":
            breadcrumbs = self.pick(
                ["", "", _wrap_in_tag("p", self.words(1, 3)), self.links()]
            )
            inner_html = (
                breadcrumbs * bool(headline)
                + inner_html
                + self.pick(["", self.links()])
            )
        named_divs = [
            f'div class="{name}"' for name in ("post", "entry-content", "story", "c7")
        ]
        wrapper_by_style = {
            "tags": "article",
            "names": self.pick(named_divs),
            "bare": "div",
        }
        return _wrap_in_tag(wrapper_by_style[self.style], inner_html)

    def sections(self) -> str:
        tag = self.pick(["section", "section", 'div class="section"', "div"])
        parts = []
        has_headings = tag == "div" or self.random() < 0.7
        for _ in range(self.randint(1, 4)):
            topic = self.pick([self.pick(_SECTION_HEADINGS), self.words(1, 4)])
            id_attr = self.pick(["", f' id="{topic.lower().replace(" ", "-")}"'])
            section_attr, heading_attr = (
                self.pick([(id_attr, ""), ("", id_attr)])
                if has_headings
                else (id_attr, "")
            )
            heading = self.kept(f"h2{heading_attr}", topic) if has_headings else ""
            parts.append(
                _wrap_in_tag(
                    tag + section_attr, heading + self.paragraphs(self.randint(1, 4))
                )
            )
        return "".join(parts)

    def paragraphs(self, n: int, tag: str = "p", wrapper_tag: str = "") -> str:
        parts = []
        for index in range(n):
            text = self.sentence(self.pick([4, 40, 90, 90]) if index else 90)
            if self.random() < 0.03:
                text = f"{self.words(1, 9)} {self.pick(_LEGAL_NOTICES)}"
            parts.append(
                _wrap_in_tag(wrapper_tag, self.kept(tag, text))
                if wrapper_tag
                else self.kept(tag, text)
            )
            if self.random() < 0.2:
                parts.append(self.inset())
        return "".join(parts)

    def inset(self) -> str:
        kind = self.pick(
            ["list", "list", "quote", "code", "table", "link", "advert", "notice"]
        )
        if kind == "list":
            items = [
                self.pick([self.words(1, 9)] * 5 + ["12 cookies"]) for _ in range(3)
            ]
            return _wrap_in_tag("ul", "".join(self.kept("li", item) for item in items))
        if kind == "quote":
            return _wrap_in_tag("blockquote", self.kept("p", self.sentence(30)))
        if kind == "table":
            rows = [
                self.kept("td", self.words(1, 3)) + self.kept("td", "12")
                for _ in range(2)
            ]
            return _wrap_in_tag(
                "table", "".join(_wrap_in_tag("tr", row) for row in rows)
            )
        if kind == "code":
            tag = self.pick(["code", 'span class="comment"'])
            return _wrap_in_tag("pre", self.kept(tag, self.words(2, 9)))
        if kind == "link":
            link = _wrap_in_tag("p", self.kept('a href="/source"', self.words(2, 9)))
            return link + self.kept("p", self.sentence(60))
        inline_ad = _wrap_in_tag(
            "p", _wrap_in_tag('span class="sponsored"', self.sentence(20))
        )
        return self.pick([inline_ad, self.marked(kind, self.blurb())]) * (
            self.style != "bare"
        )

    def comments(self) -> str:
        heading = _wrap_in_tag(
            self.pick(["h2", "h3"]), self.pick(["Comments", "Your say", "3 replies"])
        )
        plain_comments = "".join(
            _wrap_in_tag("p", self.sentence(90)) for _ in range(self.randint(1, 5))
        )
        return self.marked(
            "comments",
            heading + self.pick([self.cards(), self.cards(), plain_comments]),
        )

    def cards(self) -> str:
        tag = self.pick(["div", "div", "article", "li"])
        author_tag = self.pick(["h4", "b", "div"])
        comment_texts = [self.sentence(60) for _ in range(self.randint(2, 5))]
        return "".join(
            _wrap_in_tag(
                tag,
                _wrap_in_tag(author_tag, self.words(1, 2)) + _wrap_in_tag("p", text),
            )
            for text in comment_texts
        )

    def teasers(self) -> str:
        cards = [
            f'<h3><a href="/">{self.words(3, 8)}</a></h3>{self.blurb()}'
            for _ in range(3)
        ]
        teaser_list = self.pick(
            [self.links(), "".join(_wrap_in_tag("div", card) for card in cards)]
        )
        return self.some(_wrap_in_tag("h2", self.words(1, 3))) + teaser_list

    def links(self) -> str:
        items = [
            f'<li><a href="/">{self.words(1, 4)}</a></li>'
            for _ in range(self.randint(2, 6))
        ]
        return _wrap_in_tag("ul", "".join(items))

    def blurb(self) -> str:
        return _wrap_in_tag("p", self.sentence(30))

    def marked(self, kind: str, inner_html: str) -> str:
        tag, names = _BOILERPLATE_MARKUP[kind]
        if self.style == "bare" or self.random() < self.unmarked_share:
            return inner_html if kind == "menu" else _wrap_in_tag("div", inner_html)
        if self.style == "tags" and self.random() < 0.5:
            return _wrap_in_tag(tag, inner_html)
        wrapper_tag = self.pick(["div"] * 3 + ["section"])
        attribute = self.pick(["class", "class", "id"])
        return _wrap_in_tag(
            f'{wrapper_tag} {attribute}="{self.pick(names.split())}"', inner_html
        )

    def kept(self, tag: str, text: str) -> str:
        self.article.append(text)
        link_template = self.pick(
            [r"\1"] * 6 + [r'<a href="/">\1</a>', r'<a class="popup">\1</a>']
        )
        return _wrap_in_tag(
            tag, re.sub(r"^(\w+)(?= \w+ \w+)", link_template, escape(text))
        )

    def some(self, *parts: str) -> str:
        return "".join(part for part in parts if self.random() < 0.6)

    def sentence(self, max_words: int) -> str:
        return self.words(max(max_words // 8, 1), max_words) + self.pick(
            [".", ".", ".", "!", ""]
        )

    def words(self, min_words: int, max_words: int) -> str:
        syllable_counts = [
            self.randint(1, 3) for _ in range(self.randint(min_words, max_words))
        ]
        return " ".join(
            "".join(self.choices(SYLLABLES, k=count)) for count in syllable_counts
        )


def _wrap_in_tag(opening_tag: str, inner_html: str) -> str:
    return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
