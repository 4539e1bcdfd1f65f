"""Synthetic labelled pages for the block labeller: random layouts filled with corpus words.

The article and the boilerplate use the same vocabulary, so a model learns from structure and
context. Layouts vary in markup, from semantic sectioning elements to unnamed ``div``s.
"""

import html
import random
from collections.abc import Sequence

# Maps each kind of boilerplate to its semantic HTML tag and common class names.
BOILERPLATE_ELEMENTS = {
    "menu": (
        "nav",
        "menu nav navbar navigation breadcrumb breadcrumbs pagination links",
    ),
    "header": ("header", "header masthead topbar logo banner"),
    "footer": ("footer", "footer foot copyright legal colophon contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side widget related popular recommended complementary",
    ),
    "sharing": ("nav", "share social tags toolbar"),
    "notice": ("dialog", "cookie cookies consent notice alert gdpr popup modal"),
    "advert": ("aside", "ad ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "newsletter subscribe signup search login"),
    "comments": ("", "comments comment replies reply discussion responses"),
}
# Typical text prefixes for some kinds of boilerplate.
BOILERPLATE_PREFIXES = {
    "footer": ("©", "©", "Copyright"),
    "sidebar": ("Related", "Popular"),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe",),
    "comments": ("Comments", "3 comments", "Responses"),
}
BEFORE_ARTICLE = ("notice", "header", "menu", "advert", "form", "sidebar", "advert")
WITHIN_ARTICLE = ("advert", "advert", "sidebar", "sharing", "form", "notice")
AFTER_ARTICLE = (
    "sharing",
    "advert",
    "comments",
    "sidebar",
    "form",
    "menu",
    "footer",
    "notice",
)
ARTICLE_NAMES = "article content post entry story main text body".split()
NEUTRAL_NAMES = (
    "wrapper container row col inner page layout box block site item".split()
)
COMMON_WORDS = "the of and a to in is that it was for on with as by at from".split()


class _PageGenerator:
    """Generates one page and records the text of each article block in ``main``."""

    def __init__(self, rng: random.Random, words: Sequence[str]) -> None:
        self.rng = rng
        self.words = words
        self.main = []
        self.used = set()

    def sometimes(self, probability: float) -> bool:
        return self.rng.random() < probability

    def text(self, max_words: int, is_main: bool = False) -> str:
        n_words = round(max_words ** self.rng.random())
        words = self.rng.choices(self.words, k=n_words)
        # Blocks are labelled by their text, so each text must be unique within the page.
        while " ".join(words) in self.used:
            words.append(self.rng.choice(self.words))
        self.used.add(" ".join(words))
        if is_main:
            self.main.append(" ".join(words))
        words = list(map(html.escape, words))
        if n_words > 2 and self.sometimes(0.15):
            words[1] = f'<a href="/">{words[1]}</a>'
        return " ".join(words)

    def element(self, tag: str, content: str, name: str = "") -> str:
        if self.sometimes(0.2):
            name += " " + self.rng.choice(NEUTRAL_NAMES + ARTICLE_NAMES * bool(name))
        markup = f'<{tag} class="{name}">{content}</{tag}>'
        return f"<table><tr>{markup}</table>" if tag in ("tr", "td") else markup

    def several(
        self, tag: str, max_elements: int, max_words: int, is_main: bool = False
    ) -> str:
        texts = (
            self.text(max_words, is_main)
            for _ in range(self.rng.randint(1, max_elements))
        )
        return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

    def links(self) -> str:
        links = [
            f'<a href="/">{self.text(6)}</a>' for _ in range(self.rng.randint(1, 7))
        ]
        return (
            " | ".join(links)
            if self.sometimes(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def furniture(self, kind: str, unnamed_share: float = 0.0) -> str:
        tag, class_names = BOILERPLATE_ELEMENTS[kind]
        prefix = (
            self.rng.choice(BOILERPLATE_PREFIXES.get(kind, [""]))
            if self.sometimes(0.4)
            else ""
        )
        if kind in ("menu", "sharing") or kind != "comments" and self.sometimes(0.25):
            content = self.links()
        elif kind == "comments":
            wrapper = self.rng.choice(("div", "div", "article", "li", "blockquote"))
            posts = (
                self.text(2) * self.sometimes(0.5) + self.several("p", 2, 150)
                for _ in "ab"
            )
            content = "".join(self.element(wrapper, post) for post in posts)
        elif self.sometimes(0.5):
            content = f"{prefix} {self.text(15 if kind == 'header' else 100)}"
            prefix = ""
        else:
            content = self.several("p", 3, 15 if kind == "header" else 100)
        is_unnamed = self.sometimes(unnamed_share)
        if prefix or self.sometimes(0.25):
            heading = "h1" if kind == "header" and not is_unnamed else self.heading()
            content = self.element(heading, prefix or self.text(6)) + content

        wrapper = self.rng.choice(("div", "div", "section"))
        if is_unnamed:
            return self.element(self.rng.choice((wrapper, wrapper, "td")), content)
        if tag and self.sometimes(0.45):
            return self.element(tag, content)
        return self.element(wrapper, content, self.rng.choice(class_names.split()))

    def heading(self) -> str:
        return self.rng.choice(("h2", "h2", "h3", "h4"))

    def passage(self, paragraph_tag: str) -> str:
        if self.sometimes(0.7):
            return self.several(paragraph_tag, 1, 300, True)
        if self.sometimes(0.25):
            return self.furniture(self.rng.choice(WITHIN_ARTICLE))
        outer_tag, inner_tag = self.rng.choice(
            [
                ("ul", "li"),
                ("ol", "li"),
                ("blockquote", "p"),
                ("tr", "td"),
                ("tr", "th"),
            ]
            + [("section", "p"), ("div", "p"), ("dl", "dd"), ("figure", "figcaption")]
            + [("", "pre"), ("", "blockquote"), *[("", self.heading())] * 4]
        )
        if not outer_tag:
            return self.several(inner_tag, 1, 30, True)
        return self.element(outer_tag, self.several(inner_tag, 4, 60, True))

    def article(self) -> tuple[str, bool]:
        """Return article HTML and whether its title or tag distinguishes it from unnamed boilerplate."""
        tag = self.rng.choice(
            ("article", "article", "article", "main", "div", "div", "td", "span")
        )
        title_tag = self.rng.choice(("h1", "h1", "h1", "h1", "h2", ""))
        content = title_tag and self.several(title_tag, 1, 16, True)
        if tag == "article" and self.sometimes(0.2):
            content = self.element("header", content)
        paragraph_tag = "div" if self.sometimes(0.15) else "p"
        content += "".join(
            self.passage(paragraph_tag) for _ in range(int(30 ** self.rng.random()))
        )
        if self.sometimes(0.1):
            content += self.text(200, True)
        for kind in ("footer", "comments"):
            content += self.furniture(kind) if self.sometimes(0.12) else ""
        is_named = self.sometimes(0.25 if tag in ("article", "main") else 0.75)
        name = self.rng.choice(ARTICLE_NAMES) if is_named else ""
        is_distinguishable = tag == "article" or title_tag == "h1" and tag != "span"
        return self.element(tag, content, name), is_distinguishable

    def page(self, unnamed_share: float) -> tuple[str, str]:
        content, is_distinguishable = (
            self.article() if self.sometimes(0.95) else ("", False)
        )
        unnamed_share *= is_distinguishable
        before, after = (
            [
                self.furniture(kind, unnamed_share)
                for kind in kinds
                if self.sometimes(0.35)
            ]
            for kinds in (BEFORE_ARTICLE, AFTER_ARTICLE)
        )
        while self.sometimes(0.4):
            siblings = [
                blocks.pop(i) if blocks else ""
                for blocks, i in ((before, -1), (after, 0))
            ]
            wrapper = self.rng.choice(
                ("div", "div", "div", "main", "section", "td", "form")
            )
            name = self.rng.choice(ARTICLE_NAMES) if self.sometimes(0.2) else ""
            content = self.element(wrapper, content.join(siblings), name)
        return f"<body>{''.join([*before, content, *after])}</body>", "\n".join(
            self.main
        )


def generate_synthetic_pages(
    words: Sequence[str],
    count: int,
    seed: int = 0,
    unnamed_shares: Sequence[float] = (0, 0.3, 1),
) -> list[tuple[str, str]]:
    """Generate ``count`` pages from ``words``, as (HTML, main text) pairs.

    Each page samples a value from ``unnamed_shares``: the fraction of its boilerplate that has no
    semantic tag or class name and can be identified only by position and content.
    """
    rng, words = random.Random(seed), [*words, *COMMON_WORDS]
    return [
        _PageGenerator(rng, words).page(rng.choice(unnamed_shares))
        for _ in range(count)
    ]
