"""Synthetic training pages for the block labeller: random layouts with known article text.

Crawled pages are unlabelled, and only some identify the article in their markup. These pages fill
common site components with words sampled from the crawl, and annotate them with HTML5 semantic
elements, descriptive class names or ids, or nothing at all. Parts of the article get misleading
names, so the labeller learns to rely on context when markup is missing or wrong.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from corate.llm.html_blocks import HINT_WORDS

# Common boilerplate phrases, by page region.
_PHRASES = {
    "advert": ("Advertisement", "Sponsored", "Buy now and save", "Special offer"),
    "byline": ("By", "Posted on", "Published", "Filed under"),
    "comments": ("Comments", "Reply", "wrote:", "says:", "Leave a comment"),
    "frame": ("© All rights reserved.", "Copyright", "Privacy policy", "Terms of use"),
    "menu": ("Home", "About", "Contact", "News", "Next", "Log in"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept",
        "Please enable JavaScript.",
    ),
    "sidebar": ("Related articles", "Most read", "Read more", "You may also like"),
    "signup": ("Subscribe to our newsletter", "Share", "Sign up", "Search", "Email"),
}
_STYLES = ("elements", "elements", "names", "names", "ids", "bare", "bare")
# Oversample comment keywords, since comments are the boilerplate most similar to article text.
_MISLEADING_WORDS = " ".join(
    [*HINT_WORDS.values(), *[HINT_WORDS["comments"]] * 3]
).split()


class SyntheticPage:
    """A random page: ``html`` holds its markup and ``article`` the texts of its article blocks."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._style = self._random.choice(_STYLES)
        # Ids are unreliable, so without semantic elements or classes, boilerplate must be
        # recognisable from its content and structure.
        self._is_marked = self._style in ("elements", "names")
        self._anchor_share = self._random.choice([0, 0.2, 0.7])
        self._paragraph_tag = "div" if self._chance(0.2) else "p"
        self.article: set[str] = set()
        self.html = self._page()

    def _page(self) -> str:
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        below = self._some(0.4, self._sidebar, self._signup, self._advert, self._menu)
        middle = (
            self._some(0.15, self._menu, self._advert, self._notice) + self._story()
        )
        below += self._some(0.6, self._comments)
        if self._chance(0.5):
            middle = self._box("content", middle + below, "main")
            below = ""
        columns = [middle + below, self._some(0.6, self._sidebar)]
        self._random.shuffle(columns)
        body = "".join(columns)
        if self._chance(0.12):
            body = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        elif self._chance(0.4):
            class_name = self._random.choice(
                ["row", "wrap", "page", "content", "layout has-sidebar"]
            )
            body = f'<div class="{class_name}">{body}</div>'
        page = (
            top + body + self._some(0.9, self._footer) + self._some(0.2, self._notice)
        )
        wrapper = self._random.choices(["span", "div", "form"], [12, 7, 1])[0]
        return f"<html><body><{wrapper}>{page}</{wrapper}></body></html>"

    def _story(self) -> str:
        title = self._kept("h1" if self._chance(0.85) else "h2", self._phrase(1, 12))
        byline = self._some(0.25 * self._is_marked, self._byline)
        if self._chance(0.15):
            title = self._box("frame", title + byline, "header", "entry-header")
            byline = ""
        parts = [
            self._story_part()
            for _ in range(self._random.choice([1, 2, 3, 5, 8, 12, 20]))
        ]
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 3])):
            index = self._random.choice(
                [len(parts), self._random.randint(0, len(parts))]
            )
            parts.insert(index, self._section())
        for _ in range(self._random.choice([0, 0, 1, 2])):
            parts.insert(self._random.randint(1, len(parts)), self._interruption())
        if self._chance(0.2):
            tag = self._random.choice(["section", "div"])
            size = self._random.randint(1, 4)
            chunks = (
                "".join(parts[start : start + size])
                for start in range(0, len(parts), size)
            )
            parts = [f"<{tag}>{chunk}</{tag}>" for chunk in chunks]
        body = (
            self._box("content", "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )
        article = (
            title * self._chance(0.9) + byline + body + self._some(0.1, self._comments)
        )
        if self._style == "elements" and self._chance(0.1):
            return f'<article class="post tag-{self._misleading_name()}">{article}</article>'
        return (
            self._box("content", article, "article") if self._chance(0.93) else article
        )

    def _section(self) -> str:
        """Build an article section whose id mimics a heading slug and may suggest boilerplate."""
        tag = "section" if self._chance(0.75) else "div"
        has_heading = tag == "div" or self._chance(0.75)
        heading = self._kept("h2", self._phrase(1, 5)) if has_heading else ""
        intro = self._kept("p", self._prose(self._random.choice([30, 60, 150])))
        rest = "".join(
            self._story_part() for _ in range(self._random.choice([0, 0, 1, 3]))
        )
        return f'<{tag} id="{self._misleading_name()}">{heading}{intro}{rest}</{tag}>'

    def _misleading_name(self) -> str:
        n_words = self._random.choice([0, 1, 1, 1, 2])
        return "-".join(self._random.choices(_MISLEADING_WORDS, k=n_words))

    def _story_part(self) -> str:
        kind = self._random.choices(
            ["text", "heading", "list", "quote", "table"], [30, 3, 2, 2, 1]
        )
        item_range = range(self._random.randint(2, 5))
        match kind[0]:
            case "heading":
                return self._kept("h2", self._phrase(1, 8)) + self._story_part()
            case "list":
                return f"<ul>{''.join(self._kept('li', self._prose(30)) for _ in item_range)}</ul>"
            case "quote" if self._chance(0.5):
                return f"<blockquote>{self._kept('p', self._prose(80))}</blockquote>"
            case "quote":
                return self._kept(
                    self._random.choice(["blockquote", "pre"]), self._prose(80)
                )
            case "table":
                return (
                    f"<table>{''.join(self._table_row() for _ in item_range)}</table>"
                )
        return self._kept(
            self._paragraph_tag, self._prose(self._random.choice([8, 60, 150, 400]))
        )

    def _table_row(self) -> str:
        return f"<tr>{''.join(self._kept('td', self._phrase(1, 4)) for _ in range(2))}</tr>"

    def _interruption(self) -> str:
        """Build in-article boilerplate, which must be links if no markup identifies it."""
        if not self._is_marked:
            return (
                self._advert()
                if self._style == "ids" and self._chance(0.6)
                else self._menu()
            )
        builders = [
            self._advert,
            self._advert,
            self._sidebar,
            self._signup,
            self._notice,
            self._menu,
        ]
        return self._random.choice([*builders, self._footer])()

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        site_name = (
            self._link("frame") if self._chance(0.6) else self._label("frame", 3)
        )
        tagline = f"<p>{self._label('frame', 12)}</p>" * self._chance(0.4)
        inner = f"<{tag}>{site_name}</{tag}>{tagline}{self._some(0.6, self._menu)}"
        return self._box("frame", inner, "header")

    def _footer(self) -> str:
        return self._box(
            "frame", self._some(0.4, self._menu) + self._blurb("frame", 30), "footer"
        )

    def _menu(self) -> str:
        return self._box("menu", self._links("menu", 2), "nav")

    def _byline(self) -> str:
        return self._box("byline", self._label("byline", 6))

    def _advert(self) -> str:
        inner = (
            self._link("advert", 15) if self._chance(0.3) else self._blurb("advert", 40)
        )
        return self._box("advert", inner, self._random.choice(["aside", None]))

    def _notice(self) -> str:
        button = self._random.choice(
            ["", f"<button>{self._label('notice', 2)}</button>"]
        )
        return self._box("notice", self._blurb("notice", 50) + button)

    def _signup(self) -> str:
        label = self._label("signup", 4)
        button = self._label("signup", 2)
        inner = self._blurb("signup", 25) * self._chance(0.6)
        form = f"<form>{inner}<label>{label}</label> <input> <button>{button}</button></form>"
        return (
            form
            if self._chance(0.5)
            else self._box("signup", inner + self._links("signup", 2))
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return f"<div><h4>{self._link('sidebar', 9)}</h4>{self._blurb('sidebar', 40)}</div>"

        heading = f"<h3>{self._label('sidebar', 3)}</h3>" * self._chance(0.7)
        links = self._links("sidebar", 9)
        about = self._blurb("sidebar", 70)
        teasers = "".join(build_teaser() for _ in range(self._random.randint(2, 4)))
        inner = self._random.choice([links, teasers, about + links, links + about])
        about_only = self._is_marked and self._chance(0.2)
        return self._box("sidebar", heading + (about if about_only else inner), "aside")

    def _comments(self) -> str:
        show_author = self._style == "bare" or self._chance(0.7)
        link_author = self._chance(0.4)
        show_reply = self._chance(0.5)
        inline_author = self._chance(0.2)
        tag = self._paragraph_tag
        element = self._random.choice(["div", "div", "li", "article"])
        class_name = self._random.choice(["", "text", "comment-body"]) * self._is_marked

        def build_comment() -> str:
            author = (
                self._link("comments")
                if link_author
                else f"<b>{self._label('comments', 4)}</b>"
            )
            text = html.escape(self._prose(self._random.choice([15, 50, 150])))
            header, text = (
                ("", f"{author} {text}")
                if inline_author
                else (f"<div>{author}</div>", text)
            )
            body = f'{header * show_author}<{tag} class="{class_name}">{text}</{tag}>'
            return f"<{element}>{body}{self._link('comments') * show_reply}</{element}>"

        heading = f"<h3>{self._label('comments', 3)}</h3>" * self._chance(0.7)
        thread = "".join(build_comment() for _ in range(self._random.randint(1, 7)))
        if self._is_marked and self._chance(0.3):
            wrapper = self._random.choice(["section", "div"])
            return f'<{wrapper} id="comments">{heading}{thread}</{wrapper}>'
        return self._box("comments", heading + thread)

    def _box(
        self, role: str, inner: str, element: str | None = None, name: str = ""
    ) -> str:
        if self._style == "bare":
            return f"<div>{inner}</div>"
        name = name or self._random.choice(HINT_WORDS[role].split())
        if self._style == "elements" and element and self._chance(0.9):
            return f'<{element} class="{name * self._chance(0.3)}">{inner}</{element}>'
        if self._style == "ids":
            return f'<div id="{name}">{inner}</div>'
        tag = "section" if self._chance(0.15) else "div"
        return f'<{tag} class="{name}" id="{name * self._chance(0.2)}">{inner}</{tag}>'

    def _kept(self, tag: str, text: str) -> str:
        self.article.add(text)
        words = html.escape(text).split()
        if len(words) > 5 and self._chance(0.25):
            link_span = slice(1, -1 if tag == "p" and self._chance(0.3) else 4)
            words[link_span] = [f"<a>{' '.join(words[link_span])}</a>"]
        anchor_id = self._misleading_name() * (
            tag != "div" and self._chance(self._anchor_share)
        )
        return f"""<{tag} id="{anchor_id}">{" ".join(words)}</{tag}>"""

    def _links(self, role: str, max_words: int) -> str:
        links = [self._link(role, max_words) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._random.choice([" ", " | ", " &gt; "]).join(links)

    def _link(self, role: str, max_words: int = 3) -> str:
        return f"<a>{self._label(role, max_words)}</a>"

    def _blurb(self, role: str, max_words: int) -> str:
        text = f"{self._label(role, 2)} {html.escape(self._prose(max_words))}"
        text += f" {self._link(role)}" * self._chance(0.3)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _label(self, role: str, max_words: int) -> str:
        if self._chance(0.3):
            return self._random.choice(_PHRASES[role])
        return html.escape(self._phrase(1, max_words))

    def _prose(self, max_words: int) -> str:
        return self._phrase(1 + max_words // 10, max_words) + "." * self._chance(0.9)

    def _phrase(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        return " ".join(self._random.choices(self._words, k=n_words))

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
