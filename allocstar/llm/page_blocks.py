"""Cut a web page into text blocks, and make up labelled pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as prose.
HIDDEN = frozenset("script style title textarea select button noscript template svg iframe canvas object".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same kind ends, since their end tags may be left out.
UNCLOSED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text between two block boundaries, with the elements around it (outermost first)."""

    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Reader(HTMLParser):
    """Collects blocks; each open element is kept as its tag and the words of its class and id."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.block: Block | None = None
        self.hidden = 0

    def _close_from(self, place: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.block = None
        elif tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag in VOID:
            return
        if ends := UNCLOSED.get(tag):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self._close_from(i)
                    break
                if self.open[i][0] not in INLINE:
                    break
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower() if attrs else ""
        self.open.append((tag, names))
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close_from(i)
                return

    def handle_data(self, data):
        if self.hidden:
            return
        if self.block is None:
            if data.isspace():
                return
            self.block = Block(tuple(f"{tag} {names}" for tag, names in self.open if tag not in INLINE))
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if any(tag == "a" for tag, _ in self.open):
            self.block.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """All shown text of a page in blocks, in page order, character references decoded."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return [b for b in reader.blocks if b.text]


# Class names and phrases of made-up training pages.
ARTICLE_NAMES = "article post entry story content main text body news blog document prose markdown".split()
NEUTRAL_NAMES = "container wrapper page row col site inner outer layout grid box section block column".split()
ASIDES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topbar tabs toc pagination links".split(),
    "header": "header masthead branding logo hero top tagline".split(),
    "footer": "footer bottom copyright legal colophon credits".split(),
    "sidebar": "sidebar aside widget related recommended popular trending latest more secondary complementary".split(),
    "notice": "notice cookie consent banner alert popup modal gdpr message warning privacy".split(),
    "advert": "ad ads advert advertisement sponsored promo sponsor promotion adsense".split(),
    "form": "form newsletter subscribe signup login search register contact".split(),
    "comments": "comments comment replies reply discussion respond disqus thread responses".split(),
    "share": "share social sharing follow tags byline meta author".split(),
}
PHRASES = ["Home", "About us", "Contact", "Log in", "Sign up", "Subscribe now", "All rights reserved", "Copyright 2024", "Read more",
           "We use cookies", "Accept", "Share this", "Related posts", "Leave a reply", "Privacy policy", "Terms of use", "Advertisement"]
ASIDE_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}
#: First character of made-up text that tells its label.
ARTICLE_MARK, OTHER_MARK = "\x01", "\x02"


def made_up_page(rng: random.Random) -> str:
    """A page of random layout whose text blocks begin with the mark of their label."""

    def words(low: int, high: int) -> str:
        some = ["".join(rng.choices("aeiourstlnmdé", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(some).capitalize() + rng.choice([".", "", "!", " &amp; co."])

    def wrap(tag: str, name: str, inside: str) -> str:
        names = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{names}>{inside}</{tag}>"

    def other(kind: str) -> str:
        name = rng.choice(ASIDES[kind])
        if rng.random() < 0.3:
            name += rng.choice(["-", "_", " "]) + rng.choice(NEUTRAL_NAMES + ["list", "item", "top", "left"])
        short = lambda: OTHER_MARK + (rng.choice(PHRASES) if rng.random() < 0.4 else words(1, 5))
        long = lambda: OTHER_MARK + words(4, 60)
        if kind in ("menu", "share") or rng.random() < 0.2:
            inside = "<ul>" + "".join(f"<li><a href='/'>{short()}</a></li>" for _ in range(rng.randint(1, 9))) + "</ul>"
        elif kind == "comments":
            inside = f"<h3>{short()}</h3>" if rng.random() < 0.6 else ""
            for _ in range(rng.randint(1, 6)):
                inside += wrap(rng.choice(["div", "li", "article"]), rng.choice(["comment", "reply", "", "comment-body"]),
                               f"<p>{long()}</p>")
        elif rng.random() < 0.6:
            inside = rng.choice([long, short])()
        else:
            inside = "".join(f"<{t}>{long()}</{t}>" for t in rng.choices(["p", "p", "h3", "div"], k=rng.randint(1, 4)))
        if kind in ASIDE_TAGS and rng.random() < 0.6:
            return wrap(ASIDE_TAGS[kind], name if rng.random() < 0.5 else "", inside)
        return wrap(rng.choice(["div", "div", "section", "p"] if "<" not in inside else ["div", "section"]), name, inside)

    def prose() -> str:
        parts = [f"<h1>{ARTICLE_MARK}{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 14])):
            text, kind = ARTICLE_MARK + words(1, rng.choice([3, 20, 90])), rng.random()
            if kind < 0.7:
                parts.append(rng.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<p>{text}"]))
            elif kind < 0.8:
                parts.append(wrap(rng.choice(["h2", "h3", "blockquote", "pre", "div"]), "", text))
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{ARTICLE_MARK}{words(1, 12)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<table><tr><td>{text}</td><td>{ARTICLE_MARK}{words(1, 4)}</td></tr></table>")
            elif rng.random() < 0.6:
                parts.append(other(rng.choice(["advert", "share", "sidebar", "form", "notice"])))
        return "".join(parts)

    body = prose()
    style = rng.random()
    if style < 0.45:
        body = wrap("article", rng.choice(["", "", *ARTICLE_NAMES]), body)
    elif style < 0.9:
        name = rng.choice(ARTICLE_NAMES) + rng.choice(["", "-body", "-content", " text"])
        body = wrap(rng.choice(["div", "div", "main", "section"]), name, body)
    if rng.random() < 0.3:
        body = wrap("main", rng.choice(["", "main", "content"]), body)
    kinds = ["menu", "header", "notice", "advert", "form", "share", "sidebar"]
    before = "".join(other(k) for k in rng.sample(kinds, rng.randint(0, 4)))
    after = "".join(other(k) for k in rng.sample([*kinds, "comments", "comments"], rng.randint(0, 4)))
    page = before + body + after + (other("footer") if rng.random() < 0.8 else "")
    for _ in range(rng.choice([0, 0, 1, 2])):
        page = wrap("div", rng.choice(NEUTRAL_NAMES), page)
    return f"<html><head><title>x</title></head><body>{page}</body></html>"
