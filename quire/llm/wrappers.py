"""Wrappers of web pages: what the pages of one host have in common.

A page is read as a stream of structural tags and texts.  Aligning the streams
of a host's pages, one after another, gives a regular expression without
alternatives: tags and texts in order, where parts that some pages lack are
optional, and parts that follow themselves are repeated.  A text that stands in
the same part on all pages that have the part belongs to the template, also as
one line of a repeated part; all other texts fill slots.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*|[^>]*)>"""
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Tags inside a line of text; they do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never part of an article.
ASIDE_TAGS = frozenset("head nav footer aside form menu button select dialog".split())
MAIN_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion "
    "related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that only tell what kind of box such a part is, as in "site-footer" or "comment-list".
BOX_WORDS = frozenset("area bar block bottom box buttons container form global inner item left links list main media outer "
                      "page panel right section site slot top wrap wrapper".split())

#: Longest run of tokens that is recognised as repeating itself.
MAX_UNIT = 12
#: A text can only be known as template text once two different pages share it.
MIN_PAGES = 2


@dataclass(frozen=True)
class Text:
    """A block of text with its surroundings.

    ``aside`` is true in tags that are never part of an article, ``named`` in
    parts whose class, id or role says so.
    """

    text: str
    aside: bool
    named: bool
    in_main: bool
    heading: bool


@dataclass(frozen=True)
class Item:
    """One token of a wrapper.

    ``shared`` has the hashes of the texts that all pages with this token have
    here.  ``seen`` tells up to ``MIN_PAGES`` different pages with it apart.
    """

    token: str
    shared: frozenset[int] = frozenset()
    seen: frozenset[int] = frozenset()
    optional: bool = False
    repeated: bool = False

    @property
    def fixed(self) -> bool:
        return bool(self.shared) and not self.repeated

    @property
    def template(self) -> frozenset[int]:
        """Texts that enough different pages share."""
        return self.shared if len(self.seen) >= MIN_PAGES else frozenset()


def names_aside(attributes: str) -> bool:
    """True if a class, id or role names a part beside the article.

    Every word of the name has to belong to such a name: "comment-list" does,
    "has-sidebar", "post-header" and "search-results" tell something else.
    """
    if "=" not in attributes:
        return False
    for value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.findall("[a-z]+", name))
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | BOX_WORDS:
                return True
    return False


def read_page(page: str) -> tuple[list[str], list[Text]]:
    """Structural tokens of a page, ``#`` for each text, and the texts.

    Inline tags, comments, scripts and styles are passed over.  White space
    inside a block counts as one space.  End tags close everything opened
    since their start tag; end tags without one are ignored.
    """
    tokens: list[str] = []
    texts: list[Text] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # tag, aside, named aside, in main

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            tokens.append("#")
            texts.append(Text(text, *stack[-1][1:], any(tag in HEADINGS for tag, *_ in stack[-3:])))

    for match in TOKEN.finditer(page):
        if match["text"]:
            parts.append(match["text"])
        elif match["name"]:
            name = match["name"].lower()
            if name == "br":
                parts.append(" ")
            if name in INLINE:
                continue
            end_block()
            if not match["close"]:
                tokens.append(name)
                if name not in VOID:
                    _, aside, named, in_main = stack[-1]
                    aside = aside or name in ASIDE_TAGS or (name == "header" and not in_main)
                    # The page as a whole and its main part are never put aside for their names.
                    whole = name in ("html", "body") or (name in MAIN_TAGS and not in_main)
                    named = named or (not whole and names_aside(match["attributes"]))
                    stack.append((name, aside, named, in_main or (name in MAIN_TAGS and not aside)))
            else:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
                if depth:
                    tokens.append("/" + name)
                    del stack[depth:]
    end_block()
    return tokens, texts


def fold_repeats(tokens: list[str]) -> tuple[list[str], list[bool], list[int]]:
    """Fold runs that follow themselves: tokens, repeat marks, and the place of each text."""
    out: list[str] = []
    repeated: list[bool] = []
    places: list[int] = []
    for token in tokens:
        out.append(token)
        repeated.append(False)
        if token == "#":
            places.append(len(out) - 1)
        for unit in range(1, min(MAX_UNIT, len(out) // 2) + 1):
            if out[-1] == out[-1 - unit] and out[-unit:] == out[-2 * unit:-unit]:
                start = len(out) - unit
                del out[start:], repeated[start:]
                repeated[-unit:] = [True] * unit
                for i in range(len(places) - 1, -1, -1):
                    if places[i] < start:
                        break
                    places[i] -= unit
                break
    return out, repeated, places


def page_items(tokens: list[str], hashes: list[int], seen: frozenset[int] = frozenset()) -> list[Item]:
    """The wrapper of a single page; ``hashes`` has one number per text."""
    folded, repeated, places = fold_repeats(tokens)
    shared: dict[int, set[int]] = {}
    for place, value in zip(places, hashes):
        shared.setdefault(place, set()).add(value)
    return [Item(token, frozenset(shared.get(i, ())), seen, repeated=mark)
            for i, (token, mark) in enumerate(zip(folded, repeated))]


def few(seen: frozenset[int]) -> frozenset[int]:
    """The smallest ``MIN_PAGES`` numbers."""
    return seen if len(seen) <= MIN_PAGES else frozenset(sorted(seen)[:MIN_PAGES])


def aligned(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The wrapper that also covers ``page``: parts that only one side has become optional."""
    merged: list[Item] = []
    steps = SequenceMatcher(None, [i.token for i in wrapper], [i.token for i in page], autojunk=False).get_opcodes()
    for step, a, b, c, d in steps:
        if step == "equal":
            merged += [Item(x.token, x.shared & y.shared, few(x.seen | y.seen), x.optional or y.optional,
                            x.repeated or y.repeated) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            merged += [replace(i, optional=True) for i in wrapper[a:b] + page[c:d]]
    return merged


@lru_cache(maxsize=1_000)
def parts_of(wrapper: tuple[str, ...], optional: tuple[bool, ...], page: tuple[str, ...]) -> list[int]:
    """For each token of a folded page, its place in the wrapper, or -1.

    As many tokens as possible find a place; among such readings, the one that
    passes over the fewest parts that are not optional is taken.
    """
    codes = {token: i for i, token in enumerate(dict.fromkeys(wrapper + page))}
    tokens, gain = np.array([codes[t] for t in page], dtype=np.int64), len(wrapper) + 1
    best, taken, left = np.zeros(len(page) + 1, dtype=np.int64), [], []
    for token, free in zip(wrapper, optional):
        take = np.r_[-1 << 40, np.where(tokens == codes[token], best[:-1] + gain, -1 << 40)]
        best = np.maximum.accumulate(np.maximum(best - (not free), take))
        taken.append(np.packbits(take == best))
        left.append(np.packbits(np.r_[False, best[1:] == best[:-1]]))
    found, i, j = [-1] * len(page), len(wrapper) - 1, len(page)
    while i >= 0 and j > 0:
        byte, bit = j >> 3, 7 - (j & 7)
        if taken[i][byte] >> bit & 1:
            i, j = i - 1, j - 1
            found[j] = i + 1
        elif left[i][byte] >> bit & 1:
            j -= 1
        else:
            i -= 1
    return found


def template_texts(wrapper: tuple[str, ...], optional: tuple[bool, ...], template: dict[int, set[int]],
                   tokens: list[str], hashes: list[int]) -> list[bool]:
    """For each text of a page, whether it is template text of the part of the wrapper that it stands in."""
    folded, _, places = fold_repeats(tokens)
    parts = parts_of(wrapper, optional, tuple(folded))
    return [value in template.get(parts[place], ()) for place, value in zip(places, hashes)]


def main_text(texts: list[Text], template: list[bool]) -> str:
    """The article: what fills the slots of the main part, or of the whole page if it has none.

    Headings always belong to it, since articles share theirs ("Summary").
    Where names would put the whole article aside, they are not believed.  Nor
    is the template where it has more texts than the page's own: such pages are
    copies of one another with small changes.
    """
    parts = [(t, fixed and not t.heading) for t, fixed in zip(texts, template) if not t.aside]
    for believed in (True, False):
        for in_main in (True, False):
            article = [(t, fixed) for t, fixed in parts if t.in_main >= in_main and not (believed and t.named)]
            if article and (in_main or not any(t.in_main for t, _ in parts)):
                plain = [fixed for t, fixed in article if not t.heading]
                copies = 2 * sum(plain) > len(plain)
                return "\n\n".join(t.text for t, fixed in article if copies or not fixed)
    return ""
