"""Main text of web pages by composite text density.

Every block of a page gets a density: characters per tag, lowered by the share of linked text. The
block whose children's densities add up to the most holds the article. Blocks around it belong to the
article too when they are as dense as the thinnest block on the way from it up to the body; each is
judged by itself, and headings go with what follows them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tavola.llm.texts import with_column_from

# A comment, a declaration, or a tag with its attributes; the last group is empty if a tag never ends.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|</[^a-zA-Z>][^>]*+(?:>|\Z)|</>|"""
                   r"""<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)(>?)""", re.S)
# The same for pages whose quotes don't match: a tag ends at the next sign of one.
PLAIN_TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^<>a-zA-Z][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)(>)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
LONG_REFERENCE = re.compile(r"&#(0{9,}|[1-9][0-9]{9,};?)")

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements whose end tag may be left out, and the elements whose start ends them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold what surrounds an article, and words that say so in a class name, id or role.
ASIDE = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "svg", "head"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "footer",
               "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
               "signup", "social", "sponsor", "sponsored", "subscribe"}
ASIDE_NAMES = {"widget"}
HEADER_NAMES = {"header", "site-header", "page-header"}
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "respond"}
# First and last words of names that tell what a block has or how it is set, not what it is.
SETTING_STARTS = {"has", "hide", "no", "show", "with", "without"}
SETTING_ENDS = {"closed", "disabled", "enabled", "off", "on", "open"}

LEAST_BASE = 0.1

# How a block is marked: by its name or as a form, as an element that never holds an article, or as readers' comments.
SOFT, HARD, COMMENTS = 1, 2, 3


@lru_cache(10_000)
def _named(names: str) -> int:
    """The mark that the class names, ids or roles in a string give a block, or -1 for a page header."""
    mark = 0
    for name in names.split():
        words = [word.lower() for word in NAME_PARTS.findall(name)]
        if not words or (len(words) > 1 and (words[0] in SETTING_STARTS or words[-1] in SETTING_ENDS)):
            continue
        if not COMMENT_WORDS.isdisjoint(words):
            return COMMENTS
        if not ASIDE_WORDS.isdisjoint(words) or name.lower() in ASIDE_NAMES:
            mark = SOFT
        elif name.lower() in HEADER_NAMES:
            mark = mark or -1
    return mark


class Page:
    """The blocks of a page: for each, its parent, its counts and its own pieces of text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.marks, self.inside = ["body"], [-1], [0], [False]  # inside: within an article or main element
        self.counts = [0] * 4  # of each block in turn: characters, tags, linked characters, links
        self.texts: list[tuple[int, str]] = []
        self._pieces: list[str] = []
        self._read(source)
        if not self.texts:
            return
        # blocks are numbered in page order, so a block and all within it are a range
        self.ends = list(range(1, len(self.tags) + 1))
        for block in range(len(self.tags) - 1, 0, -1):
            parent = self.parents[block]
            if self.ends[block] > self.ends[parent]:
                self.ends[parent] = self.ends[block]
        self.own = np.array(self.counts, float).reshape(-1, 4)
        self.articles = self._articles()
        self.aside = self._surroundings()

    def _read(self, source: str) -> None:
        """One pass over the page; its time grows with the length of the page, whatever is left open."""
        stack, held, link, at, pattern = [0], defaultdict(int), 0, 0, TOKEN
        while token := pattern.search(source, at):
            tag = (token[2] or "").lower()
            if tag and not token[4]:  # no end in sight: not a tag, and no quotes can be relied on from here
                pattern = PLAIN_TOKEN
                self._text(source[at:token.start() + 1], stack[-1], link)
                at = token.start() + 1
                if source.find(">", at) < 0:
                    break
                continue
            self._text(source[at:token.start()], stack[-1], link)
            at = token.end()
            if not tag:
                continue
            if token[1]:
                if tag in INLINE:
                    link = max(0, link - (tag == "a"))
                else:
                    if self._pieces:
                        self._flush(stack[-1])
                    if held[tag]:
                        while (last := self.tags[stack.pop()]) != tag:
                            held[last] -= 1
                        held[tag] -= 1
                        link = 0
                continue
            if tag in RAW:
                at = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I).search(source, at).end()
                continue
            if tag not in INLINE:
                if self._pieces:
                    self._flush(stack[-1])
                while len(stack) > 1 and (self.tags[stack[-1]] == "p" or self.tags[stack[-1]] in ENDS.get(tag, ())):
                    held[self.tags[stack.pop()]] -= 1
                if tag not in EMPTY and tag not in ("html", "body"):
                    link = 0
                    self._open(tag, token[3], stack)
                    held[tag] += 1
            elif tag == "br":
                self._pieces.append(" ")
            self.counts[4 * stack[-1] + 1] += 1
            if tag == "a":
                link += 1
                self.counts[4 * stack[-1] + 3] += 1
        self._text(source[at:], stack[-1], link)
        self._flush(stack[-1])

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        parent = stack[-1]
        mark = _named(" ".join(name.strip("\"'") for name in NAMES.findall(attributes))) if "=" in attributes else 0
        if mark < 0 or tag == "header":
            mark = 0 if self.inside[parent] else HARD
        if tag in ("article", "main"):
            mark = COMMENTS if mark == COMMENTS and tag == "article" else 0
        elif mark != COMMENTS:
            mark = HARD if tag in ASIDE else max(mark, SOFT * (tag == "form"))
        self.tags.append(tag)
        self.parents.append(parent)
        self.marks.append(mark)
        self.inside.append(self.inside[parent] or (tag in ("article", "main") and mark != COMMENTS))
        self.counts += (0, 0, 0, 0)
        stack.append(len(self.tags) - 1)

    def _articles(self) -> list[int]:
        """The outermost article elements, or else the main ones, that aren't in a marked block.

        If all of them are, those count that lie in no worse than blocks marked by name, and these blocks,
        which can only be wrappers, lose their mark.
        """
        for tag in ("article", "main"):
            found = [block for block, name in enumerate(self.tags) if name == tag]
            for most in (0, SOFT) if found else ():
                worse, outermost, end = self._within(most + 1), [], 0
                for block in found:
                    if block >= end and not worse[block]:
                        outermost.append(block)
                        end = self.ends[block]
                if outermost:
                    if most:
                        held = np.zeros(len(self.tags) + 1, np.int64)
                        held[outermost] = 1
                        before = np.append(0, np.cumsum(held))
                        self.marks = [0 if mark and before[self.ends[block]] > before[block] else mark for block, mark in enumerate(self.marks)]
                    return outermost
        return []

    def _surroundings(self) -> np.ndarray:
        """For each block, whether it belongs to what surrounds an article."""
        inside, plain = self._within(SOFT), self.own[:, 0] - self.own[:, 2]
        if not self.articles and plain[~inside].sum() * 10 < plain.sum():
            # hardly any text outside of marks: a marked block with most of the page wraps the article
            most = self._sums(plain) * 2 > plain.sum()
            self.marks = [0 if mark == SOFT and wraps else mark for mark, wraps in zip(self.marks, most.tolist())]
            inside = self._within(SOFT)
        return inside

    def _within(self, least: int) -> np.ndarray:
        """For each block, whether it or one around it has at least this mark."""
        edges = np.zeros(len(self.tags) + 1, np.int64)
        for block in np.flatnonzero(np.array(self.marks) >= least).tolist():
            edges[block] += 1
            edges[self.ends[block]] -= 1
        return np.cumsum(edges)[:-1] > 0

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """For each block, the sum of the values of all blocks within it and its own."""
        before = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
        return before[self.ends] - before[:-1]

    def _text(self, piece: str, block: int, link: int) -> None:
        if piece:
            self._pieces.append(piece)
            size = len(piece.strip())
            self.counts[4 * block] += size
            self.counts[4 * block + 2] += size if link else 0

    def _flush(self, block: int) -> None:
        """End a run of text: white space becomes single spaces, character references their letters."""
        text = "".join(self._pieces)
        if "&" in text:
            text = html.unescape(LONG_REFERENCE.sub(lambda match: "&#0" if match[1][0] == "0" else "\ufffd", text))
        text = " ".join(text.split())
        self._pieces = []
        if text:
            self.texts.append((block, text))

    def _article(self) -> np.ndarray:
        """For each block, whether it belongs to the article."""
        own = self.own
        characters, tags, linked, links = self._sums(np.where(self.aside[:, None], 0, own)).T
        plain = np.maximum(characters - linked, 1)
        base = characters / plain * linked + linked[0] / max(characters[0], 1) * characters + np.e
        ratio = np.maximum(characters / np.maximum(linked, 1) * np.maximum(tags, 1) / np.maximum(links, 1), 1)
        # the logarithm of the ratio to a base that is a logarithm itself, and near 1 where hardly anything is linked
        density = characters / np.maximum(tags, 1) * np.log(ratio) / np.maximum(np.log(np.log(base)), LEAST_BASE)
        # text directly in a block counts like a child
        sums = own[:, 0] * ~self.aside + np.bincount(self.parents[1:], density[1:], len(own))
        chosen = np.zeros(len(own), bool)
        if self.articles:  # the densest of the elements that say they are the article
            top = max(self.articles, key=lambda block: (sums[block:self.ends[block]].max(), characters[block]))
            chosen[top:self.ends[top]] = True
            return chosen & ~self.aside
        best = int(np.argmax(sums))
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        threshold = min(density[path])
        chosen[best:self.ends[best]] = True
        # take in dense neighbours, and the headings before them
        children: dict[int, list[int]] = {block: [] for block in path[1:]}
        for block in range(1, len(own)):
            if self.parents[block] in children and not self.aside[block] and characters[block]:
                children[self.parents[block]].append(block)
        for below, block in zip(path, path[1:]):
            taken = False
            for child in reversed(children[block]):
                taken = child == below or density[child] >= threshold or (taken and self.tags[child] in HEADINGS)
                if taken and child != below:
                    chosen[child:self.ends[child]] = True
        chosen &= ~self.aside
        for block in path[1:]:
            if own[block, 0] - own[block, 2] > own[block, 2] and own[block, 0] / max(own[block, 1], 1) >= threshold:
                chosen[block] = True
        return chosen

    def main_text(self) -> str:
        """The article's blocks in page order, an empty line between them."""
        if not self.texts:
            return ""
        chosen = self._article()
        return "\n\n".join(text for block, text in self.texts if chosen[block])


def main_text(source: str) -> str:
    """The article of a page as plain text; an empty text if there is none."""
    return Page(source).main_text()


def with_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in place of its html.

    Null and empty pages have an empty text; a column of the new name is replaced.
    """
    def start():
        return lambda sources: pa.array([main_text(source or "") for source in sources], pa.string())

    return with_column_from(pages, html_column, into, StringType(), start, keep_source=False)
