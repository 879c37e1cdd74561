"""Extraction of a web page's main text by tag-path ratios.

Every piece of text on a page has a path of tags from the root.  Per path, the
page's text length and punctuation are summed and divided by the number of
pieces: prose has long, punctuated pieces, while menus and notices have many
short ones.  The ratios are smoothed with those of the paths around them in page order, fused
into one score, and paths above the page's threshold are content.  The main
text is what lies in the smallest element that holds all content (of the main
element or the articles, if the page has them).  Names of elements, such as sidebar,
tell furniture from content only where the scores leave it open.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.tasks import add_columns

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<", re.IGNORECASE | re.DOTALL)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby "
                    "rp rt s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSED_BY_BLOCKS = frozenset(("p",))
_CLOSES_ITSELF = frozenset("li dt dd tr td th option p".split())
_FURNITURE_TAGS = frozenset("head nav header footer aside form button dialog menu title".split())
# Names like has-sidebar tell what an element holds, not what it is.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s\"'_=-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?P<name>ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"header|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsor(?:ed)?|subscribe|widget)(?=$|[\s\"'_-])", re.IGNORECASE)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?、。]")
_ARTICLES = frozenset(("article", "main"))
_NEVER_CONTENT = re.compile(r"ads?|adverts?|advertisement|comments?|disqus|newsletter|related|replies|respond|sidebar|"
                            r"sponsor(?:ed)?")
_CONTENT_ELEMENTS = frozenset("html body main article section div td".split())


class Page:
    """The blocks of text of a page in page order, in the tree of the elements around them.

    Elements are numbered as they open, so each has a greater number than those around it.
    A tag path is numbered once and refers to the path above it.
    """

    def __init__(self, page: str):
        self.parent, self.tag, self.path = [0], ["html"], [0]
        self.named, self.in_article = [""], [False]
        self.blocks: list[tuple[int, str]] = []
        self._read(page)

    def _open(self, parent: int, tag: str, name: str, paths: dict) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.path.append(paths.setdefault((self.path[parent], tag), len(paths) + 1))
        self.named.append(name)
        self.in_article.append(self.in_article[parent] or self.tag[parent] in _ARTICLES)
        return len(self.tag) - 1

    def _read(self, page: str) -> None:
        open_tags: list[tuple[str, int, bool]] = [("", 0, False)]
        opened, paths, words, place = Counter(), {}, [], 0

        def finish():
            text = " ".join("".join(words).split())
            if text:
                self.blocks.append((place, text))
            words.clear()

        for m in _TOKEN.finditer(page):
            tag = m["tag"]
            if tag is None:
                token = m[0]
                if token[0] != "<" or token == "<":
                    if not open_tags[-1][2]:
                        if not words:
                            place = open_tags[-1][1]
                        words.append(html.unescape(token))
                elif m["raw"]:
                    words.append(" ")
                continue
            tag = tag.lower()
            if tag not in _INLINE:
                finish()
            elif tag in ("br", "img"):
                words.append(" ")
            if m["end"]:
                while opened[tag]:
                    last = open_tags.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
            elif tag not in _VOID and not m["attributes"].endswith("/"):
                if tag not in _INLINE:
                    # An open paragraph ends at the next block, an item or cell at the next of its kind.
                    for k in range(len(open_tags) - 1, 0, -1):
                        name = open_tags[k][0]
                        if name in _CLOSED_BY_BLOCKS or name == tag and name in _CLOSES_ITSELF:
                            opened.subtract(t[0] for t in open_tags[k:])
                            del open_tags[k:]
                            break
                        if name not in _INLINE:
                            break
                _, around, hidden = open_tags[-1]
                within = self.in_article[around] or self.tag[around] in _ARTICLES
                named = " ".join(_NAMED.findall(m["attributes"])) if m["attributes"] else ""
                name = next((n["name"].lower() for n in _FURNITURE_NAMES.finditer(named)), "") if named else ""
                hidden = (hidden or tag in _FURNITURE_TAGS and not (tag == "header" and within)
                          or tag in _INLINE and bool(name) and not within
                          or bool(m["attributes"] and _HIDDEN.search(m["attributes"])))
                element = around if tag in _INLINE else self._open(
                    around, tag, "" if tag in ("html", "body", "main", "header") else name, paths)
                open_tags.append((tag, element, hidden))
                opened[tag] += 1
        finish()

    def content(self) -> list[bool]:
        """Whether each block's path has a score of half the page's mean or more.

        The score fuses the ratios of text and of punctuation to pieces, smoothed over neighbouring paths.
        """
        sums = defaultdict(lambda: [0, 0, 0])
        for element, text in self.blocks:
            entry = sums[self.path[element]]
            entry[0] += len(text)
            entry[1] += len(_PUNCTUATION.findall(text))
            entry[2] += 1
        ratios = [length / n * (1 + marks / n) for length, marks, n in sums.values()]
        smooth = [sum(ratios[max(0, i - 1):i + 2]) / 4 + ratios[i] / 2 for i in range(len(ratios))]
        scores = dict(zip(sums, smooth, strict=True))
        threshold = sum(smooth) / max(len(smooth), 1) / 2
        return [scores[self.path[element]] >= threshold for element, _ in self.blocks]

    def held(self, sizes: list[int]) -> list[int]:
        """The sum of the blocks' sizes in each element."""
        total = [0] * len(self.tag)
        for (element, _), size in zip(self.blocks, sizes, strict=True):
            total[element] += size
        for element in range(len(total) - 1, 0, -1):
            total[self.parent[element]] += total[element]
        return total

    def keep(self, chosen: set[int], inside: bool) -> None:
        """Keep only the blocks inside the chosen elements, or only those outside."""
        within = [0 in chosen]
        for element in range(1, len(self.tag)):
            within.append(within[self.parent[element]] or element in chosen)
        self.blocks = [b for b in self.blocks if within[b[0]] == inside]


def _furniture(page: Page) -> set[int]:
    """Elements that are furniture by their name, as far as scores don't speak against it.

    In an article, prose under a name such as menu or share belongs to it, but comments, adverts and sidebars never do.
    Elsewhere an element that holds an unnamed article is a wrapper, whatever its name.  So is one with half of
    the page's content, unless an article stands outside all named elements.
    """
    named = [e for e, name in enumerate(page.named) if name]
    if not named:
        return set()
    sizes = [len(text) * is_content for (_, text), is_content in zip(page.blocks, page.content(), strict=True)]
    held = page.held(sizes)
    articles, under_name = [False] * len(page.tag), [False] * len(page.tag)
    for e in range(1, len(page.tag)):
        under_name[e] = under_name[page.parent[e]] or bool(page.named[e])
    for e in range(len(page.tag) - 1, 0, -1):
        articles[page.parent[e]] |= articles[e] or page.tag[e] in _ARTICLES and not page.named[e]
    apart = any((page.in_article[e] or page.tag[e] in _ARTICLES) and not under_name[e] for e, _ in page.blocks)

    def belongs(e):
        if page.in_article[e]:
            return held[e] > 0 and not _NEVER_CONTENT.fullmatch(page.named[e])
        return articles[e] or page.tag[e] == "article" or not apart and 2 * held[e] >= held[0]

    return {e for e in named if not belongs(e)}


def main_text(page: str | None) -> str:
    """The page's main text, blocks separated by an empty line; empty if there is none."""
    page = Page(page or "")
    page.keep(_furniture(page), inside=False)
    sizes = [len(text) * is_content for (_, text), is_content in zip(page.blocks, page.content(), strict=True)]
    held = page.held(sizes)
    # What stands beside the main element, or beside articles with most of the content, is not part of the text.
    for tag in ("main", "article"):
        chosen = {e for e, name in enumerate(page.tag) if name == tag and held[e] and not page.in_article[e]}
        if chosen and (tag == "main" or 2 * sum(held[e] for e in chosen) >= held[0]):
            break
    else:
        chosen = {0}
    if len(chosen) == 1:
        # The smallest element with all of the content in it.
        [top] = chosen
        chosen = {max(e for e, size in enumerate(held) if e >= top and size == held[top]
                      and (e == top or page.tag[e] in _CONTENT_ELEMENTS))}
    page.keep(chosen, inside=True)
    return "\n\n".join(text for _, text in page.blocks)


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; null and empty pages have an empty one.

    An input column named text is replaced.
    """
    def run(part):
        return [pa.array([main_text(p) for p in part.column(page).to_pylist()], pa.string())]

    return add_columns(pages, page, "text string", run)
