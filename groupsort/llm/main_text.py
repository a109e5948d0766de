"""Extract the main text of web pages by rules over their blocks.

A page is cut into blocks of text: paragraphs, headings, list items.  A first
pass judges each block by itself, by its length, the density of common words
and the density of links.  What is too short or too unclear to judge takes the
verdict of its nearest judged neighbours in a second pass.

Markup that says what a part of the page is for counts too: menus, forms and
the like are never main text, and in an article unclear blocks belong to it
unless their neighbours say otherwise.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.llm.spot_signatures import ANCHORS

# A comment, a tag with its attributes, or other markup; each ends with the page if nothing closes it.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?=[\s=/]|$)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"\w+")

# Elements whose content is no text of the page.
_SILENT = frozenset("script style noscript template iframe object svg math head title textarea select canvas audio video".split())
# Elements that hold other things than main text.
_ASIDE = frozenset("nav footer aside form button dialog menu".split())
_MAIN = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that don't interrupt a block.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
# Words in the class, id or role of elements that hold other things than main text.
_ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
_COMMON = frozenset(ANCHORS)

_LONG, _SHORT = 15, 6  # words from which a block can be main text by itself, and up to which it is unclear
_MANY_COMMON = 0.2
_MANY_LINKS = 0.4


@dataclass
class Block:
    """A run of text with what the rules need to know of it."""

    section: int  # number of the article it stands in, or 0
    aside: bool  # in a menu, footer, form or the like
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order; unclosed and misplaced tags are allowed."""
    opened: list[tuple[str, bool, int]] = []  # each open element, whether it is aside, and its article
    open_names: Counter[str] = Counter()
    blocks, articles, silent, in_link, at = [Block(0, False)], 0, None, False, 0
    for tag in _MARKUP.finditer(page):
        if silent:
            # Only its own end tag ends a silent element: its content may look like tags.
            if not (tag["close"] and tag["name"].lower() == silent):
                continue
            silent, at = None, tag.end()
            continue
        if tag.start() > at:
            blocks[-1].parts.append(page[at:tag.start()])
            if in_link:
                blocks[-1].linked.append(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                in_link = not tag["close"]
            elif name == "br":
                blocks[-1].parts.append(" ")
            continue
        if tag["close"]:
            while open_names[name]:
                ended = opened.pop()[0]
                open_names[ended] -= 1
                if ended == name:
                    break
        elif name in _SILENT:
            silent = name
        elif name not in _VOID:
            if name == "p" and opened and opened[-1][0] == "p":
                opened.pop()  # a paragraph ends where the next one starts
                open_names["p"] -= 1
            aside, section = opened[-1][1:] if opened else (False, 0)
            if name in _MAIN and not aside and not section:
                articles += 1
                section = articles
            # An article's own header holds its title.
            aside = aside or name in _ASIDE or name == "header" and not section or _named_aside(name, tag["rest"])
            opened.append((name, aside, section))
            open_names[name] += 1
        aside, section = opened[-1][1:] if opened else (False, 0)
        in_link = False
        blocks.append(Block(section, aside))
    if not silent and at < len(page):
        blocks[-1].parts.append(page[at:])
    return [b for b in blocks if b.parts]


def _named_aside(name: str, attributes: str) -> bool:
    if name in ("html", "body") or name in _MAIN or "=" not in attributes and "hidden" not in attributes:
        return False
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        value, attribute = "".join(values).lower(), attribute.lower()
        if attribute == "hidden" or attribute == "aria-hidden" and value == "true":
            return True
        if attribute != "aria-hidden" and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def _judge(block: Block, text: str) -> bool | None:
    """Whether a block is main text, as far as it shows by itself."""
    if block.aside:
        return False
    words = _WORD.findall(text.lower())
    links = len(" ".join(html.unescape("".join(block.linked)).split())) / len(text)
    if links > _MANY_LINKS:
        return False
    if len(words) <= _SHORT:
        return None
    common = sum(w in _COMMON for w in words) / len(words)
    if common >= _MANY_COMMON and len(words) >= _LONG:
        return True
    # Tables, code and lists of names have few common words, in articles too.
    return None if block.section or common >= _MANY_COMMON / 2 else False


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block."""
    blocks = [(b, t) for b in page_blocks(page or "") if (t := b.text())]
    verdicts = [_judge(b, t) for b, t in blocks]
    # The nearest judged block on each side, and how far it is; menus are no neighbours of an article.
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        seen: dict[int, tuple[int, bool]] = {}
        for i in order:
            section = blocks[i][0].section
            if verdicts[i] is None:
                if section in seen:
                    place, verdict = seen[section]
                    nearest[i].append((abs(i - place), verdict))
            elif not (section and blocks[i][0].aside):
                seen[section] = i, verdicts[i]
    kept = []
    for (block, text), verdict, near in zip(blocks, verdicts, nearest):
        if verdict is None:
            # Of two neighbours equally near, main text wins; without any, the article does.
            verdict = min(near, key=lambda x: (x[0], not x[1]))[1] if near else block.section > 0
        if verdict:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, url, text, n_chars)`` for every row of ``pages``: the main text of its whole html.

    Character references are decoded, white space within a block is one space,
    and blocks are joined by line breaks.  Null html, and pages without main
    text, give an empty text.  Repeated rows and keys each give a row; an empty
    table gives an empty result; other columns are not read.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    found = pages.select(F.col(key), "url", extract(F.col(html)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
