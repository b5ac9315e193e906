"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at its block tags. The first pass judges each block
alone by link density, length and the share of function words; short and
unclear blocks stay undecided. In the second pass these take the label of the
nearest decided blocks, and where both sides differ, of the side in the same
container. Menus, footers, forms, adverts, notices and comments are known by
their tags and class names.

Defined cases: NULL html counts as empty; a page without any good block gives
the empty text; unclosed tags end with the element around them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are as with his they at be this have from or had by but what all were "
    "we when your can there an which their if will each about how up out them then she many some so these would "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat "
    "dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis "
    "le la les de des du et un une en est que qui dans pour pas au sur ne se ce il elle avec par plus son sont aux "
    "el los las y del que en un una por con no es se su para al lo como más pero sus le ya o este sí porque".split()
)
# Elements whose text is never shown.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas textarea select option".split())
# Elements that hold no article text.
ASIDE = frozenset("nav footer aside form button menu dialog".split())
BLOCKS = frozenset(
    "p div section article main header footer nav aside form ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address hr body html details summary fieldset menu dialog".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class names and ids that mark boilerplate.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|"
    r"menu|nav\w*|breadcrumbs?|footer|comments?|replies|disqus|share|social|related|popup|modal|login|signup)(?:$|[\s_-])"
)
TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
LETTERS = re.compile(r"[^\W\d_]+")

MAX_LINK_DENSITY = 0.5
LONG_CHARS = 140
SHORT_CHARS = 60
MIN_STOP_SHARE = 0.2


@dataclass
class Block:
    text: str
    link_chars: int
    aside: bool
    article: bool
    heading: bool


def blocks_of(source: str) -> list[Block]:
    """The page's blocks of text in order."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool]] = []  # element, inside boilerplate, inside an article
    parts: list[str] = []
    links = link_chars = at = 0
    heading = False

    def close() -> None:
        nonlocal link_chars, heading
        text = " ".join("".join(parts).split())
        if text:
            _, aside, article = stack[-1] if stack else ("", False, False)
            blocks.append(Block(text, link_chars, aside, article, heading))
        parts.clear()
        link_chars, heading = 0, False

    def add(raw: str) -> None:
        nonlocal link_chars
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            link_chars += len(text) if links else 0

    while found := TAG.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN:
            if not found[1] and not found[0].endswith("/>"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                # An unclosed head goes on to the body; other hidden elements to the end.
                rest = re.compile(r"<body\b", re.I).search(source, at) if name == "head" and not end else None
                at = end.end() if end else rest.start() if rest else len(source)
            continue
        if name == "a":
            links = 0 if found[1] else 1
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        links = 0
        if found[1]:
            if any(name == element for element, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if stack and stack[-1][0] == "p":
                stack.pop()  # a block ends an open paragraph
            _, aside, article = stack[-1] if stack else ("", False, False)
            marked = any(MARKED.search(m[1].strip("\"'")) for m in NAMED.finditer(found[3]))
            aside = aside or name in ASIDE or (marked and name not in ("body", "html")) or (name == "header" and not article)
            stack.append((name, aside, article or name in ("article", "main")))
            heading = name[0] == "h" and name[1:].isdigit()
    add(source[at:])
    close()
    return blocks


def first_label(block: Block) -> bool | None:
    """True for main text, False for boilerplate, None where the block alone does not tell."""
    if block.aside or block.link_chars > MAX_LINK_DENSITY * len(block.text):
        return False
    words = LETTERS.findall(block.text.lower())
    stop_share = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if len(block.text) >= LONG_CHARS and stop_share >= MIN_STOP_SHARE:
        return True
    if len(block.text) >= SHORT_CHARS and stop_share >= 1.5 * MIN_STOP_SHARE:
        return True
    return None


def labels(blocks: list[Block]) -> list[bool]:
    """Both passes."""
    first = [first_label(b) for b in blocks]

    def nearest(order: range) -> list[int | None]:
        last, found = None, [None] * len(blocks)
        for i in order:
            found[i] = last
            if first[i] is not None:
                last = i
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    result = []
    for i, (block, label) in enumerate(zip(blocks, first)):
        if label is None:
            sides = [j for j in (before[i], after[i]) if j is not None]
            # Boilerplate known by its container says nothing about text outside of it.
            alike = [j for j in sides if blocks[j].aside == block.aside and blocks[j].article == block.article]
            votes = {first[j] for j in alike}
            label = votes.pop() if len(votes) == 1 else block.article or (True in votes and block.heading)
        result.append(label)
    return result


def main_text(source: str) -> str:
    """The page's main text, one line for each block."""
    blocks = blocks_of(source)
    return "\n".join(b.text for b, good in zip(blocks, labels(blocks)) if good)


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source or "") for source in batch.column(2).to_pylist()]
            chars = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), chars], ["id", "url", "text", "n_chars"]
            )

    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in read.schema}
    return read.mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars bigint")
