"""Extract the main text of web pages with a recurrent block labeller.

A page is read as a sequence of text blocks.  A bidirectional LSTM sees
each block's tag path and hashed words in the context of the whole page
and decides whether the block belongs to the article.  The labeller is
fitted on a bounded sample of pages whose markup names its parts; parts
that the sample lacks are added from its own paragraphs.  In some of
these pages the names around the article are hidden, so that articles are
also found by their words and their place.

A NULL or empty page has no text.  Broken markup is read as far as it
goes.  Repeated rows give repeated results.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.llm import lstm
from drivestats.llm.common import with_fields

#: The labeller is fitted on at most so many pages, chosen by hash.
SAMPLE_PAGES = 300
#: Pages it learns from, counting those made from the sample.
TRAINING_PAGES = 900
#: Hash slots for names on a path that are not listed below, and for words.
OTHER_SLOTS, WORD_SLOTS = 32, 16
HIDDEN = 12
PASSES = 12
#: Blocks that are labelled at a time, counting the padding of short pages; a longer page goes alone.
BLOCKS_AT_ONCE = 8192
MAIN_FROM = 0.5

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN_TAGS = frozenset("script style noscript template title head svg textarea select button iframe object".split())
#: Markup that names the article, and markup that names what stands around it.
ARTICLE_NAMES = frozenset("article main content post entry story".split())
AROUND_NAMES = frozenset(
    "nav menu header footer aside sidebar notice cookie banner ad ads advert advertisement promo sponsored form "
    "comment comments reply related share social breadcrumb newsletter subscribe login popup modal".split())
#: Listed names have a slot each.
NAME_SLOTS = {name: slot for slot, name in enumerate(sorted(BLOCK_TAGS | ARTICLE_NAMES | AROUND_NAMES))}
PATH_SLOTS = len(NAME_SLOTS) + OTHER_SLOTS


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


class BlockReader(HTMLParser):
    """Collects the text blocks of a page with the names on their paths."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = 0
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(tuple(name for _, names in self.open for name in names), text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag == "body" or tag in BLOCK_TAGS) and any(t == "head" for t, _ in self.open):
            self._close("head")  # its end tag may be left out
        if tag in BLOCK_TAGS:
            self.end_block()
            if any(t == "p" for t, _ in self.open):
                self._close("p")
            if tag == "li" and self.open and self.open[-1][0] == "li":
                self._close("li")
        elif tag == "br":
            self.parts.append(" ")
        if tag not in EMPTY_TAGS:
            named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
            self.open.append((tag, (tag, *re.findall(r"[a-z]+", named.lower()))))
            self.hidden += tag in UNSEEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            self._close(tag)

    def _close(self, tag: str) -> None:
        while self.open:
            last, _ = self.open.pop()
            self.hidden -= last in UNSEEN_TAGS
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(maxsize=200_000)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode()) % slots


@lru_cache(maxsize=20_000)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({NAME_SLOTS.get(name, len(NAME_SLOTS) + _slot(name, OTHER_SLOTS)) for name in path})


def block_vector(block: Block) -> np.ndarray:
    """Names on the path, hashed words by share, and the length."""
    vector = np.zeros(PATH_SLOTS + WORD_SLOTS + 1)
    vector[list(_path_slots(block.path))] = 1
    words = block.text.split()
    slots = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS)
    vector[PATH_SLOTS:-1] = slots / len(words)
    vector[-1] = np.log1p(len(words)) / 5
    return vector


def _padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages), default=0)
    x = np.zeros((steps, len(pages), PATH_SLOTS + WORD_SLOTS + 1))
    mask = np.zeros((steps, len(pages)))
    for row, blocks in enumerate(pages):
        for step, block in enumerate(blocks):
            x[step, row], mask[step, row] = block_vector(block), 1
    return x, mask


def named_main(path: tuple[str, ...]) -> bool:
    """Whether the markup itself says that a block belongs to the article."""
    inside = max((i for i, name in enumerate(path) if name in ARTICLE_NAMES), default=-1)
    around = {name for name in path[inside + 1:] if name in AROUND_NAMES}
    return inside >= 0 and not around and not {"comment", "comments", "sidebar", "aside"} & set(path)


def _with_more_parts(blocks: list[Block], random: np.random.Generator) -> list[Block]:
    """The page with further parts around and inside its article, made from its own paragraphs."""
    texts = [b.text for b in blocks]
    names = sorted(AROUND_NAMES)
    article = [i for i, b in enumerate(blocks) if named_main(b.path)]
    out = list(blocks)
    for name in random.choice(names, random.integers(2, 9), replace=False).tolist():
        tag = name if name in BLOCK_TAGS else ("div", "section", "aside")[random.integers(3)]
        inner = ("p", "li", "div")[random.integers(3)]
        inside = article and random.random() < 0.4
        path = ("html", "body", *(("article",) if inside else ()), tag, *((name,) if tag != name else ()), inner)
        at = article[random.integers(len(article))] if inside else (0, len(out))[random.integers(2)]
        out[at:at] = [Block(path, texts[random.integers(len(texts))]) for _ in range(random.integers(1, 5))]
    if random.random() < 0.5:
        other = sorted(ARTICLE_NAMES)[random.integers(len(ARTICLE_NAMES))]
        swap = (other,) if other in BLOCK_TAGS else (("div", "section")[random.integers(2)], other)
        out = [Block(tuple(n for p in b.path for n in (swap if p == "article" else (p,))), b.text) for b in out]
    return out


def _labelled(blocks: list[Block]) -> tuple[list[Block], list[bool]]:
    return blocks, [named_main(b.path) for b in blocks]


def _without_names(page: tuple[list[Block], list[bool]], random: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The page with its article in plain markup, or under a name that says nothing."""
    blocks, labels = page
    tag = ("div", "div", "section")[random.integers(3)]
    plain = (tag,) if random.random() < 0.3 else (tag, f"x{random.integers(1000)}")

    def hidden(path: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(n for name in path for n in (plain if name in ARTICLE_NAMES else (name,)))

    return [Block(hidden(b.path), b.text) for b in blocks], labels


def fit_labeller(pages: list[str | None]) -> lstm.Weights:
    random = np.random.default_rng(0)
    known = [blocks for blocks in map(page_blocks, pages) if blocks]
    more = [_labelled(_with_more_parts(b, random)) for b in known for _ in range(TRAINING_PAGES // len(known) - 1)]
    more[::2] = [_without_names(page, random) for page in more[::2]]
    read = sorted([*map(_labelled, known), *more], key=lambda page: len(page[0]))
    batches = []
    for start in range(0, len(read), 32):
        part = read[start:start + 32]
        x, mask = _padded([blocks for blocks, _ in part])
        labels = np.zeros_like(mask)
        for row, (blocks, main) in enumerate(part):
            labels[:len(blocks), row] = main
        batches.append((x, mask, labels))
    random.shuffle(batches)
    return lstm.fit(batches, PATH_SLOTS + WORD_SLOTS + 1, HIDDEN, PASSES)


def main_texts(pages: list[str | None], weights: lstm.Weights) -> list[str]:
    """The blocks of each page that the labeller takes for the article, parted by blank lines."""
    read = [page_blocks(html) for html in pages]
    texts = [""] * len(read)
    order = sorted(range(len(read)), key=lambda i: len(read[i]), reverse=True)
    while order:
        pages_at_once = max(1, BLOCKS_AT_ONCE // max(len(read[order[0]]), 1))
        rows, order = order[:pages_at_once], order[pages_at_once:]
        found = lstm.chances(*_padded([read[i] for i in rows]), weights)
        for column, i in enumerate(rows):
            texts[i] = "\n\n".join(b.text for b, p in zip(read[i], found[:, column], strict=False) if p >= MAIN_FROM)
    return texts


def labeller_for(pages: DataFrame) -> lstm.Weights:
    """Fit on a sample of ``pages``, chosen by id, so that only the pages of the sample are moved."""
    order = F.xxhash64("page_id"), F.col("page_id")
    ids = [row["page_id"] for row in pages.select("page_id").orderBy(*order).limit(SAMPLE_PAGES).collect()]
    chosen = F.coalesce(F.col("page_id").isin([i for i in ids if i is not None]), F.lit(None in ids))
    rows = pages.select("page_id", "html").where(chosen).orderBy(*order, "html").limit(SAMPLE_PAGES).collect()
    return fit_labeller([row["html"] for row in sorted(rows, key=lambda r: (r["page_id"] is None, r["page_id"], r["html"] or ""))])


def extract_main_text(pages: DataFrame, weights: lstm.Weights) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = pa.array(main_texts(part.column("html").to_pylist(), weights), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, with_fields(pages.select("page_id", "url"), "text string"))
