"""Encode texts with a byte-level BPE tokenizer, reusing chunks that texts share.

A rolling hash over the characters chooses where to cut, so equal
passages give equal chunks wherever they stand.  Every distinct chunk is
encoded once per worker.  A cut may fall inside a word and change its
tokens, so the words around each join are encoded again, over a growing
stretch, until the new tokens agree with those of both chunks at its
ends.  The joined tokens equal those of the whole text.  A text in which
they never agree is encoded whole, and one without words to part it stays
one chunk.

A NULL text counts as empty and has no tokens.  Repeated rows are
encoded one by one.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestats.llm.common import with_fields

#: How byte-level BPE parts a text before it merges.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that stand for a marker in the text, and their ids.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Characters that the rolling hash looks at, a power of 2.
HASH_WIDTH = 8
#: One cut in about so many characters.
CHUNK_CHARS = 512
#: A join is encoded again over at most so many words on each side of the one that was cut.
REACH = 3
#: Characters of chunks that a worker remembers before it starts anew.
REMEMBERED_CHARS = 16_000_000
#: Texts of one batch that a worker returns.
TEXTS_AT_ONCE = 64

#: White space beyond ASCII; a boundary never follows it.
WIDE_SPACES = np.array([0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

#: White space that is encoded as one piece, since the pattern can't take a run of any length.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def word_boundaries(chars: np.ndarray) -> np.ndarray:
    """Positions where a space or line break follows a visible character.

    Byte-level BPE starts a new token there whatever stands around it.
    """
    gaps = np.flatnonzero((chars[1:] == 0x20) | (chars[1:] == 0x0A))
    before = chars[gaps]
    visible = before > 0x20
    wide = np.flatnonzero(before > 0x7F)
    visible[wide] = ~np.isin(before[wide], WIDE_SPACES)
    return gaps[visible] + 1


def hash_cuts(chars: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last ``HASH_WIDTH`` characters asks for a cut."""
    rolled, width = chars, 1
    while width < HASH_WIDTH:
        rolled = rolled[:-width] * np.uint32(0x9E3779B1) + (rolled[width:] ^ (rolled[width:] >> np.uint32(15)))
        width *= 2
    return np.flatnonzero(rolled < 2**32 // CHUNK_CHARS) + HASH_WIDTH


def chunk_cuts(chars: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """The hash cuts with enough words since the one before, so that the stretches around two joins never meet."""
    cuts = hash_cuts(chars) if len(chars) > HASH_WIDTH else np.zeros(0, np.int64)
    return cuts[np.diff(np.searchsorted(boundaries, cuts), prepend=0) >= 2 * REACH + 3]


class Chunk(NamedTuple):
    """Tokens, and the bytes before each of them and after the last."""

    ids: np.ndarray
    places: np.ndarray


class ChunkEncoder:
    """A tokenizer that remembers the tokens of the chunks it has met.

    ``ranks`` is the path of a vocabulary file with one base64 token and
    its rank per line.
    """

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coding = tiktoken.Encoding(
            "ranks", pat_str=WORD_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)
        self.sizes = np.zeros(self.coding.n_vocab, np.int64)
        for token, rank in (merges | {t.encode(): n for t, n in SPECIAL_TOKENS.items()}).items():
            self.sizes[rank] = len(token)
        self.known: dict[str, Chunk] = {}
        self.room = REMEMBERED_CHARS

    def _pieces(self, chunk: str) -> Iterator[np.ndarray]:
        """The tokens of a chunk, long white space apart; its last character belongs to what follows."""
        at = 0
        for gap in LONG_GAP.finditer(chunk):
            end = gap.end() - (gap.end() < len(chunk))
            yield self.coding.encode_to_numpy(chunk[at:gap.start()], allowed_special="all").astype(np.int32)
            yield np.array(self.coding._encode_single_piece(chunk[gap.start():end]), np.int32)
            at = end
        yield self.coding.encode_to_numpy(chunk[at:], allowed_special="all").astype(np.int32)

    def _chunk(self, text: str) -> Chunk:
        found = self.known.get(text)
        if found is None:
            ids = np.concatenate(list(self._pieces(text)))
            found = self.known[text] = Chunk(ids, np.concatenate([[0], np.cumsum(self.sizes[ids])]))
            self.room -= len(text)
        return found

    def _join(self, text: str, boundaries: list[int], cut: int, left: Chunk, right: Chunk) -> tuple[int, np.ndarray, int] | None:
        """How many tokens of ``left`` stay, the tokens around the cut, and the first token of ``right`` that stays."""
        word = bisect_left(boundaries, cut)
        for reach in range(1, REACH + 1):
            start = boundaries[word - 1 - reach]
            end = boundaries[word + reach] if word + reach < len(boundaries) else len(text)
            again = self._chunk(text[start:end]).ids
            before = left.places[-1] - len(text[start:cut].encode())
            after = len(text[cut:end].encode())
            stay, go_on = left.places.searchsorted(before), right.places.searchsorted(after)
            agrees = left.places[stay] == before and left.ids[stay] == again[0]
            if agrees and (end == len(text) or (right.places[go_on] == after and right.ids[go_on - 1] == again[-1])):
                return stay, again, go_on
        return None

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        if not text:
            return np.zeros(0, np.int32)
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED_CHARS
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        boundaries = word_boundaries(chars)
        cuts, boundaries = chunk_cuts(chars, boundaries).tolist(), boundaries.tolist()
        chunks = [self._chunk(text[a:b]) for a, b in pairwise([0, *cuts, len(text)]) if a < b]
        parts, first = [], 0
        for cut, left, right in zip(cuts, chunks, chunks[1:], strict=False):
            join = self._join(text, boundaries, cut, left, right)
            if join is None:
                return self._chunk(text).ids
            parts += [left.ids[first:join[0]], join[1]]
            first = join[2]
        return np.concatenate([*parts, chunks[-1].ids[first:]])

    def decode(self, ids: list[int]) -> str:
        return self.coding.decode(ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each whole text.

    ``ranks`` is the path of a vocabulary file that every executor has.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_parts(batches):
            rows = [_encoder(ranks).encode(t or "") for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, with_fields(docs.select("doc_id"), "ids array<int>"))


def decode_texts(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with ``text``, decoded from ``ids``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_parts(batches):
            texts = pa.array([_encoder(ranks).decode(ids) for ids in part.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "text"])

    return tokens.mapInArrow(decoded, with_fields(tokens, "text string"))


def token_digest(decoded: DataFrame) -> DataFrame:
    """Token counts and digests of the output of :func:`decode_texts`."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
