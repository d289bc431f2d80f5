"""Fuzzy matching of benchmark items against a corpus, using pigeonhole filtering and Myers' edit distance algorithm.

An item that allows k edits is split into k + 1 segments, at least one of which must match exactly. A single
Aho-Corasick pass finds the segments, and the bit-parallel algorithm of Myers (1999) computes the edit distance
around each hit. Texts and items are normalized first: they are lowercased, and each run of non-alphanumeric
characters is collapsed to a single space.

Segments are about `1 / error_rate` characters long. With many thousands of items, short segments produce
false-positive candidates almost everywhere, so lower the rate for a large benchmark.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.steps import settle
from tickwright.llm.texts import (
    TEXT_INDEX,
    Columns,
    TextNormalizer,
    map_texts,
    row_key,
    filter_by_text,
)
from tickwright.plans.joins import lookup_join

# The benchmark is broadcast in blocks of about this many bytes, and the corpus is scanned once per block.
BLOCK_BYTES = 2**22

# Unicode character name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `distance` wherever a substring of a text is within an item's edit budget.

    `docs` has `doc_id` and `text`, and `items` has `item_id` and `text`. The budget is `error_rate` times the
    item's normalized length, rounded down, and `distance` is the minimum number of character edits. To avoid false
    positives, items shorter than `min_chars` after normalization must match exactly and on word boundaries. In
    scripts without spaces, a word may end at any letter. Null texts and texts with no alphanumeric characters never
    match. Items are deduplicated by text, keeping the smallest id. Duplicate documents produce duplicate matches.
    """
    return _find_matches(
        docs.select("doc_id", "text"), items, error_rate, min_chars, block_bytes
    )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the closest item's `item_id` and `distance` per document.

    See `find_benchmark_matches` for options and edge cases. Distance ties are broken by the smallest item id.
    """
    matches = _find_matches(docs.select(row_key(), "text"), items, **options).distinct()
    match_summary = matches.groupBy("row_key").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    return lookup_join(
        docs.select(row_key()), settle(match_summary), ["row_key"], "left"
    ).select(
        "row_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that match no item, preserving all columns. Texts are not shuffled."""
    for matcher in _iter_matchers(items, error_rate, min_chars, block_bytes):
        docs = filter_by_text(docs, matcher.is_clean)
    return docs


def _find_matches(
    texts: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, distance int"
    matchers = _iter_matchers(items, error_rate, min_chars, block_bytes)
    return reduce(
        DataFrame.union,
        (map_texts(texts, matcher.match_all, schema) for matcher in matchers),
    )


def _iter_matchers(
    items: DataFrame, error_rate: float, min_chars: int, block_bytes: int
) -> Iterator["_Matcher"]:
    """Yield a matcher for each block of items. Only one block is held in driver memory at a time."""
    if not 0 <= error_rate < 0.5:
        raise ValueError("The error rate must be at least 0 and below 0.5.")
    unique_items = (
        items.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    unique_items = settle(unique_items).rows
    num_blocks = max(
        1,
        math.ceil(
            (unique_items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0)
            / block_bytes
        ),
    )
    for block_index in range(num_blocks):
        block = unique_items.filter(
            F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block_index
        )
        block = (
            block.select("item_id", F.col("text").cast("binary")).toArrow().to_pydict()
        )
        broadcast_items = items.sparkSession.sparkContext.broadcast(
            list(zip(block["item_id"], block["text"]))
        )
        yield _Matcher(broadcast_items, error_rate, min_chars)


class _FuzzyMatchItem:
    """A normalized benchmark item and its edit budget."""

    def __init__(self, item_id: object, text: str, error_rate: float):
        self.item_id = item_id
        self.text = text
        self.budget = int(len(text) * error_rate)
        self._crumbs = _split_evenly(text, 2 * self.budget + 1)

    def closest(self, text: str, starts: set[int]) -> int | None:
        """Return the minimum edit distance around the candidate start offsets, or None if none matches."""
        windows = {
            text[max(0, start - self.budget) : start + len(self.text) + self.budget]
            for start in starts
        }
        return min(
            (
                distance
                for distance in map(self.distance, windows)
                if distance is not None
            ),
            default=None,
        )

    def distance(self, window: str) -> int | None:
        """Return the edit distance to the closest substring of `window`, or None if it exceeds the budget."""
        if self.text in window:
            return 0
        # Each edit breaks at most one segment, so this cheap prefilter rejects nearly all false positives.
        if (
            sum(map(window.__contains__, self._crumbs))
            < len(self._crumbs) - self.budget
        ):
            return None
        distance = substring_distance(self.text, window)
        return distance if distance <= self.budget else None


class _ExactMatchItem(_FuzzyMatchItem):
    """A benchmark item that must match exactly and on word boundaries."""

    def __init__(self, item_id: object, text: str):
        super().__init__(item_id, text, error_rate=0)

    def closest(self, text: str, starts: set[int]) -> int | None:
        return (
            0
            if any(
                _is_word_boundary(text, start)
                and _is_word_boundary(text, start + len(self.text))
                for start in starts
            )
            else None
        )


class _Matcher:
    """Matches texts against one block of items. The automaton is built lazily in the task that first uses it."""

    def __init__(self, items: Broadcast, error_rate: float, min_chars: int):
        self._items = items
        self._error_rate = error_rate
        self._min_chars = min_chars
        self._folding = TextNormalizer(str.isalnum)
        self._pieces: ahocorasick.Automaton | None = None

    def match_all(self, texts: list[bytes]) -> Columns:
        rows = [
            (index, *match)
            for index, text in enumerate(texts)
            for match in self.matches(text)
        ]
        return {
            name: [row[col_index] for row in rows]
            for col_index, name in enumerate((TEXT_INDEX, "item_id", "distance"))
        }

    def is_clean(self, text: bytes) -> bool:
        return next(self.matches(text), None) is None

    def matches(self, raw_text: bytes) -> Iterator[tuple[object, int]]:
        """Yield the id and edit distance of each item found in the text."""
        if self._pieces is None:
            self._pieces = self._automaton()
        text = self._folding.string(raw_text)
        starts_by_item = defaultdict(set)
        for end_index, postings in self._pieces.iter(text) if len(self._pieces) else ():
            for item, segment_end in postings:
                starts_by_item[item].add(end_index + 1 - segment_end)
        for item, starts in starts_by_item.items():
            if (distance := item.closest(text, starts)) is not None:
                yield item.item_id, distance

    def _automaton(self) -> ahocorasick.Automaton:
        postings_by_segment = defaultdict(list)
        for item_id, raw_text in self._items.value:
            if text := self._folding.string(raw_text):
                is_short = len(text) < self._min_chars
                segment_end = 0
                item = (
                    _ExactMatchItem(item_id, text)
                    if is_short
                    else _FuzzyMatchItem(item_id, text, self._error_rate)
                )
                for segment in _split_evenly(text, item.budget + 1):
                    postings_by_segment[segment].append(
                        (item, segment_end := segment_end + len(segment))
                    )
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton


def _is_word_boundary(text: str, offset: int) -> bool:
    """Return whether a word can start or end at `offset` in the normalized text."""
    if offset in (0, len(text)):
        return True
    return any(
        char == " " or unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
        for char in text[offset - 1 : offset + 1]
    )


def _split_evenly(text: str, num_parts: int) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // num_parts for i in range(num_parts + 1)
        )
    ]


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    One column of the distance matrix is stored as bit vectors of its positive and negative vertical deltas.
    Python integers have arbitrary precision, so long patterns do not need to be split into blocks.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for index, char in enumerate(pattern):
        char_masks[char] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vertical_pos, vertical_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        min_distance = min(min_distance, distance)
        horizontal_pos <<= 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos & full_mask
    return min_distance
