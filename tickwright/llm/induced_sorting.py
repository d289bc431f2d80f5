"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), for one shard within a task.

A suffix is S-type if it is smaller than the next suffix, and L-type if it is larger. An S-type suffix that follows
an L-type suffix is a leftmost S-type (LMS) suffix. Once those are sorted, two linear scans sort all the others.
"""

import numpy as np

from tickwright.llm.texts import run_starts

_EMPTY = -1

# A scan processes consecutive filled slots as one vectorized batch. Below the minimum size, a plain loop is faster.
_MIN_BATCH_SIZE = 48
_MAX_BATCH_SIZE = 2**15


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offset of every suffix, in lexicographic order of the suffixes."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:] if data else np.empty(0, np.int32)


def permuted_lcp(data: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and its predecessor in `suffixes`.

    If both suffixes are preceded by the same byte, the value is the previous position's value minus one. Only the
    remaining, irreducible values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    preceding_bytes = np.append(np.int16(-1), np.frombuffer(data, np.uint8)).take(
        suffixes
    )
    ranks = run_starts(preceding_bytes)[1:]
    current = suffixes.take(ranks)
    previous = suffixes.take(ranks - 1)
    match_ends = np.arange(size, dtype=np.int32)
    match_ends[current] += np.minimum(
        _common_prefix_lengths(data, current, previous),
        size - np.maximum(current, previous),
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's common prefix length, comparing eight bytes at a time. It may overrun the end of `data`."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    while len(pending):
        difference = words[left] ^ words[right]
        lengths[pending] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        )
        still_matching = np.flatnonzero(
            (difference == 0) & (np.maximum(left, right) + 8 < len(data))
        )
        pending = pending[still_matching]
        left = left[still_matching] + 8
        right = right[still_matching] + 8
    return lengths


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    lms = np.flatnonzero(is_s_type[1:] > is_s_type[:-1]).astype(np.int32) + 1
    sorter = _InducedSorter(text, is_s_type)
    lms_indices = np.full(len(text), _EMPTY, np.int32)
    lms_indices[lms] = np.arange(len(lms))
    # Inducing from the LMS suffixes in any order sorts them by LMS substring (up to the next LMS position).
    order = lms_indices.take(sorter.induce(lms[_stable_argsort(text[lms])]))
    order = order[order != _EMPTY]
    reduced_text = _rank_lms_substrings(text, lms, order)
    if reduced_text[order[-1]] + 1 < len(lms):
        order = _sort_suffixes(reduced_text)
    return sorter.induce(lms[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. All suffixes in a run of equal symbols share the type of the last."""
    starts = run_starts(text)
    symbols = text.take(starts)
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order. Equal substrings share a rank."""
    starts = lms[order]
    lengths = np.diff(lms, append=len(text) - 1)[order]
    differs = np.append(False, lengths[1:] != lengths[:-1])
    pending, offset = np.flatnonzero(~differs)[1:], 0
    while len(pending):
        equal = text.take(starts.take(pending) + offset) == text.take(
            starts.take(pending - 1) + offset
        )
        differs[pending[~equal]] = True
        pending = pending[equal & (lengths.take(pending) > offset)]
        offset = offset + 1
    ranks = np.cumsum(differs)
    reduced_text = np.empty(len(lms), np.min_scalar_type(ranks[-1] + 1))
    reduced_text[order] = ranks
    return reduced_text


class _InducedSorter:
    """Sorts a text's suffixes into one bucket per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        self._alphabet = int(text.max()) + 1
        sizes = np.bincount(text * np.intp(2) + is_s_type, minlength=2 * self._alphabet)
        self._l_sizes = sizes[0::2]
        self._s_sizes = sizes[1::2]
        # For each suffix, the bucket of the preceding suffix if it has the type being induced, otherwise zero.
        # The S scan runs from the largest suffix down, so its bucket numbering is reversed.
        no_target = text.dtype.type(0)
        self._l_targets = np.append(no_target, text[:-1] * ~is_s_type[:-1])
        self._s_targets = np.append(
            no_target, (self._alphabet - 1 - text[:-1]) * is_s_type[:-1]
        )

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Return all suffixes in the order induced by the given order of the LMS suffixes."""
        lms_sizes = np.bincount(self._text.take(lms), minlength=self._alphabet)
        slots, is_seed = _induce_from_seeds(
            lms, lms_sizes, self._l_sizes, self._l_targets
        )
        l_suffixes = slots[~is_seed]
        # The zero sentinel is the smallest suffix. It is never induced, so its bucket is excluded from the scan.
        slots, _ = _induce_from_seeds(
            l_suffixes[::-1],
            self._l_sizes[:0:-1],
            self._s_sizes[:0:-1],
            self._s_targets,
        )
        return np.append(np.int32(len(self._text) - 1), slots[::-1])


def _induce_from_seeds(
    seeds: np.ndarray,
    seed_sizes: np.ndarray,
    free_sizes: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill the free slots at the bucket heads from the seeds at their tails. Return all slots and a seed mask.

    For each suffix scanned, the preceding suffix is inserted at its own bucket's head, always ahead of the cursor.
    """
    sizes = np.column_stack([free_sizes, seed_sizes]).ravel()
    is_seed = np.repeat(np.tile([False, True], len(free_sizes)), sizes)
    heads = (np.cumsum(sizes) - sizes)[0::2].copy()
    slots = np.full(len(is_seed), _EMPTY, np.int32)
    slots[is_seed] = seeds
    slots_view = memoryview(slots)
    heads_view = memoryview(heads)
    targets_view = memoryview(targets)
    cursor, num_filled = 0, 0
    while cursor < len(slots):
        lookahead = slots[cursor : cursor + min(4 * num_filled + 1024, _MAX_BATCH_SIZE)]
        num_filled = int(lookahead.argmin())
        if lookahead[num_filled] != _EMPTY:
            num_filled = len(lookahead)
        if num_filled >= _MIN_BATCH_SIZE:
            _place_in_buckets(lookahead[:num_filled], slots, heads, targets)
            cursor += num_filled
            continue
        for suffix in slots_view[cursor : cursor + _MIN_BATCH_SIZE]:
            if bucket := targets_view[suffix]:
                slots_view[heads_view[bucket]] = suffix - 1
                heads_view[bucket] += 1
        cursor += _MIN_BATCH_SIZE
    return slots, is_seed


def _place_in_buckets(
    suffixes: np.ndarray, slots: np.ndarray, heads: np.ndarray, targets: np.ndarray
) -> None:
    buckets = targets.take(suffixes)
    order = _stable_argsort(buckets)[len(buckets) - np.count_nonzero(buckets) :]
    buckets = buckets.take(order)
    starts = run_starts(buckets)
    unique_buckets = buckets.take(starts)
    counts = np.append(starts, len(buckets))[1:] - starts
    slots[
        (heads.take(unique_buckets) - starts).repeat(counts) + np.arange(len(order))
    ] = (suffixes.take(order) - 1)
    heads[unique_buckets] += counts


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort `symbols`.

    NumPy uses radix sort for narrow keys. Wider keys sort fastest with their index packed into the low bits.
    """
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )
