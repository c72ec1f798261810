"""Texts of an Arrow column as flat numpy arrays of bytes, words and windows.

Working on one long array for many texts keeps the per-text cost of Python
away.  All hashes are 64-bit and depend on the content alone, so they can be
compared between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, n), np.uint64)
        steps[:, 0] = 1
        steps[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[0, :n], _powers[1, :n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any slice follows; one longer than ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``[start, end)``, equal for equal content at any place."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of every slice of ``length`` values."""
    n = len(sums) - length
    return mix((sums[length:] - sums[:-length]) * powers(len(sums))[1][:n]) if n > 0 else np.zeros(0, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts and the last one ends."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def groups(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of texts of about ``size`` bytes; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_spans(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-zero symbols; no run crosses a bound."""
    inside = np.zeros(len(symbols) + 2, bool)
    inside[1:-1] = symbols != 0
    before, after = inside[:-2].copy(), inside[2:].copy()
    inner = bounds[bounds < len(symbols)]
    before[inner] = False
    after[inner[inner > 0] - 1] = False
    inside = inside[1:-1]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def byte_symbols(separators: bytes, fold_case: bool) -> np.ndarray:
    """A symbol for each byte value: zero for separators, the same for A-Z as for a-z if folded."""
    symbols = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        symbols[65:91] = symbols[97:123]
    symbols[np.frombuffer(separators, np.uint8)] = 0
    return symbols


#: Words as they stand, split at white space.
EXACT_WORDS = byte_symbols(WHITESPACE, fold_case=False)
#: Words without regard to case and ASCII punctuation.
PLAIN_WORDS = byte_symbols(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def hashed_words(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray,
                 piece: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's first word with the total at the end.

    A long text is cut between words, so that only its words' hashes are held whole.
    """
    start, end = int(offsets[0]), int(offsets[-1])
    hashes, firsts = [], []
    while start < end:
        stop = min(end, start + piece)
        values = symbols[data[start:stop]]
        while stop < end and values[-1] != 0:
            gaps = np.flatnonzero(values == 0)
            if len(gaps):
                values = values[:gaps[-1] + 1]
                stop = start + len(values)
            else:
                stop = min(end, stop + piece)
                values = symbols[data[start:stop]]
        first, last = word_spans(values, np.unique(np.clip(offsets - start, 0, len(values))))
        hashes.append(slice_hashes(prefix_sums(values), first, last))
        firsts.append(first + start)
        start = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every stretch of ``width`` values, the place of its first smallest one."""
    best, at, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] < best[:-step]
        best = np.where(later, best[step:], best[:-step])
        at = np.where(later, at[step:], at[:-step])
        span += step
    return at


def anchored_runs(grams: np.ndarray, bounds: np.ndarray, gram: int,
                  window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share an anchor: first window, number of windows, anchor.

    A window's anchor is the gram of lowest hash in it, the first of equals.
    Equal windows have equal anchors at the same place, wherever they stand.
    ``bounds`` are the texts' ends in ``grams``' positions; no window crosses one.
    """
    none = np.zeros(0, np.int64)
    if len(grams) < window - gram + 1:
        return none, none, none
    anchors = leftmost_minima(grams, window - gram + 1)
    fits = np.zeros(len(anchors) + 1, np.int32)
    lengths = np.diff(bounds) - window + 1
    starts = bounds[:-1][lengths > 0]
    np.add.at(fits, starts, 1)
    np.add.at(fits, starts + lengths[lengths > 0], -1)
    places = np.flatnonzero(np.cumsum(fits[:-1]))
    if not len(places):
        return none, none, none
    anchors = anchors[places]
    new = np.ones(len(places), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (places[1:] != places[:-1] + 1)
    new[np.searchsorted(places, starts)] = True
    first = np.flatnonzero(new)
    return places[first], np.diff(np.append(first, len(places))), anchors[first].astype(np.int64)
