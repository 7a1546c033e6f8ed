"""Per-line counts and features of whole texts, shared by the two line models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .textarrays import (
    SPACED_WORD,
    SpanHashes,
    TextBlock,
    byte_class,
    covered,
    first_of_equal,
    mix,
    repeated,
    shingles,
    word_spans,
)

REPEAT_WINDOW = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = {
    "symbol": _SYMBOL,
    "bar": byte_class((0x7C, 0x7C)),
    "shout": byte_class((0x21, 0x21)),
    "upper": byte_class((0x41, 0x5A)),
    "lower": byte_class((0x61, 0x7A), (0x80, 0xFF)),
    "digit": byte_class((0x30, 0x39)),
    "stop": byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)),
}
_FIRST_BYTE = ~byte_class((0x80, 0xBF))

FEATURES = [
    "bias", "symbols", "bars", "shouts", "capitals", "digits", "stops",
    "echo", "repeats", "copied_line", "long_words", "short_line",
]


@dataclass
class LineTable:
    """Lines with at least one word, in text order; text ``i`` has ``bounds[i]:bounds[i+1]``."""

    bounds: np.ndarray
    chars: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def line_table(block: TextBlock) -> LineTable:
    """Lines, their features, and per-text counts of one block of texts.

    ``counts`` has, per text: words, code points in words, symbols, lines that
    equal an earlier line, and words inside repeated windows of eight words.
    Texts without words have no lines and zero counts.
    """
    data, bounds = block.data, block.bounds
    texts = len(block)
    start, end, cuts = word_spans(block, SPACED_WORD)
    hashes = SpanHashes(data)
    words = hashes.of(start, end)
    text_of_word = np.repeat(np.arange(texts), np.diff(cuts))

    # Windows are keyed by text, so that only repeats inside one text count.
    windows = shingles(words, REPEAT_WINDOW)
    whole = text_of_word[: len(windows)] == text_of_word[len(words) - len(windows) :]
    again = np.zeros(len(windows), bool)
    keys = windows[whole] ^ mix(text_of_word[: len(windows)][whole].astype(np.uint64))
    again[whole] = repeated(keys)
    in_repeat = covered(again, REPEAT_WINDOW, len(words)) if len(windows) else np.zeros(len(words), bool)

    line_start = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    word_cuts = np.searchsorted(start, np.append(line_start, len(data)))
    has_word = np.diff(word_cuts) > 0
    line_start, line_end = line_start[has_word], line_end[has_word]
    word_cuts = np.append(word_cuts[:-1][has_word], len(words))
    text_of_line = text_of_word[word_cuts[:-1]]
    body_end = line_end - (data[line_end - 1] == 10)
    line_keys = hashes.of(line_start, body_end) ^ mix(text_of_line.astype(np.uint64))
    copied = ~first_of_equal(line_keys)

    per_line = {}
    if len(line_start):
        edges = np.stack([line_start, line_end], 1).ravel()
        padded = np.append(data, np.uint8(0))
        for name, table in _CLASSES.items():
            per_line[name] = np.add.reduceat(table[padded].view(np.uint8), edges, dtype=np.int64)[::2]
    else:
        per_line = {name: np.zeros(0, np.int64) for name in _CLASSES}
    echo = np.zeros(len(words), bool)
    echo[1:] = words[1:] == words[:-1]
    n_words = np.diff(word_cuts)
    n_chars = np.maximum(line_end - line_start, 1)
    letters = np.maximum(per_line["upper"] + per_line["lower"], 1)

    features = np.empty((len(line_start), len(FEATURES)), np.float32)
    features[:, 0] = 1
    features[:, 1] = np.minimum(8 * per_line["symbol"] / n_chars, 1)
    features[:, 2] = np.minimum(4 * per_line["bar"] / n_words, 1)
    features[:, 3] = np.minimum(2 * per_line["shout"] / n_words, 1)
    features[:, 4] = per_line["upper"] / letters
    features[:, 5] = np.minimum(4 * per_line["digit"] / n_chars, 1)
    features[:, 6] = np.minimum(4 * per_line["stop"] / n_words, 1)
    features[:, 7] = _sums(echo, word_cuts) / n_words
    features[:, 8] = _sums(in_repeat, word_cuts) / n_words
    features[:, 9] = copied
    features[:, 10] = np.minimum((line_end - line_start) / n_words / 20, 1)
    features[:, 11] = 1 / (1 + n_words / 4)

    line_cuts = np.searchsorted(text_of_line, np.arange(texts + 1))
    in_words = np.zeros(len(words) + 1, np.int64)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_FIRST_BYTE[data], out=points[1:])
    np.cumsum(points[end] - points[start], out=in_words[1:])
    counts = {
        "n_words": np.diff(cuts),
        "word_chars": in_words[cuts[1:]] - in_words[cuts[:-1]],
        "n_symbols": _sums(_SYMBOL[data], bounds),
        "n_dup_lines": _sums(copied, line_cuts),
        "n_repeat_words": _sums(in_repeat, cuts),
    }
    return LineTable(line_cuts, (line_end - line_start).astype(np.float64), features, counts)


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and after it.

    The outermost lines of a text see zeros there, which their bias entry marks.
    """
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    before[filled] = 0
    after[np.append(filled[1:], len(features))[: len(filled)] - 1] = 0
    return np.concatenate([features, before, after], axis=1)
