"""Token ids of whole texts, each distinct word piece encoded once per task.

The tokenizer never merges across white space, nor between letters, single
digits and punctuation. Plain words are therefore cut at these places with array
operations and looked up; only pieces not seen before reach the tokenizer. Any
white-space-free stretch with characters outside the plain set goes to the full
tokenizer as a whole, so the ids are always those of the unsplit text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .textarrays import LOWER, SpanHashes, TextBlock, text_blocks, word_spans

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)

_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[0x27] = _OTHER  # an apostrophe can begin an English ending such as 's

# Byte-level models write each byte as one visible character: its own where it
# has one, else the next free character from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_AS_CHARACTER = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordPieceIds:
    """Ids of texts under one tokenizer, with a store of the pieces seen so far."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._index: dict[int, int] = {}
        self._flat = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _kinds(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Lower-cased bytes and the kind of each byte."""
        raw = block.data
        kind, data = _KIND[raw], LOWER[raw]
        # U+00C0 to U+00FF: two bytes, letters but for the signs 0x97 and 0xB7.
        lead = np.flatnonzero(raw[:-1] == 0xC3)
        lead = lead[~np.isin(raw[lead + 1], (0x97, 0xB7))]
        kind[lead] = kind[lead + 1] = _LETTER
        capital = lead[(raw[lead + 1] < 0x9F)] + 1
        data[capital] += 0x20
        # A special token's text starts with "<|"; the tokenizer has to see it.
        kind[np.flatnonzero((raw[:-1] == 0x3C) & (raw[1:] == 0x7C))] = _OTHER
        start, end, _ = word_spans(block, _KIND != _SPACE)
        odd = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(kind == _OTHER, out=odd[1:])
        whole = odd[end] > odd[start]
        for a, b in zip(start[whole].tolist(), end[whole].tolist()):
            kind[a:b], data[a:b] = _OTHER, raw[a:b]
        return data, kind

    def _encode(self, piece: bytes, kind: int) -> list[int]:
        if kind == _OTHER:
            return self._tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False).ids
        visible = piece.decode("ascii") if piece.isascii() else piece.decode("latin-1").translate(_AS_CHARACTER)
        return [token.id for token in self._model.tokenize(visible)]

    def of(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts, and where each text's ids begin."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        data, kind = self._kinds(block)
        joins = np.zeros(len(kind) + 1, bool)
        joins[1:-1] = (kind[1:] == kind[:-1]) & (kind[1:] != _DIGIT)
        joins[block.bounds] = False
        start = np.flatnonzero((kind != _SPACE) & ~joins[:-1])
        end = np.flatnonzero((kind != _SPACE) & ~joins[1:]) + 1
        keys, first, which = np.unique(
            SpanHashes(data).of(start, end) + (kind[start] == _OTHER), return_index=True, return_inverse=True
        )
        known = [self._index.get(key, -1) for key in keys.tolist()]
        fresh = [k for k, at in enumerate(known) if at < 0]
        if fresh:
            lengths, added, text, entries = [], [], data.tobytes(), len(self._starts) - 1
            at = first[fresh]
            spans = zip(fresh, keys[fresh].tolist(), start[at].tolist(), end[at].tolist(), kind[start[at]].tolist())
            for k, key, a, b, piece_kind in spans:
                ids = self._encode(text[a:b], piece_kind)
                known[k] = self._index[key] = entries + len(lengths)
                lengths.append(len(ids))
                added += ids
            self._flat = np.concatenate([self._flat, np.array(added, np.uint32)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        entry = np.array(known)[which]
        length = (self._starts[1:] - self._starts[:-1])[entry]
        total = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(self._starts[entry] - total[:-1], length) + np.arange(total[-1])
        return self._flat[source], total[np.searchsorted(start, block.bounds)]


def token_ids(texts: pa.Array, pieces: WordPieceIds) -> Iterator[np.ndarray]:
    """The ids of each text in turn; NULL and empty texts have none."""
    for block in text_blocks(texts, 4 << 20):
        ids, cuts = pieces.of(block)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield ids[a:b]
