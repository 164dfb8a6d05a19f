"""Texts of an Arrow batch as one flat byte array, with vectorised words and hashes.

Every job that looks at words or byte windows works on these arrays inside its
tasks, so no Python object is made per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Word separators: space and the ASCII controls tab to carriage return.
SEPARATORS = (0x20, *range(0x09, 0x0E))
# Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits can be used (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n."""
    size = max(SLICE_BYTES + 1, 1 << int(n).bit_length())
    return _powers(size, _BASE), _powers(size, _BASE_INVERSE)


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and the offsets of each; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text at most."""
    for batch in batches:
        _, offsets = flat_text(batch.column(column))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


@lru_cache(maxsize=1)
def _mark_codes() -> np.ndarray:
    """Which code points are punctuation or symbols; those from 0x20000 on never are."""
    return np.array([unicodedata.category(chr(c))[0] in "PS" for c in range(0x20000)])


def marks(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a punctuation mark or symbol."""
    codes = _mark_codes()
    out = np.concatenate([codes[:128], np.zeros(128, bool)])[data]
    wide = np.flatnonzero(data >= 0xC0)
    for width, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        at = wide[(data[wide] >= low) & (data[wide] < high)]
        code = data[at].astype(np.int64) - low
        for k in range(1, width):
            code = code << 6 | data[at + k] & 0x3F
        at = at[codes[np.minimum(code, len(codes) - 1)]]
        for k in range(width):
            out[at + k] = True
    return out


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash sums; ``span_hash`` reads the hash of any span from them."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, equal for equal bytes anywhere."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """Words of a batch of texts: byte spans, hashes, and the first word of each text.

    ``first`` has one entry more than there are texts, so the words of text i
    are ``first[i]:first[i + 1]``. A-Z count as a-z unless ``fold`` is off.
    """

    def __init__(self, texts: pa.Array, fold: bool = True):
        data, self.text_offsets = flat_text(texts)
        self.data = _LOWER[data] if fold else data
        inside = _IS_WORD[self.data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = self.text_offsets[:-1]
        before[cuts[cuts < len(data)]] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        cuts = self.text_offsets[1:]
        after[cuts[cuts > 0] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)

    def trim_marks(self) -> None:
        """Cut marks off both ends of each word; words of nothing but marks are left out."""
        mark = marks(self.data)
        solid = np.concatenate([[-1], np.flatnonzero(~mark), [len(mark)]])
        at = np.flatnonzero(mark[self.starts])
        self.starts[at] = solid[np.searchsorted(solid, self.starts[at])]
        at = np.flatnonzero(mark[self.ends - 1])
        self.ends[at] = solid[np.searchsorted(solid, self.ends[at]) - 1] + 1
        keep = self.starts < self.ends
        self.starts, self.ends = self.starts[keep], self.ends[keep]
        self.first = np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        return span_hash(prefix_hashes(self.data), self.starts, self.ends)

    def texts(self, index: np.ndarray) -> list[str]:
        """The chosen words as strings."""
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[index].tolist(), self.ends[index].tolist())]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their offsets.

    A text with fewer words than ``size`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes = words.hashes()
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), n)
    begin = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(n, out=begin[1:])
    at = words.first[owner] + np.arange(len(owner)) - begin[owner]
    width = np.minimum(counts, size)[owner]
    out = np.zeros(len(owner), np.uint64)
    for k in range(size):
        live = k < width
        value = hashes[np.where(live, at + k, 0)] if len(hashes) else hashes
        out = np.where(live, mix(out + value + np.uint64(k + 1)), out)
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    out, owner = out[keep], owner[keep]
    return out, np.searchsorted(owner, np.arange(len(counts) + 1))
