"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of characters other than the space and the ASCII control
blanks (tab to carriage return); only A-Z are lower-cased.  A text's shingles
are its distinct runs of ``width`` consecutive words; a text of fewer words
has its whole word sequence as the only shingle, and a text without words has
none.  Equal shingles have equal hashes; two different ones collide with a
chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the work arrays stay small.
BLOCK_BYTES = 1 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Shingle hashes of the texts of Arrow batches."""

    def __init__(self, width: int = 5):
        self.width = width
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def word_hashes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word of adjoining texts, and each text's first word number.

        ``bounds`` holds the texts' byte offsets in ``data``, with the end.
        """
        if len(data) >= len(self.up):
            self.up, self.down = (powers(b, 2 * len(data) + 1) for b in (BASE, BASE_INVERSE))
        blank = BLANK[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:-1] = blank[1:] | blank[:-1]
        edge[bounds] = True
        first = np.flatnonzero(~blank & edge[:-1])
        end = np.flatnonzero(~blank & edge[1:]) + 1
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((LOWER[data] + np.uint64(1)) * self.up[: len(data)], out=total[1:])
        return mixed((total[end] - total[first]) * self.down[first]), np.searchsorted(first, bounds)

    def block(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        words, first = self.word_hashes(data, bounds)
        k = self.width
        runs = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
        for i in range(k):
            runs = runs * np.uint64(BASE) + words[i : i + len(runs)]
        runs = mixed(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= k:
                own = np.sort(runs[a : b - k + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                one = np.array([b - a], dtype=np.uint64)
                for w in words[a:b]:
                    one = mixed(one * np.uint64(3) ^ w)
                yield one
            else:
                yield np.zeros(0, dtype=np.uint64)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text; null: none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, side="right")) - 1)
            yield from self.block(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            at = to
