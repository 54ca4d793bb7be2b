"""Hashing the words of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

SPACES = b"\t\n\v\f\r "
BLOCK = 1 << 18  # bytes hashed at a time; a longer word makes a block of its own

_BASE = 0x9E3779B97F4A7C15 | 5
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, as a hash function's last step."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended when needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def row(base: int) -> np.ndarray:
                steps = np.full(n, base % 2**64, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self.up, self.down = row(_BASE), row(pow(_BASE, -1, 2**64))
        return self.up, self.down


_POWERS = _Powers()


def _hashes(data: bytes, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first positions of the words in ``data``, which ends with a separator."""
    codes = np.frombuffer(data, np.uint8)
    gap = separator[codes]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    ends = np.flatnonzero(gap & np.concatenate(([False], ~gap[:-1])))
    up, down = _POWERS.upto(len(codes))
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(_VALUES[codes] * up[: len(codes)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(texts: list[bytes], separators: bytes = SPACES
                ) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin and end.

    A word is a run of bytes that are not in ``separators``. The second result has one more
    entry than there are texts; text i owns hashes[offsets[i]:offsets[i + 1]].
    """
    separator = np.zeros(256, bool)
    separator[list(separators)] = True
    end = separators[:1]
    parts, counts = [], np.zeros(len(texts) + 1, np.int64)
    held, owners, size = [], [], 0

    def flush() -> None:
        nonlocal size
        if held:
            found, first = _hashes(b"".join(held), separator)
            parts.append(found)
            bounds = np.cumsum([len(x) for x in held])
            np.add.at(counts, np.array(owners) + 1,
                      np.diff(np.searchsorted(first, np.concatenate(([0], bounds)))))
            held.clear()
            owners.clear()
            size = 0

    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = at + BLOCK
            while cut < len(text) and text[cut] not in separators:
                cut += 1
            held.append(text[at:cut] + end)
            owners.append(i)
            size += cut - at
            at = cut
            if size >= BLOCK:
                flush()
    flush()
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.cumsum(counts)
