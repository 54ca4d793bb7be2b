"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.features import mixed

WORDS = 5
_STEP, _NONE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray,
                   size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin and end.

    Takes the words of ``features.word_hashes``. A text with fewer words has one shingle,
    its whole sequence; a text without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(runs)), runs)
    start = offsets[text] + np.arange(ends[-1]) - ends[text]
    room = offsets[text + 1] - start
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    total = np.zeros(len(start), np.uint64)
    for j in range(size):
        total = total * _STEP + np.where(j < room, padded[start + j], _NONE)
    return mixed(total), ends
