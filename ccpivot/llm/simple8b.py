"""Simple-8b: integers packed into 64-bit words whose top four bits tell how many each holds.

Values are coded in blocks of ``BLOCK``, and no word crosses a block, so blocks
are packed and unpacked side by side.  A value of 60 bits or more takes two
words: an escape with its high half, then one with its low half.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Values in a word and bits of each, by selector.
PACKINGS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3),
            (30, 2), (60, 1)]
ESCAPE_HIGH, ESCAPE_LOW = 14, 15
_COUNT = np.array([*(c for c, _ in PACKINGS), 1, 0])
_MOST = PACKINGS[-1][0]
_LOW_HALF = np.uint64(0xFFFFFFFF)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` (unsigned) and the offset of each block's first word, with their total at the end."""
    n = len(values)
    blocks = -(-n // BLOCK)
    grid = np.zeros((blocks, BLOCK + _MOST), np.uint64)  # zeros past a block's end fill its last word
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:n] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)

    # The packing that takes most values from each position: wider windows hold narrower values.
    # Rounding to a float may add a bit to a wide value, which costs room but loses nothing.
    width = np.frexp(grid.astype(np.float64))[1].astype(np.uint8)
    choice = np.full((blocks, BLOCK), ESCAPE_HIGH, np.uint8)
    widest = np.zeros((blocks, BLOCK), np.uint8)
    by_count = {count: (selector, bits) for selector, (count, bits) in enumerate(PACKINGS)}
    for count in range(1, _MOST + 1):
        np.maximum(widest, width[:, count - 1 : count - 1 + BLOCK], out=widest)
        if count in by_count:
            selector, bits = by_count[count]
            fits = widest <= bits
            if not fits.any():
                break
            choice[fits] = selector

    size = np.full(blocks, BLOCK)
    size[-1:] = n - (blocks - 1) * BLOCK
    words, used = np.zeros((blocks, 2 * BLOCK), np.uint64), np.zeros(blocks, np.int64)
    at, open_ = np.zeros(blocks, np.int64), np.arange(blocks)
    while len(open_):
        selectors = choice[open_, at[open_]]
        for selector in np.unique(selectors):
            of = open_[selectors == selector]
            if selector == ESCAPE_HIGH:
                value = grid[of, at[of]]
                words[of, used[of]] = np.uint64(ESCAPE_HIGH << 60) | (value >> np.uint64(32))
                words[of, used[of] + 1] = np.uint64(ESCAPE_LOW << 60) | (value & _LOW_HALF)
                used[of] += 1
                continue
            count, bits = PACKINGS[selector]
            word = np.full(len(of), int(selector) << 60, np.uint64)
            for k in range(count):
                word |= grid[of, at[of] + k] << np.uint64(k * bits)
            words[of, used[of]] = word
        used[open_] += 1
        at[open_] += _COUNT[selectors]
        open_ = open_[at[open_] < size[open_]]
    filled = np.arange(words.shape[1]) < used[:, None]
    return words[filled], np.concatenate(([0], np.cumsum(used)))


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode` packed."""
    blocks = len(offsets) - 1
    out = np.zeros((blocks, BLOCK + _MOST), np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(_COUNT[selectors])))
    block = np.repeat(np.arange(blocks), np.diff(offsets))
    at = before[:-1] - before[offsets[:-1]][block] + block * out.shape[1]
    flat = out.reshape(-1)
    for selector in np.unique(selectors):
        of = np.flatnonzero(selectors == selector)
        if selector == ESCAPE_HIGH:
            flat[at[of]] = (words[of] << np.uint64(32)) | (words[of + 1] & _LOW_HALF)
        elif selector != ESCAPE_LOW:
            count, bits = PACKINGS[selector]
            for k in range(count):
                flat[at[of] + k] = (words[of] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out[:, :BLOCK].reshape(-1)[:n]
