"""Hashed character n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHARS_PER_STEP = 500_000
STEP = np.uint32(0x01000193)
MIX = np.uint32(0x9E3779B1)


def text_blocks(texts: Iterator[str], gap: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Code points of some texts at a time: (points, start of each text, number of texts).

    ``gap`` zeros stand before each text, so that no n-gram of up to ``gap`` + 1
    characters reaches into the text before.
    """
    pad = "\0" * gap
    held, size = [], 0

    def block():
        starts = np.cumsum([0] + [len(t) for t in held[:-1]])
        return np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32), starts, len(held)

    for text in texts:
        held.append(pad + text)
        size += len(held[-1])
        if size >= CHARS_PER_STEP:
            yield block()
            held, size = [], 0
    if held:
        yield block()


def hashed_ngrams(points: np.ndarray, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram that ends at each position."""
    rolled = np.zeros(len(points), np.uint32)
    for n in range(1, max(orders) + 1):
        # The hash of n characters: the hash of the n - 1 before, and this one.
        before = np.zeros_like(rolled)
        before[1:] = rolled[:-1]
        rolled = (before ^ points) * STEP + np.uint32(n)
        if n in orders:
            mixed = rolled * MIX
            yield ((mixed ^ (mixed >> np.uint32(15))) * MIX) >> np.uint32(32 - bits)
