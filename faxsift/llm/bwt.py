"""Burrows-Wheeler transforms of small groups of texts, merged to find what they share.

A shard is a group of texts, each closed by an end mark. Its transform lists,
for all its suffixes in sorted order, the symbol before each. Stable sorting
of those symbols leads from every suffix to the one that starts a symbol
later, so the transforms alone are enough to compare suffixes of different
shards.

Merging starts with an interleave of the shards' sorted lists by their first
few symbols and refines it: the order by twice as many symbols follows from
the present order of the suffixes that start further on. Blocks of suffixes
that are still equal share a prefix of the length reached; blocks of one
suffix are settled and left alone. No suffixes are sorted again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Symbols are byte values plus one; zero is the end mark. Seven fit into one integer.
SYMBOL_BITS, PACKED = 9, 7


@dataclass
class Transform:
    """The symbols before each sorted suffix, and where each whole text stands among the suffixes."""

    symbols: np.ndarray
    whole: np.ndarray


def _packed(first: np.ndarray, later) -> np.ndarray:
    """The first seven symbols of each suffix as one integer; ``later(x, k)`` takes x from k symbols on."""
    two = first << SYMBOL_BITS | later(first, 1)
    four = two << 2 * SYMBOL_BITS | later(two, 2)
    return (four << 2 * SYMBOL_BITS | later(two, 4)) << SYMBOL_BITS | later(first, 6)


def _blocks(ranked: np.ndarray) -> np.ndarray:
    """For sorted keys, the position at which each one's run of equal keys starts."""
    head = np.r_[True, ranked[1:] != ranked[:-1]]
    return np.maximum.accumulate(np.where(head, np.arange(len(ranked)), 0))


def _refine(order: np.ndarray, block: np.ndarray, open_places: np.ndarray, later_block: np.ndarray) -> np.ndarray:
    """Order the open places of each block by the blocks further on; returns the places that stay open.

    ``block`` gives each suffix the first place of its block in ``order``. Both change in place.
    """
    suffixes = order[open_places]
    key = block[suffixes] * len(order) + later_block
    by_key = np.argsort(key, kind="stable")
    order[open_places] = suffixes = suffixes[by_key]
    runs = _blocks(key[by_key])
    block[suffixes] = open_places[runs]
    alone = np.bincount(runs, minlength=len(runs))[runs] == 1
    return open_places[~alone]


def _first_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by packed symbols, each suffix's block, and the places in blocks of several."""
    order = np.argsort(words, kind="stable")
    runs = _blocks(words[order])
    block = np.empty(len(order), np.int64)
    block[order] = runs
    return order, block, np.flatnonzero(np.bincount(runs, minlength=len(runs))[runs] > 1)


def transform(texts: list[bytes]) -> Transform:
    """The transform of one shard."""
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths) - 1
    symbols = np.ones(lengths.sum(), np.int64)
    symbols[ends] = 0
    symbols[symbols == 1] += np.frombuffer(b"".join(texts), np.uint8)
    end = np.repeat(ends, lengths)
    place = np.arange(len(symbols))
    order, block, unsettled = _first_order(_packed(symbols, lambda x, k: x[np.minimum(place + k, end)]))
    depth = PACKED
    while True:
        # Suffixes that are equal up to the end mark stay in the order of their texts.
        unsettled = unsettled[end[order[unsettled]] - order[unsettled] >= depth]
        if not len(unsettled):
            break
        later = np.minimum(order[unsettled] + depth, end[order[unsettled]])
        unsettled = _refine(order, block, unsettled, block[later])
        depth *= 2
    rank = np.empty(len(order), np.int64)
    rank[order] = place
    return Transform(symbols[order - 1].astype(np.uint16), rank[ends - lengths + 1])


def next_suffixes(shard: Transform) -> np.ndarray:
    """From each suffix to the one that starts a symbol later; end marks lead to themselves."""
    following = np.argsort(shard.symbols, kind="stable")
    following[:len(shard.whole)] = np.arange(len(shard.whole))
    return following


def merge(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(next suffix, block, whole texts) over the suffixes of all shards.

    Suffixes are numbered shard by shard. Two of them are in one block exactly
    when their first ``depth`` symbols are equal.
    """
    offsets = np.cumsum([0] + [len(s.symbols) for s in shards])
    step = {1: np.concatenate([next_suffixes(s) + at for s, at in zip(shards, offsets)]).astype(np.int32)}
    while 2 * max(step) <= depth:
        step[2 * max(step)] = step[max(step)][step[max(step)]]

    def later(suffixes: np.ndarray, k: int) -> np.ndarray:
        for size, following in step.items():
            if k & size:
                suffixes = following[suffixes]
        return suffixes

    everything = np.arange(offsets[-1], dtype=np.int32)
    first = np.concatenate([np.sort(s.symbols) for s in shards]).astype(np.int64)
    order, block, unsettled = _first_order(_packed(first, lambda x, k: x[later(everything, k)]))
    reached = PACKED
    while reached < depth and len(unsettled):
        more = min(reached, depth - reached)
        unsettled = _refine(order, block, unsettled, block[later(order[unsettled], more)])
        reached += more
    return step[1], block, np.concatenate([s.whole + at for s, at in zip(shards, offsets)])


def repeated_starts(shards: list[list[bytes]], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, in the order given, where a string of ``length`` bytes starts that starts elsewhere too.

    ``copies`` says how many times each text occurs. Texts are at least ``length`` bytes long.
    """
    following, block, suffix = merge([transform(texts) for texts in shards], length)
    starts = np.array([len(t) - length + 1 for texts in shards for t in texts])
    by_starts = np.argsort(-starts, kind="stable")
    suffix, starts_left = suffix[by_starts], -starts[by_starts]
    found = np.empty((starts.max(), len(starts)), np.int32)
    for at in range(len(found)):
        live = np.searchsorted(starts_left, -at)
        found[at, :live] = block[suffix[:live]]
        suffix = following[suffix[:live]]
    inside = np.arange(len(found))[:, None] < starts[by_starts]
    times = np.bincount(found[inside], np.broadcast_to(copies[by_starts], found.shape)[inside])
    column = np.argsort(by_starts)
    return [np.flatnonzero(times[found[:n, c]] > 1) for n, c in zip(starts, column)]
