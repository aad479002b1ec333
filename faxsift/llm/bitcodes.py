"""Compact byte encodings of integer arrays, as whole-array numpy steps."""

from __future__ import annotations

import numpy as np


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value, lowest bit first, without gaps."""
    if not width or not len(values):
        return b""
    octets = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :(width + 7) // 8]
    bits = np.unpackbits(octets, axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """The ``count`` values that ``pack_bits`` wrote with ``width`` bits each."""
    padded = bytes(data) + bytes(9)
    bits = np.arange(count) * width
    first, skip = bits >> 3, (bits & 7).astype(np.uint64)
    # Eight bytes from any byte on, as one integer.
    values = np.ndarray(len(padded) - 8, "<u8", padded, strides=(1,))[first] >> skip
    if width > 57:
        values |= np.frombuffer(padded, np.uint8)[first + 8].astype(np.uint64) << np.uint64(1) << (np.uint64(63) - skip)
    return values & np.uint64((1 << width) - 1)


def golomb_width(universe_bits: int, count: int) -> int:
    """Remainder width that suits ``count`` sorted values spread over ``2**universe_bits``."""
    return max(0, universe_bits - max(1, count).bit_length())


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct values as Golomb codes of their gaps (divisor ``2**width``).

    The quotients come first, each as that many zero bits and a one, then the
    remainders at a fixed width.
    """
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    return np.packbits(unary, bitorder="little").tobytes() + pack_bits(gaps, width)


def golomb_decode(data: bytes, width: int, count: int) -> np.ndarray:
    """The ``count`` sorted values that ``golomb_encode`` wrote."""
    tail = (count * width + 7) // 8
    unary = np.unpackbits(np.frombuffer(data, np.uint8, len(data) - tail), bitorder="little")
    quotients = np.diff(np.flatnonzero(unary), prepend=-1).astype(np.uint64) - np.uint64(1)
    return np.cumsum((quotients << np.uint64(width)) + unpack_bits(data[len(data) - tail:], width, count), dtype=np.uint64)
