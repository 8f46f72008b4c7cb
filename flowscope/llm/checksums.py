"""Masked CRC-32C checksums of many byte strings at once, in numpy.

A checksum is linear in its input, so strings are cut into strips that are worked on side by side.
Each strip's result is then moved on by the bytes that follow it, and the strips of a string are
combined. Zeros before a string change nothing, so the first strip is filled up with them.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = np.uint32(0x82F63B78)
STRIP = 256
"""Bytes of a strip: a power of two."""


def _table() -> np.ndarray:
    """What each value of the lowest 16 bits becomes after two more bytes."""
    values = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        values = (values >> 1) ^ (values & 1) * POLYNOMIAL
    return values


TABLE = _table()


def moved(values: np.ndarray, images: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by the images of the 32 single bits, to each value."""
    found = np.zeros_like(values)
    for bit, image in enumerate(images):
        found ^= (values >> np.uint32(bit) & 1) * image
    return found


def _strip_map() -> np.ndarray:
    """The linear map of a strip of zeros."""
    ones = np.uint32(1) << np.arange(32, dtype=np.uint32)
    images = TABLE[ones & 0xFFFF] ^ (ones >> 16)
    for _ in range(STRIP.bit_length() - 2):
        images = moved(images, images)
    return images


STRIP_MAP = _strip_map()


def _opening() -> bytes:
    """Four bytes that set the register to all ones, with which a checksum begins."""
    value = 0xFFFFFFFF
    high = {int(v) >> 16: i for i, v in enumerate(TABLE)}
    for _ in range(2):
        low = high[value >> 16]
        value = ((value ^ int(TABLE[low])) << 16 | low) & 0xFFFFFFFF
    return value.to_bytes(4, "little")


OPENING = _opening()


def masked_checksums(strings: list[bytes]) -> np.ndarray:
    """The CRC-32C of each string, rotated right by 15 bits and offset, as record files store it."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + len(OPENING)
    strips = -(-sizes // STRIP)
    fill = bytes(STRIP)
    data = b"".join(part for s, n in zip(strings, (strips * STRIP - sizes).tolist(), strict=True) for part in (fill[:n], OPENING, s))
    state = np.zeros(strips.sum(), np.uint32)
    for words in np.ascontiguousarray(np.frombuffer(data, "<u2").reshape(-1, STRIP // 2).T):
        state ^= words
        state = TABLE[state & 0xFFFF] ^ (state >> 16)
    ends = np.cumsum(strips)
    following = np.repeat(ends, strips) - np.arange(len(state)) - 1
    images = STRIP_MAP
    while following.any():
        odd = np.flatnonzero(following & 1)
        state[odd] = moved(state[odd], images)
        following >>= 1
        images = moved(images, images)
    found = ~np.bitwise_xor.reduceat(state, ends - strips) if strings else state
    return (found >> 15 | found << 17) + np.uint32(0xA282EAD8)
