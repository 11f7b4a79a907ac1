"""CRC-32C (Castagnoli) of many byte strings at once, and the mask used for checksums stored beside data."""

from __future__ import annotations

import numpy as np

#: Reversed polynomial of CRC-32C, and the constant that masks a stored checksum.
POLYNOMIAL, MASK_DELTA = 0x82F63B78, 0xA282EAD8
#: Bytes that one lane runs through.
BLOCK = 256


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Effect of two bytes on an empty register, and of BLOCK zero bytes on each byte of a register."""
    pair = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        pair = (pair >> 1) ^ np.where(pair & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    skip = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(BLOCK // 2):
        skip = (skip >> 16) ^ pair[skip & 0xFFFF]
    return pair, skip


_PAIR, _SKIP = _tables()


def crc32c(texts: list[bytes]) -> np.ndarray:
    """Checksums of byte strings of four bytes or more.

    Zeros in front leave an empty register as it is, so each string is padded there to whole blocks. All
    blocks run side by side; their registers are then joined string by string.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks) * BLOCK
    data = np.zeros(int(ends[-1]) if len(texts) else 0, np.uint8)
    place = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
    data[place] = np.frombuffer(b"".join(texts), np.uint8)
    start = ends - sizes
    data[start[:, None] + np.arange(4)] ^= 0xFF  # the register starts with all bits set
    lanes = np.ascontiguousarray(data.view("<u2").reshape(-1, BLOCK // 2).T)
    part = np.zeros(lanes.shape[1], np.uint32)
    for pair in lanes:
        part = (part >> 16) ^ _PAIR[(part ^ pair) & 0xFFFF]
    register, first = np.zeros(len(texts), np.uint32), np.cumsum(blocks) - blocks
    for step in range(int(blocks.max(initial=0))):
        live = np.flatnonzero(blocks > step)
        old = register[live]
        moved = _SKIP[0, old & 0xFF] ^ _SKIP[1, (old >> 8) & 0xFF] ^ _SKIP[2, (old >> 16) & 0xFF] ^ _SKIP[3, old >> 24]
        register[live] = moved ^ part[first[live] + step]
    return ~register


def masked_crc32c(texts: list[bytes]) -> np.ndarray:
    """Checksums turned by 15 bits and shifted by a constant, as stored next to the data they cover."""
    found = crc32c(texts)
    return ((found >> 15) | (found << 17)) + np.uint32(MASK_DELTA)
