"""CRC-32C (Castagnoli) of many byte strings at once, with numpy.

Records are cut into blocks that advance side by side, two bytes a step; the blocks of a
record are then folded with a table that appends a block of zeros.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
_POLYNOMIAL = 0x82F63B78


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


_ONE = _byte_table()
_PAIR = np.arange(65536, dtype=np.uint32)
for _ in range(2):
    _PAIR = _ONE[_PAIR & 255] ^ (_PAIR >> 8)


def _zeros_table(count: int) -> np.ndarray:
    """For each byte of a state, what it becomes after ``count`` zero bytes."""
    state = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])).astype(np.uint32)
    for _ in range(count):
        state = _ONE[state & 255] ^ (state >> 8)
    return state


_SHIFT = _zeros_table(BLOCK)


def crc32c(records: list[bytes]) -> np.ndarray:
    """The checksum of each record; each must have four bytes at least."""
    if not records:
        return np.zeros(0, np.uint32)
    lengths = np.array([len(r) for r in records])
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    # Zeros in front of a record leave the empty state as it is.
    data = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    starts = ends * BLOCK - lengths
    for start, record in zip(starts.tolist(), records, strict=True):
        data[start:start + len(record)] = np.frombuffer(record, np.uint8)
    data[starts[:, None] + np.arange(4)] ^= 255
    words = np.ascontiguousarray(data.view("<u2").reshape(-1, BLOCK // 2).T)
    state = np.zeros(words.shape[1], np.uint32)
    for word in words:
        state = _PAIR[(state ^ word) & 0xFFFF] ^ (state >> 16)
    total = np.zeros(len(records), np.uint32)
    first = ends - blocks
    for i in range(int(blocks.max())):
        on = np.flatnonzero(blocks > i)
        t = total[on]
        moved = _SHIFT[0][t & 255] ^ _SHIFT[1][(t >> 8) & 255] ^ _SHIFT[2][(t >> 16) & 255] ^ _SHIFT[3][t >> 24]
        total[on] = moved ^ state[first[on] + i]
    return total ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """The rotated form that record files store, so that a checksum of data that holds
    checksums stays sound."""
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
