"""CRC-32 of many spans of one byte array at once.

A CRC is linear: each byte contributes a value that depends only on the byte and its distance from the span's end, and
the span's length adds a constant. Contributions come from a table and are joined by exclusive or. Spans longer than the
table are cut into blocks from their end, and the checksum of the blocks so far is carried over each next block.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Bytes of a block, and so distances from the end that the table covers.
BLOCK = 64


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contribution of a byte (column) by its distance from the end (row); register after n bytes of zero, by n."""
    zeros = [zlib.crc32(bytes(n)) for n in range(BLOCK + 1)]
    by_distance = [[zlib.crc32(bytes([byte]) + bytes(n)) ^ zeros[n + 1] for byte in range(256)] for n in range(BLOCK)]
    return np.array(by_distance, dtype=np.uint32), np.array(zeros, dtype=np.uint32) ^ np.uint32(0xFFFFFFFF)


CONTRIBUTION, AFTER_ZEROS = _tables()


def _carried(register: np.ndarray) -> np.ndarray:
    """The registers after a further block of zeros: their four bytes count like the first four bytes of the block."""
    parts = [CONTRIBUTION[BLOCK - 1 - n, (register >> np.uint32(8 * n)) & np.uint32(0xFF)] for n in range(4)]
    return np.bitwise_xor.reduce(parts)


def span_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start : start + length]`` for each span; spans may overlap, and none is empty."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    blocks = (lengths + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    head = lengths - (blocks - 1) * BLOCK
    sizes = np.full(int(blocks.sum()), BLOCK, dtype=np.int64)
    sizes[first] = head

    begins = np.cumsum(sizes) - sizes
    of_span = begins[first]
    at = np.arange(int(sizes.sum()), dtype=np.int64)
    distance = np.repeat(begins + sizes - 1, sizes) - at
    values = CONTRIBUTION[distance, data[at + np.repeat(starts - of_span, lengths)]]
    joined = np.bitwise_xor.reduceat(values, begins)

    register = AFTER_ZEROS[head] ^ joined[first]
    long = np.flatnonzero(blocks > 1)
    block = 1
    while len(long):
        register[long] = _carried(register[long]) ^ joined[first[long] + block]
        block += 1
        long = long[blocks[long] > block]
    return register ^ np.uint32(0xFFFFFFFF)
