"""Batched CRC-32C (Castagnoli) checksums; the standard library only provides CRC-32.

CRCs are linear, so the blocks of all messages are checksummed together with vectorised NumPy
operations, and each message's block CRCs are then combined.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
BLOCK_BYTES = 256

_ALL_ONES = 0xFFFFFFFF


def crc32c(messages: Sequence[bytes]) -> list[int]:
    """Return the CRC-32C of each message. Messages must be at least four bytes long."""
    word_table, (block_low, block_high) = _tables()
    # Leading zeros don't change a zero register; inverting four bytes emulates the initial value.
    padded, block_ends = bytearray(), []
    for message in messages:
        padded += bytes(-len(message) % BLOCK_BYTES)
        padded += (int.from_bytes(message[:4]) ^ _ALL_ONES).to_bytes(4)
        padded += message[4:]
        block_ends.append(len(padded) // BLOCK_BYTES)
    blocks = np.frombuffer(padded, "<u4").reshape(-1, BLOCK_BYTES // 4)
    registers = np.zeros(len(blocks), np.uint32)
    for words in np.ascontiguousarray(blocks.T):
        registers = _advance_crc(registers ^ words, word_table)

    block_crcs, checksums = registers.tolist(), []
    for start, end in zip([0, *block_ends], block_ends):
        register = 0
        for block_crc in block_crcs[start:end]:
            register = (
                block_low[register & 0xFFFF] ^ block_high[register >> 16] ^ block_crc
            )
        checksums.append(register ^ _ALL_ONES)
    return checksums


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Return masked (rotated and offset) CRCs, which stay robust for data with embedded CRCs."""
    return [
        ((crc >> 15 | crc << 17) + MASK_DELTA) & _ALL_ONES for crc in crc32c(messages)
    ]


@cache
def _tables() -> tuple[np.ndarray, list[list[int]]]:
    """Build lookup tables that advance each register half by one word or one block of zeros."""
    halves = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    word_table = block_table = halves
    for _ in range(32):
        word_table = word_table >> 1 ^ (word_table & 1) * np.uint32(POLYNOMIAL)
    for _ in range(BLOCK_BYTES // 4):
        block_table = _advance_crc(block_table, word_table)
    return word_table, block_table.tolist()


def _advance_crc(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][registers & 0xFFFF] ^ table[1][registers >> 16]
