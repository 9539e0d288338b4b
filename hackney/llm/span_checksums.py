"""CRC-32 of very many short byte spans at once.

The checksum of a span is the exclusive or of one contribution for each byte, which
depends only on the byte and on how many bytes follow it, and of a constant for the
span's length. Contributions are looked up in a table of positions. Spans longer than
the table are cut into blocks, whose values are folded in pairs.
"""

from __future__ import annotations

import zlib

import numpy as np

REACH_LOG2 = 6
REACH = 1 << REACH_LOG2
ONES = np.uint32(0xFFFFFFFF)

_BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _past_a_byte(values: np.ndarray) -> np.ndarray:
    """What the values become when one more zero byte follows."""
    return (values >> np.uint32(8)) ^ _BYTE[values & np.uint32(255)]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    positions, lengths = [_BYTE], [ONES]
    for _ in range(REACH):
        positions.append(_past_a_byte(positions[-1]))
        lengths.append(_past_a_byte(lengths[-1]))
    return np.array(positions[:REACH]).ravel(), np.array(lengths, np.uint32) ^ ONES


# The contribution of byte b with n bytes behind it lies at 256 * n + b.
_POSITIONS, _LENGTHS = _tables()


def _shift(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Move values past the zero bytes that the table stands for; it has a row for each byte of a value."""
    moved = [table[k][(values >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return moved[0] ^ moved[1] ^ moved[2] ^ moved[3]


def _shift_tables() -> list[np.ndarray]:
    """Tables for 1, 2, 4, ... zero bytes."""
    tables = [_past_a_byte(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)]
    tables = [np.array(tables)]
    while len(tables) < 31:
        tables.append(_shift(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()


def _length_constants(sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of as many zero bytes as the spans have."""
    if sizes.max(initial=0) <= REACH:
        return _LENGTHS[sizes]
    values = np.full(len(sizes), ONES)
    for bit, table in enumerate(_SHIFTS):
        if 1 << bit > sizes.max():
            break
        values = np.where(sizes >> bit & 1, _shift(table, values), values)
    return values ^ ONES


def span_checksums(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each span; the spans lie in ``data`` one after another and none is empty."""
    if not len(sizes):
        return np.zeros(0, np.uint32)
    ends = np.cumsum(sizes)
    behind = np.repeat((ends - 1).astype(np.int32), sizes) - np.arange(len(data), dtype=np.int32)
    parts = _POSITIONS[((behind & (REACH - 1)) << 8) + data]
    if sizes.max() <= REACH:
        return np.bitwise_xor.reduceat(parts, ends - sizes) ^ _LENGTHS[sizes]
    first = (behind & (REACH - 1)) == REACH - 1
    first[ends - sizes] = True
    starts = np.flatnonzero(first)
    values = np.bitwise_xor.reduceat(parts, starts)
    span = np.repeat(np.arange(len(sizes)), -(-sizes // REACH))
    return _folded(values, span, behind[starts] >> REACH_LOG2) ^ _length_constants(sizes)


def _folded(values: np.ndarray, span: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """One value for each span from those of its blocks; ``behind`` counts the blocks that follow in the span."""
    result = np.zeros(span[-1] + 1, np.uint32)
    step = REACH_LOG2
    while len(values):
        counts = np.bincount(span, minlength=len(result))
        alone = counts[span] == 1
        result[span[alone]] = values[alone]
        values, span, behind = values[~alone], span[~alone], behind[~alone]
        if len(values):
            odd = (behind & 1) == 1
            values[odd] = _shift(_SHIFTS[step], values[odd])
            behind = behind >> 1
            pair = np.flatnonzero(np.diff(span, prepend=-1) | np.diff(behind, prepend=-1))
            values, span, behind = np.bitwise_xor.reduceat(values, pair), span[pair], behind[pair]
            step += 1
    return result
