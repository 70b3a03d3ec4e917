"""Vectorized xxhash64 and CRC-32 for byte strings, following their public specifications.

The overhead of one library call per word is several times the cost of the hashing itself. Strings shorter than an
xxhash64 stripe are therefore grouped by length and hashed column-wise, and only longer ones use the libraries.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from dissensus.llm.words import encode_utf8, run_offsets

_STRIPE_BYTES = 32
# The five primes of xxhash64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_UINT32_MASK = 2**32 - 1
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _short_xxhash64(rows: np.ndarray, size: int) -> np.ndarray:
    state = np.full(len(rows), _P5 + size, np.uint64)
    for lane in rows.view("<u8").T[: size // 8]:
        state = _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
    for lane in rows.view("<u4").T[size // 8 * 2 : size // 4]:
        state = _rotate_left(state ^ lane.astype(np.uint64) * _P1, 23) * _P2 + _P3
    for lane in rows.T[size // 4 * 4 : size]:
        state = _rotate_left(state ^ lane.astype(np.uint64) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _short_crc32(rows: np.ndarray, size: int) -> np.ndarray:
    state = np.full(len(rows), _UINT32_MASK, np.uint32)
    for column in rows.T[:size]:
        state = _CRC_TABLE.take(state.astype(np.uint8) ^ column) ^ state >> 8
    return ~state


def _hash_values(
    values: pa.LargeBinaryArray,
    hash_short: Callable[[np.ndarray, int], np.ndarray],
    hash_long: Callable[[bytes], int],
) -> np.ndarray:
    _, offsets, data_buffer = values.buffers()
    starts = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    padded = bytes(data_buffer) + bytes(_STRIPE_BYTES)
    stripes = np.ndarray(
        len(padded) - _STRIPE_BYTES + 1, f"V{_STRIPE_BYTES}", padded, strides=(1,)
    )
    sizes = np.minimum(np.diff(starts), _STRIPE_BYTES).astype(np.uint8)
    hashes = np.zeros(len(values), np.uint64)
    for size, rows in enumerate(
        np.split(
            np.argsort(sizes, kind="stable"), run_offsets(np.bincount(sizes))[1:-1]
        )
    ):
        if size == _STRIPE_BYTES:
            hashes[rows] = np.fromiter(
                map(hash_long, encode_utf8(values.take(rows))), np.uint64
            )
        elif len(rows):
            hashes[rows] = hash_short(
                stripes[starts[rows]].view(np.uint8).reshape(-1, _STRIPE_BYTES), size
            )
    return hashes


def xxhash64(values: pa.LargeBinaryArray) -> np.ndarray:
    """Return the xxhash64 of each value, using seed 0."""
    return _hash_values(values, _short_xxhash64, xxhash.xxh64_intdigest)


def crc32(values: pa.LargeBinaryArray) -> np.ndarray:
    return _hash_values(values, _short_crc32, zlib.crc32)
