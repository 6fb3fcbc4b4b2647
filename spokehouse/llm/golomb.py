"""Golomb-Rice coding of sorted 64-bit integers, using about log2(mean gap) + 1.5 bits per value.

Each gap is divided by a power of two near the mean. The fixed-width remainders are stored first, then the
unary quotients; storing them separately lets NumPy encode a whole array at once.
"""

import struct

import numpy as np

# Header fields: first value, number of gaps and remainder width in bits.
_HEADER = "<qIB"


def encode(values: np.ndarray) -> bytes:
    """Encode values sorted in ascending order. Duplicates are allowed."""
    if len(values) == 0:
        return b""
    gaps = np.diff(values.astype(np.int64).view("<u8"))
    width = max(((int(values[-1]) - int(values[0])) // len(values)).bit_length() - 1, 1)
    remainders = np.unpackbits(
        gaps.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    code_lengths = (gaps >> np.uint64(width)).astype(np.int64) + 1
    unary = np.zeros(code_lengths.sum(), np.uint8)
    unary[np.cumsum(code_lengths) - 1] = 1
    bits = np.concatenate([remainders.ravel(), unary])
    return (
        struct.pack(_HEADER, values[0], len(gaps), width) + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    if not encoded:
        return np.empty(0, np.int64)
    first, count, width = struct.unpack_from(_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
    )
    remainders = bits[: count * width].reshape(count, width) @ (
        1 << np.arange(width, dtype=np.int64)
    )
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(np.concatenate([[first], quotients << width | remainders]))
