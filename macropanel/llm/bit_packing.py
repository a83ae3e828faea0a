"""Fixed-width bit packing for unsigned integers of 1 to 32 bits, least significant bit first.

A group of eight values fills exactly ``bits`` bytes, so a given lane has the same alignment in
every group. Each of the eight lanes can then be packed or unpacked in a few vectorized operations.
"""

import numpy as np

LANES = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent ``vocabulary_size`` distinct ids."""
    return max(1, (vocabulary_size - 1).bit_length())


def packed_size(count: int, bits: int) -> int:
    """Return the size in bytes of ``count`` packed values."""
    return -(-count * bits // 8)


def pack_bits(values: np.ndarray, bits: int) -> bytes:
    """Pack the values contiguously, zero-padding the last byte."""
    if len(values) and not 0 <= values.min() <= values.max() < 2**bits:
        raise ValueError(f"A number does not fit into {bits} bits")
    groups = np.zeros((-(-len(values) // LANES), LANES), np.uint64)
    groups.ravel()[: len(values)] = values
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane] << np.uint64(shift)
        for byte in range(packed_size(1, shift + bits)):
            packed[:, first_byte + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()[: packed_size(len(values), bits)]


def unpack_bits(data: bytes, count: int, bits: int) -> np.ndarray:
    """Unpack the first ``count`` values as little-endian unsigned 32-bit integers."""
    if len(data) < packed_size(count, bits):
        raise ValueError(
            f"{len(data)} bytes are too few for {count} numbers of {bits} bits"
        )
    groups = np.empty((count // LANES + 1, LANES), "<u4")
    data = data.ljust(len(groups) * bits + 8, b"\0")
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", data, first_byte, (bits,))
        groups[:, lane] = words >> np.uint64(shift) & np.uint64(2**bits - 1)
    return groups.ravel()[:count]
