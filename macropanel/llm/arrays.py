"""NumPy utilities for ragged arrays and sliding windows."""

from collections.abc import Iterator

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Iterate over one slice per run of consecutive equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total size at most ``limit``, or a single oversized element."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window of ``hashes``, in time independent of width."""
    prefix_sums = np.full(len(hashes) + 1, _HASH_BASE, np.uint64)
    np.cumprod(prefix_sums, out=prefix_sums)
    prefix_sums[1:] *= hashes
    np.cumsum(prefix_sums, out=prefix_sums)
    window_sums = prefix_sums[starts + widths] - prefix_sums[starts]
    # Reuse the buffer for the inverse powers that make each hash position-independent.
    prefix_sums.fill(_HASH_BASE_INVERSE)
    return splitmix64_finalize(
        window_sums * np.cumprod(prefix_sums, out=prefix_sums)[starts]
    )


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum hash, comparing only the upper 32 bits."""
    min_keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width += step
    return min_keys.astype(np.uint32).astype(np.int64)
