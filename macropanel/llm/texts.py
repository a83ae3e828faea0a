"""Splitting Arrow batches of UTF-8 texts into words or lines, without a Python object for each.

Every separator is an ASCII byte, so splitting bytes gives the same units as splitting characters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from macropanel.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
LINE_BREAKS = b"\n\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Work on a chunk takes some tens of times its size in memory.
CHUNK_BYTES = 4 * 2**20


def text_bytes() -> Column:
    """The column ``text`` as UTF-8 bytes; none for a null."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def to_regex_char_class(members: bytes) -> str:
    """The inside of a regular expression's character class for these ASCII bytes."""
    return "".join(f"\\x{byte:02X}" for byte in members)


def count_units(separators: bytes) -> Column:
    """How many units ``split`` finds in the column ``text``, with built-in functions only."""
    pattern = lit(f"[^{to_regex_char_class(separators)}]+")
    return coalesce(regexp_count("text", pattern), lit(0)).cast("bigint")


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Stretches of at most ``limit`` bytes; a longer text is a stretch of its own."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by ``chunk_slices`` of their column ``text``."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], limit):
            yield batch[rows]


def release_memory() -> None:
    """Give freed memory back to the system. A Python worker outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All bytes of a binary array without nulls, and the offsets of its texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, lengths: np.ndarray
) -> pa.Array:
    """Consecutive pieces of ``data`` as a binary array."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


@dataclass(frozen=True)
class TextUnits:
    """The words or lines of some texts, numbered through all of them.

    Unit ``u`` is ``data[starts[u]:ends[u]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``
    and holds the units from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """A code for each unit, equal exactly for equal units, and the unit of each code."""
        edges = np.zeros(2 * len(self.starts) + 1, np.int32)
        edges[1::2], edges[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        gaps_and_units = pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)
        units = gaps_and_units.take(np.arange(1, len(edges) - 1, 2, np.int32))
        encoded = units.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.large_binary())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each unit, the same in every task."""
        codes, distinct = self.encode()
        digests = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(distinct))[codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first unit and the text of every run of ``width`` units within one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_segment_ids(counts)


def split(texts: pa.Array, separators: bytes, *, lower_case: bool = False) -> TextUnits:
    """The longest runs without a separator in each text. Only A to Z are ever lower-cased."""
    data, offsets = flatten(texts)
    inside = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    joined = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[:-1], inside[1:], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(inside > joined[:-1]).astype(np.int32)
    ends = np.flatnonzero(inside > joined[1:]).astype(np.int32) + 1
    bounds = np.searchsorted(starts, offsets.astype(np.int32))
    return TextUnits(
        data.lower() if lower_case else data, offsets, starts, ends, bounds
    )
