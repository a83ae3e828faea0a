"""Read and write a corpus as binary files of bit-packed token ids, ordered by document id.

Directory layout:

- ``ids/*.bin``: concatenated blocks of whole documents. Blocks are byte-aligned and store each id
  at the minimum bit width for the vocabulary, in the format defined by ``bit_packing``.
- ``index``: a Parquet table with one row per block. It records the ``file``, ``byte_offset`` and
  ``bits``, the block's global token offset ``start`` and its ``n_ids``, and the ``doc_ids`` and
  ``lengths`` of its documents.

Every task attempt writes its own file, and a file is committed only once the index lists it, so
partial output from a lost executor is never read. Executors access the directory through PyArrow.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from macropanel.filesystem import exists, get_qualified_uri
from macropanel.llm.arrays import iter_bounded_slices, lengths_to_offsets
from macropanel.llm.bit_packing import (
    LANES,
    required_bit_width,
    pack_bits,
    packed_size,
    unpack_bits,
)
from macropanel.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    store,
    compute_num_partitions,
    estimate_total_bytes,
)
from macropanel.llm.texts import to_binary_array, iter_chunks, release_memory
from macropanel.llm.token_encoders import TextEncoder, WordEncoder
from macropanel.operators.joins import lookup_join
from macropanel.sources.storage import open_filesystem

BLOCK_IDS = 2**18
TEXT_BYTES_PER_FILE = 256 * 2**20
IDS_PER_READ_TASK = 2**26

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "bits": pa.int32(),
        "start": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: TextEncoder,
    end_id: int,
    bits: int,
) -> pa.RecordBatch:
    """Write one partition to a file and return its index rows, with file-relative ``start``."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"ids/{partition_id:07d}-{uuid.uuid4().hex}.bin"
    fs, folder = open_filesystem(uri)
    fs.create_dir(f"{folder}/ids")
    index_rows, start = [], 0
    with fs.open_output_stream(f"{folder}/{file_name}") as file:
        for chunk in iter_chunks(batches):
            release_memory()
            encoded = encoder.encode(chunk["text"])
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy(), ends, end_id)
            lengths = np.diff(ends, prepend=0) + 1
            offsets = lengths_to_offsets(lengths)
            for rows in iter_bounded_slices(lengths, BLOCK_IDS):
                block = ids[offsets[rows.start] : offsets[rows.stop]]
                metadata = (
                    partition_id,
                    file_name,
                    file.tell(),
                    bits,
                    start,
                    len(block),
                )
                index_rows.append(
                    (
                        *metadata,
                        chunk["doc_id"][rows].to_pylist(),
                        lengths[rows].tolist(),
                    )
                )
                file.write(pack_bits(block, bits))
                start += len(block)
    return pa.record_batch(list(zip(*index_rows)), schema=_BLOCK_SCHEMA)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
) -> None:
    """Tokenize every ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver.
    ``by_word`` is several times faster and produces the same ids, but raises ``ValueError`` if the
    tokenizer is incompatible with ``WordEncoder``. ``folder`` must not already exist.

    A null or empty text is encoded as just ``end_id``. Rows with a null id sort last, and duplicate
    rows are all written.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    encoder_class = WordEncoder if by_word else TextEncoder
    driver_encoder = encoder_class(tokenizer_json.value)
    if by_word and not driver_encoder.suits_tokenizer():
        raise ValueError(
            "by_word needs a tokenizer that drops white space and parts punctuation"
        )
    uri = get_qualified_uri(spark, folder)
    bits = required_bit_width(max(driver_encoder.largest_id(), end_id) + 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            batches = chain([first_batch], batches)
            yield _write_part(
                batches, uri, encoder_class(tokenizer_json.value), end_id, bits
            )
            release_memory()

    # Use a few large tasks, because each one has to warm up its own word cache.
    num_files = math.ceil(estimate_total_bytes(docs) / TEXT_BYTES_PER_FILE)
    blocks = store(
        select_keyed_texts(docs)
        .repartitionByRange(
            max(num_files, 2 * spark.sparkContext.defaultParallelism), *DOCUMENT_KEY
        )
        .sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(write_partition, from_arrow_schema(_BLOCK_SCHEMA)),
        "token-blocks",
    )
    tokenizer_json.destroy()

    partition_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    partition_offset = F.sum("ids").over(Window.orderBy("part")) - col("ids")
    blocks_with_offsets = lookup_join(
        blocks,
        partition_sizes.select("part", partition_offset.alias("before")),
        ["part"],
    )
    index = blocks_with_offsets.withColumn("start", col("start") + col("before")).drop(
        "part", "before"
    )
    index.orderBy("start").write.parquet(f"{folder}/index")


def _read_block(uri: str, block: dict, first: int, stop: int) -> np.ndarray:
    """Read a block's ids in ``[first, stop)``, fetching only the packed groups that hold them."""
    fs, folder = open_filesystem(uri)
    aligned_start = first - first % LANES
    bits = block["bits"]
    with fs.open_input_file(f"{folder}/{block['file']}") as file:
        offset = block["byte_offset"] + packed_size(aligned_start, bits)
        data = file.read_at(packed_size(stop - aligned_start, bits), offset)
    return unpack_bits(data, stop - aligned_start, bits)[first - aligned_start :]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary and includes the end id. Decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    uri = get_qualified_uri(spark, folder)
    index = spark.read.parquet(f"{folder}/index")

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = _read_block(uri, block, 0, block["n_ids"])
            lengths = np.array(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(ids, lengths * ids.itemsize).cast(
                        pa.binary()
                    ),
                }
            )

    num_partitions = compute_num_partitions(
        index, index.agg(F.sum("n_ids")).first()[0] or 0, IDS_PER_READ_TASK
    )
    return index.repartition(num_partitions, "start").mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_ids(
    spark: SparkSession, folder: str, start: int, count: int
) -> np.ndarray:
    """Read up to ``count`` token ids from global offset ``start`` by random access."""
    uri = get_qualified_uri(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    overlapping_blocks = index.where(
        f"start < {start + count} AND start + n_ids > {start}"
    )
    id_arrays = [np.empty(0, "<u4")]
    for block in (
        overlapping_blocks.drop("doc_ids", "lengths")
        .orderBy("start")
        .toArrow()
        .to_pylist()
    ):
        local_start = start - block["start"]
        id_arrays.append(
            _read_block(
                uri,
                block,
                max(local_start, 0),
                min(local_start + count, block["n_ids"]),
            )
        )
    return np.concatenate(id_arrays)
