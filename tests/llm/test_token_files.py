"""Round-trip tests that compare token files with encoding each document individually."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from macropanel.llm import queries, token_encoders, token_files
from macropanel.llm.token_files import (
    read_token_ids,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n",
        "ΟΔΟΣ ΟΔΟΣ. İ",
        "e\u0301 \u0301e",
        "a\xa0b\u2003c\x1cd\x85e\0f",
        "it 's",
    ),
    *(
        "x<|endoftext|>y <|startoftext|>",
        "漢字かな 😀 2024",
        "word " * 100_000,
        "a&&& b's. c' d.,",
    ),
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_sequentially(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


def test_sample_checksums_match_sequential_encoding(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    expected = encode_sequentially(rows, get_tokenizer_path(), 1)
    checksums_df = queries.token_checksums(spark, sample_dir)
    assert_same_rows(checksums_df, [(*row[:3], zlib.crc32(row[3])) for row in expected])


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(
    spark, tmp_path, as_if_large, monkeypatch, name, by_word
):
    monkeypatch.setattr(token_encoders, "MEMO_BYTES", 100)
    rows = [*enumerate(EDGE_CASE_TEXTS, -3), *((n, f"{n} a b") for n in range(10, 700))]
    rows += [(900, "twice"), (900, "twice"), (None, "last")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_dir = str(tmp_path / "my tokens")
    write_token_files(docs_df, output_dir, get_tokenizer_path(name), 1, by_word=by_word)
    expected = encode_sequentially(rows, get_tokenizer_path(name), 1)
    assert_same_rows(read_token_files(spark, output_dir), expected)


def test_small_vocabulary_is_bit_packed_and_supports_random_access(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    tokenizer = Tokenizer(
        models.WordLevel({str(digit): digit for digit in range(7)}, "0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "digits.json"))
    digits = np.random.default_rng(6).integers(7, size=(200, 39))
    docs_df = documents(spark, enumerate(" ".join(map(str, row)) for row in digits))
    output_dir = tmp_path / "tokens"
    write_token_files(docs_df, str(output_dir), str(tmp_path / "digits.json"), end_id=7)
    assert (
        sum(file.stat().st_size for file in output_dir.glob("ids/*.bin"))
        == 200 * 40 * 3 // 8
    )

    (output_dir / "ids" / "0000000-left-by-a-lost-executor.bin").write_bytes(
        b"\xff" * 50
    )
    expected_ids = np.column_stack([digits, np.full(200, 7)]).ravel().tolist()
    for start, count in [(0, 1), (77, 1000), (7995, 20), (9000, 5)]:
        assert (
            read_token_ids(spark, str(output_dir), start, count).tolist()
            == expected_ids[start : start + count]
        )


def test_accepts_empty_input_but_rejects_existing_output_and_incompatible_tokenizer(
    spark, tmp_path
):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "none")
    assert queries.export_tokens(empty_df, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        queries.export_tokens(empty_df, output_dir)
    with pytest.raises(ValueError, match="drops white space"):
        tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
        write_token_files(
            empty_df, str(tmp_path / "other"), tokenizer_path, 1, by_word=True
        )
