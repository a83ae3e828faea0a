"""Tests that every file under a path is validated, regardless of name, size or compression."""

import base64
import bz2
import gzip
import io
import json
import lzma
import random
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from macropanel.operators.cleaning import clean_records, explode_cells
from macropanel.plans.panel_store import PanelStore
from macropanel.sources import deliveries, plain_files
from macropanel.sources.files import READERS, read_csv, read_json
from macropanel.sources.storage import list_files, read_chunks
from tests import brute_force, golden
from tests.odd_tables import BYTE_ORDER_MARK, ID_HEADERS
from tests.support import assert_same_rows, read_table_rows, to_tuples


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{i}.csv", member)
    return buffer.getvalue()


COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".XZ": lzma.compress,
}
COMPRESSORS[".zip"] = zipped


def read_file_bodies(data_dir, source_format):
    return [
        row["body"] or "" for row in read_table_rows(data_dir, f"{source_format}_files")
    ]


def write_files(folder, source_format, bodies):
    """Write files, alternating uncompressed with each codec, and return their reference parses."""
    files = []
    suffixes = [suffix for codec_suffix in COMPRESSORS for suffix in ("", codec_suffix)]
    for file_id, body in enumerate(bodies, 1):
        suffix = suffixes[file_id % len(suffixes)]
        path = folder / f"{file_id:03}.{source_format}{suffix}"
        path.write_bytes(COMPRESSORS[suffix](body.encode()))
        row = {"file_id": file_id, "file_path": str(path), "body": body}
        files.append(brute_force.read_file(source_format, row))
    return files


def read_quarantined_texts(rejected_df):
    text_by_path = defaultdict(str)
    for row in sorted(rejected_df.collect(), key=lambda row: row.part_no):
        text_by_path[row.file_path] += row.body
    return text_by_path


def assert_same_validation_results(parsed_df, files):
    statuses_df = deliveries.get_file_statuses(parsed_df).drop(
        "file_path", "rejected_body", "part_no"
    )
    assert_same_rows(statuses_df, map(brute_force.verdict, files))
    expected_rejected = {
        file.file_path: file.body for file in files if file.status != "ok"
    }
    assert (
        read_quarantined_texts(deliveries.rejected_files(parsed_df))
        == expected_rejected
    )


@pytest.mark.parametrize("source_format", READERS)
def test_directory_source_matches_table_source(spark, odd_dir, tmp_path, source_format):
    files = write_files(
        tmp_path, source_format, read_file_bodies(odd_dir, source_format)
    )
    parsed_df = READERS[source_format](spark, str(tmp_path)).checkpoint()
    assert_same_validation_results(parsed_df, files)
    panel_df = clean_records(deliveries.accepted_records(parsed_df))
    assert_same_rows(
        panel_df, [row.values() for row in brute_force.build_file_panel(files)]
    )


@pytest.mark.parametrize("source_format", READERS)
def test_regular_files_use_native_spark_reader(
    spark, sample_dir, tmp_path, source_format
):
    files = write_files(
        tmp_path, source_format, read_file_bodies(sample_dir, source_format)[:1]
    )
    parsed_df = READERS[source_format](spark, files[0].file_path)
    assert parsed_df.inputFiles() == [f"file://{files[0].file_path}"]
    assert_same_validation_results(parsed_df, files)


@pytest.mark.parametrize("max_paths, planned", [(4, 4), (3, 0)])
def test_native_and_fallback_readers_validate_every_file(
    spark, tmp_path, monkeypatch, max_paths, planned
):
    monkeypatch.setattr(plain_files, "MAX_PLANNED_PATHS", max_paths)
    inbox, files = tmp_path / "in box", []
    native_names = ["a.csv", "b + (1).CSV", "_desk/c.csv", "path=1/d.csv"]
    fallback_names = [
        "_e.csv",
        ".f.csv",
        "g[1].csv",
        "h:i.csv",
        "j%20.csv",
        "é.csv",
        "empty.csv",
    ]
    for file_id, name in enumerate(sorted(native_names + fallback_names), 1):
        path = inbox / name
        body = "" if name == "empty.csv" else golden.CSV
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        row = {"file_id": file_id, "file_path": str(path), "body": body}
        files.append(brute_force.read_file("csv", row))
    # Synthetic checksum file that does not match a.csv.
    (inbox / ".a.csv.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(64))
    parsed_df = read_csv(spark, str(inbox))
    assert len(parsed_df.inputFiles()) == planned
    assert_same_validation_results(parsed_df.checkpoint(), files)


@pytest.mark.parametrize("whole_file_bytes", [7, 150, 1500])
def test_large_csv_files_are_split_without_changing_the_result(
    spark, odd_dir, tmp_path, whole_file_bytes
):
    # Synthetic files with multiline quoted fields, some of them unterminated.
    rng = random.Random(whole_file_bytes)
    header = ",".join([*ID_HEADERS, "2000"])
    fields = [
        "5",
        '5"',
        '"é\n\nb"',
        '"\r\n"""',
        '"\n""\n,"',
        '",\n"',
        '"\n"x"',
        '""',
        '"\n',
    ]
    lines = [",".join(rng.choices(fields, [20] * 8 + [1], k=6)) for _ in range(200)]
    quoted_bodies = [
        rng.choice(["\n", "\r", "\r\n"]).join(
            [header, *rng.sample(lines, rng.choice([3, 10, 90]))]
        )
        for _ in range(60)
    ]
    bom_bodies = [
        f'{BYTE_ORDER_MARK}"a\nb",{header}\n{BYTE_ORDER_MARK}1,2,3,4,5,6,7'
    ] * 2
    files = write_files(
        tmp_path, "csv", read_file_bodies(odd_dir, "csv") + quoted_bodies + bom_bodies
    )
    parsed_df = read_csv(spark, str(tmp_path), whole_file_bytes).checkpoint()
    assert_same_validation_results(parsed_df, files)
    cells_df = explode_cells(deliveries.accepted_records(parsed_df))
    assert_same_rows(cells_df, brute_force.raw_cells(files))


@pytest.mark.parametrize("whole_file_bytes", [9, 1000])
def test_large_json_files_are_split_without_changing_the_result(
    spark, odd_dir, tmp_path, whole_file_bytes
):
    # Synthetic documents with brackets inside strings, and errors or extra keys between splits.
    record = json.dumps(
        dict.fromkeys(ID_HEADERS, '"},{\\') | {"2000": 5, "data": [{}, {}]}
    )
    templates = [
        *(
            "[R,R ,\nR]",
            "[R,R,]",
            "[R,,R]",
            "[R,R,1,R,R]",
            "[R,R][R,R]",
            "[R,R}",
            '[R,R,{"a]',
        ),
        *(
            '{"a":[R,R],"data":[R,R,R],"b":[R,R]}',
            '{"data":[R,R],"data":1}',
            '{"a":"data"}[R,R]',
        ),
        *(
            '{"data":[R,R,1,R,R],"data":[R,R,R]}',
            '{"data":[R,R,x],"data":[R]}',
            '{"data":[R,R]',
        ),
    ]
    bodies = read_file_bodies(odd_dir, "json") + [
        template.replace("R", record) for template in templates
    ]
    files = write_files(tmp_path, "json", bodies)
    parsed_df = read_json(spark, str(tmp_path), whole_file_bytes).checkpoint()
    assert_same_validation_results(parsed_df, files)
    assert not parsed_df.filter("part_no > 1").isEmpty() or whole_file_bytes > 9
    panel_df = clean_records(deliveries.accepted_records(parsed_df))
    assert_same_rows(
        panel_df, [row.values() for row in brute_force.build_file_panel(files)]
    )


def test_columnar_json_is_split_into_bounded_chunks(spark, tmp_path):
    columns = {key: [f"{key} {n}" for n in range(500)] for key in ID_HEADERS}
    body = json.dumps({"data": columns | {"2000": list(range(500))}})
    single_record_body = json.dumps(
        {"data": {str(year): [year] for year in range(500)}}
    )
    write_files(tmp_path, "json", [body, body, single_record_body])
    files_df = list_files(spark, str(tmp_path), "json").withColumn(
        "file_id", xxhash64("file_path")
    )
    chunk_sizes = [
        len(row.text) for row in read_chunks(files_df, "json", 200).collect()
    ]
    assert sum(chunk_sizes) == 2 * len(body) + len(single_record_body)
    assert max(chunk_sizes) < 250


@pytest.mark.parametrize("whole_file_bytes", [1, 60])
def test_records_are_reassembled_from_split_columns(spark, tmp_path, whole_file_bytes):
    # Synthetic documents with delimiters inside strings, and errors or extra keys between splits.
    ids_json = json.dumps(
        {key: [f'"{key}],\\', None, "é,[{"] for key in ID_HEADERS}, ensure_ascii=False
    )
    year_columns = [
        *(
            "[1,2,3]",
            '[ 1 ,\n"2", null ]',
            "[NaN,-Infinity,3]",
            '[[1,2],{"a":[3,4]},5]',
            "[1,2]",
        ),
        *(
            "[1,2,3,4]",
            "[]",
            "null",
            "7",
            '{"a":[1,2,3]}',
            "[,1,2,3]",
            "[ ,1,2]",
            "[1,,2,3]",
        ),
        *(
            "[1,2,3,]",
            "[1,2 3]",
            "[1,2,3}",
            "[1,+INF,3]",
            '[1,2,"3]',
            '[1,2,3],"2000":[4,5,6]',
        ),
        *('[1,2,3],"":[4,5,6]," 2001 ":[7,8,9]', '[1,2,3],"data":[4,5,6]', "[1,2,3],"),
    ]
    templates = [f'{{"data":{{@,"2000":{cells}}}}}' for cells in year_columns]
    templates += [
        *(
            '{"a":#,"data":#,"b":#}',
            '{"data":{"a":[1,2],"b":[1]},"data":#}',
            '{"data":#,"data":1}',
        ),
        *(
            '{"data":[{},{},{}],"data":#}',
            '{"data":#,"data":[{},{}]}',
            '{"data":#',
            '{"data":#}x',
        ),
        *(
            '{"data":{"a":[1,x,3]},"data":#}',
            '{"data":{@},"d\\u0061ta":#}',
            "[#,#]",
            "#",
        ),
    ]
    bodies = [
        template.replace("#", '{@,"2000":[1,2,3]}').replace("@", ids_json[1:-1])
        for template in templates
    ]
    files = write_files(tmp_path, "json", bodies)
    parsed_df = read_json(spark, str(tmp_path), whole_file_bytes).checkpoint()
    assert_same_validation_results(parsed_df, files)
    unsplit_df = deliveries.accepted_records(read_json(spark, str(tmp_path)))
    assert_same_rows(deliveries.accepted_records(parsed_df), to_tuples(unsplit_df))


@pytest.mark.parametrize("whole_file_bytes", [20, 2000])
def test_non_utf8_files_are_rejected(spark, tmp_path, whole_file_bytes):
    # Synthetic file encoded as Latin-1 instead of UTF-8.
    (tmp_path / "latin.csv").write_bytes(
        golden.CSV.replace("Fay", "Fée").encode("latin-1")
    )
    statuses_df = deliveries.get_file_statuses(
        read_csv(spark, str(tmp_path), whole_file_bytes)
    )
    assert to_tuples(statuses_df.select("status")) == [("malformed",)]


@pytest.mark.parametrize(
    "path, expected",
    [
        ("", ".e.csv _b.csv _desk/c.csv a1.csv a[1].csv d.csv.gz"),
        ("_b.csv", "_b.csv"),
        ("notes.txt", "notes.txt"),
        ("a[1].csv", "a[1].csv"),
        ("a[0-5].csv", "a1.csv"),
        ("a*", "a1.csv a[1].csv"),
        ("{_d*,not?s.txt}", "_desk/c.csv notes.txt"),
        ("*/*.csv", "_desk/c.csv"),
        ("absent/*", ""),
    ],
)
def test_list_files_skips_only_writer_artifacts(spark, tmp_path, path, expected):
    names = [
        "a[1].csv",
        "a1.csv",
        "_b.csv",
        "_desk/c.csv",
        "d.csv.gz",
        ".e.csv",
        "notes.txt",
    ]
    for name in [
        *names,
        "_SUCCESS",
        ".a1.csv.crc",
        "_temporary/x.csv",
        "_replaced/y.csv",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    paths_df = list_files(spark, f"{tmp_path}/{path}", "csv").select("file_path")
    assert_same_rows(paths_df, [(f"{tmp_path}/{name}",) for name in expected.split()])


def test_store_quarantines_corrupt_archives_in_full_and_loads_each_path_once(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    csv_bytes = golden.CSV.encode()
    inbox.mkdir()
    # Synthetic corrupt archives.
    corrupt_files = {
        f"cut.csv{suffix}": compress(csv_bytes)[:-9]
        for suffix, compress in COMPRESSORS.items()
        if suffix
    }
    corrupt_files |= {
        f"plain.csv{suffix}": csv_bytes for suffix in COMPRESSORS if suffix
    }
    corrupt_files |= {
        "nothing.csv.gz": b"",
        "two.csv.zip": zipped(csv_bytes, csv_bytes),
    }
    for name, content in (
        corrupt_files | {"z.csv.gz": gzip.compress(csv_bytes)}
    ).items():
        (inbox / name).write_bytes(content)
    store = PanelStore(spark, str(tmp_path / "store"))
    assert store.load_path(str(inbox)) == len(corrupt_files) + 1
    (inbox / "_a.csv").write_bytes(csv_bytes)
    assert store.load_path(str(inbox)) == 1

    expected = [(file_id, "unreadable", 0) for file_id in range(1, 11)]
    ledger_df = store.ledger().select("file_id", "status", "stored_cells")
    assert_same_rows(ledger_df, [*expected, (11, "ok", 35), (12, "ok", 35)])
    quarantined = read_quarantined_texts(store.rejected_files())
    assert {
        name: base64.b64decode(quarantined[f"{inbox}/{name}"]) for name in corrupt_files
    } == corrupt_files
