"""Generators for small edge-case tables. All test data, including corrupted files, is synthetic.

Each table is a directory of several Parquet files, so grouping rows by key requires a shuffle.
Values are multiples of 0.25, so floating-point sums are exact in any order and ties compare equal.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

YEARS = range(1960, 2025)
ID_HEADERS = [
    "Country Name",
    "Country Code",
    "Indicator Name",
    "Indicator Code",
    "Continent",
]
ID_COLUMNS = [
    "country_name",
    "country_code",
    "indicator_name",
    "indicator_code",
    "continent",
]
SKEWED_COUNTRY = "Greater Hotland"

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    'Cor, "Rep."',
    "Two\nLines",
    "Two\r\nLines",
    "Back\\slash",
    "#1",
    "Caf" + chr(0xE9),
    "Cafe" + chr(0x301),
    chr(0x1F30D),
    chr(0xFFFD),
    "x" * 400,
    "K001",
]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "..",
    "0",
    "-0",
    "-5",
    "NaN",
    "n/a",
    "1,234",
    "$12",
    "12d",
    "0x1p3",
    "1e",
    ".",
    "+5",
    ".5",
    "7.",
    "1e3",
    "1.25E+02",
    " 12\t",
    NO_BREAK_SPACE + "9",
    chr(0x663),
    "1_0",
    "12\n",
]
CONTINENTS = (
    ["Asia"] * 8
    + ["Europe", "Africa"] * 3
    + ["Global", "global", "ASIA", "NA", "", None]
)

WIDE_SCHEMA = pa.schema(
    {"row_id": pa.int64()}
    | dict.fromkeys([*ID_COLUMNS, *(f"y{year}" for year in YEARS), "notes"], "string")
)
FILES_SCHEMA = pa.schema(
    {
        "file_id": "int64",
        "file_path": "string",
        "received_at": pa.timestamp("us"),
        "body": "string",
    }
)
CONFIGS_SCHEMA = pa.schema(
    {"config_id": "int64", "file_path": "string", "body": "string"}
)
REVISIONS_SCHEMA = pa.schema(
    {
        "revision_id": "int64",
        **dict.fromkeys(ID_COLUMNS, "string"),
        "obs_year": "int32",
        "raw_value": "string",
    }
    | dict.fromkeys(["published_at", "received_at"], pa.timestamp("us"))
)
SCHEMAS = {
    "gdp_wide": WIDE_SCHEMA,
    "csv_files": FILES_SCHEMA,
    "json_files": FILES_SCHEMA,
    "job_configs": CONFIGS_SCHEMA,
    "gdp_revisions": REVISIONS_SCHEMA,
}

_HEADER_LINE = ",".join(ID_HEADERS)
_JSON_RECORD_PREFIX = json.dumps(
    dict(zip(ID_HEADERS, ["Alba", "ALB", "GDP", "NY", "Asia"]))
)[:-1]
EDGE_CASE_CSV_FILES = [
    None,
    "",
    " \r\n\t" + WIDE_SPACE,
    BYTE_ORDER_MARK,
    _HEADER_LINE,
    _HEADER_LINE.lower(),
    f'{_HEADER_LINE},"2015\nAlba,ALB,GDP,NY,Asia,5',
    f'{_HEADER_LINE},2015\n"Alba,ALB,GDP,NY,Asia,5\n',
    f'{_HEADER_LINE},2015\nAlba,ALB,GDP,NY,Asia,"5""',
    f"{_HEADER_LINE},2015\nAlba,ALB,GDP,NY,Asia,5,\n",
    f'\n\n{_HEADER_LINE},2015, 2015,"20\n16",\n\n5" Isle,"A"B,"""",NY,Asia,5,6,7\n \nShort\n,\n',
    f"{_HEADER_LINE},Continent,2020\nAlba,ALB,GDP,NY,Asia,Europe,5\nBrel,BRL,GDP,NY,NA,Asia, NA",
]
EDGE_CASE_JSON_FILES = [
    None,
    "",
    "\n ",
    "[]",
    "{}",
    "null",
    "5",
    '"[]"',
    "[1]",
    "[null]",
    "[[]]",
    "[{}]",
    '{"data": null}',
    '{"data": "[]"}',
    '{"data": {}}',
    '{"data": {"a": [1], "b": []}}',
    '{"data": {"a": null}}',
    '{"data": {"a": 1}}',
    "[{'a': 1}]",
    _JSON_RECORD_PREFIX + "}",
    f"[{_JSON_RECORD_PREFIX}}}",
    f"[{_JSON_RECORD_PREFIX}}}] x",
    f"[{_JSON_RECORD_PREFIX}}}],[]",
    f'[{_JSON_RECORD_PREFIX}}}],"a":1',
    f"[{_JSON_RECORD_PREFIX}}},]",
    f"[{_JSON_RECORD_PREFIX}}}, 1]",
    f"{BYTE_ORDER_MARK}[{_JSON_RECORD_PREFIX}}}]",
    f'{{"rows": [{_JSON_RECORD_PREFIX}}}]}}',
    f'{{"meta": {{"data": [{_JSON_RECORD_PREFIX}}}]}}}}',
    f'{{"Data": 1, "d\\u0061ta": [{_JSON_RECORD_PREFIX}, "2\\u003015": 4}}]}}',
    f'[{_JSON_RECORD_PREFIX}, "2015": 1, " 2015": 2, "2015": 3, "2016": 1, "2016 ": null}}]',
    f'[{_JSON_RECORD_PREFIX}, "2000": true, "2001": [1], "2002": {{"a": 1}}, "2003": "\\"5\\"", "2004": 1E2}}]',
    json.dumps(
        [{header: "Solo"} for header in ID_HEADERS]
        + [{"2020": 12345678901234567890123}]
    ),
    json.dumps({"data": dict.fromkeys([*ID_HEADERS, "2015"], [])}),
    *(
        f'[{_JSON_RECORD_PREFIX}, "2015": {token}}}]'
        for token in ("+INF", "-INF", "+Infinity", "nan", "-NaN")
    ),
    f'[{_JSON_RECORD_PREFIX}, "2000": "\\"Infinity\\"", "2001": -Infinity, "2002": "a +INF \\" -INF"}}]',
    f'[{_JSON_RECORD_PREFIX}, "Country Name": "\\"Infinity\\"", "Country Code": "\\u0022\\"", "2000": 3}}]',
    f'{{"data": 1, "data": [{_JSON_RECORD_PREFIX}, "2015": 2}}]}}',
    f'{{"data": [{_JSON_RECORD_PREFIX}}}], "data": 1}}',
    '{"data": 1, "data": "[]"}',
    f'{{"data": 1, "data": [{_JSON_RECORD_PREFIX}}}]}} x',
    f'[{_JSON_RECORD_PREFIX}}}],null],"x":[1',
    f'{{"data": [{_JSON_RECORD_PREFIX}}}]}}]}}',
    f'{{"data": [{_JSON_RECORD_PREFIX}}}]}},{{}}',
]
EDGE_CASE_CONFIGS = [
    None,
    "",
    "[]",
    "{}",
    '{"input": "csv"} x',
    '{"input": null}',
    '{"input": ["csv"]}',
    '{"input": "CSV", "output": "x"}',
    '{"output": " console"}',
    '{"data_source": 5}',
    '{"continent": null}',
    '{"year_range": "20"}',
    '{"year_range": [2000]}',
    '{"year_range": {"0": 1, "1": 2}}',
    '{"year_range": [true, 2020]}',
    '{"top_n_year": "20.5"}',
    '{"top_n_year": "-5"}',
    '{"top_n_year": ""}',
    '{"decline_years": -1}',
    '{"decline_years": [1]}',
    '{"input": "xml", "input": "json", "data_source": "inbox/json", "decline_years": "2"}',
    '{"data_source": "inbox/csv", "year_range": ["2005", 2012.9, null], "top_n_year": 2.01e3}',
    '{"data_source": "inbox/csv", "year_range": [2020, 2000], "decline_years": 0}',
    '{"data_source": "inbox/csv/north", "continent": "Global", "decline_years": 1, "_comment": 1}',
    '{"data_source": "inbox/csv/nor"}',
    '{"data_source": "inbox/csv/"}',
    '{"data_source": "inbox/csv/odd/1.csv"}',
    '{"data_source": "inbox/csv/odd/11.csv"}',
    '{"input": "json", "data_source": "inbox/json/south", "continent": "", "top_n_year": -3.7}',
    '{"top_n_year": +INF}',
    '{"top_n_year": NaN}',
    '{"decline_years": Infinity}',
    '{"top_n_year": 3000000000}',
    '{"_comment": NaN, "output": "x"}',
    '{"input": NaN}',
    '{"top_n_year": NaN, "output": "x"}',
    '{"year_range": [2001, 2002, -Infinity]}',
]


def _add_random_padding(rng: random.Random, key: str | None) -> str | None:
    if key is None or rng.random() > 0.15:
        return key
    prefix = rng.choice([" ", "\t", WIDE_SPACE, "\x1c"])
    return prefix + key + rng.choice(["\n", NO_BREAK_SPACE, ""])


def _generate_cells(rng: random.Random) -> list[str | None]:
    level = 10 ** rng.uniform(1, 12.3)
    drift = rng.choice([-0.08, -0.03, 0, 0.01, 0.03])
    noise = rng.choice([0.01, 0.05, 0.05, 0.2]) if drift or rng.random() < 0.5 else 0
    first_index = rng.choice([0, 0, 0, 30, 45, 62])
    last_index = rng.choice([64, 64, 64, 61, 50, 3])
    edge_case_rate = rng.choice([0, 0, 0.03, 0.3])
    precision = rng.choice([1, 6, 6, 6])
    cells = []
    for index in range(len(YEARS)):
        level = min(max(level * (1 + drift + rng.uniform(-noise, noise)), 1), 4e12)
        value = round(float(f"{level:.{precision}g}") * 4) / 4
        cell = (
            rng.choice(EDGE_CASE_CELLS) if rng.random() < edge_case_rate else str(value)
        )
        cells.append(cell if first_index <= index <= last_index else None)
    return cells


def generate_wide_rows(rng: random.Random, count: int = 240) -> list[dict]:
    """Generate wide-format rows with sparse, partly negative IDs.

    The data is skewed: a third of the rows belong to one country.
    """
    rows = []
    for index, row_id in enumerate(rng.sample(range(-(10**15), 10**17), count)):
        name = (
            rng.choice(EDGE_CASE_NAMES)
            if rng.random() < 0.25
            else f"Land {rng.randrange(150)}"
        )
        id_values = [
            _add_random_padding(rng, SKEWED_COUNTRY if index % 3 == 0 else name),
            _add_random_padding(
                rng, rng.choice([None, "", *[f"K{rng.randrange(300):03}"] * 20])
            ),
            rng.choice(["GDP"] * 5 + [" GDP", "", None]),
            rng.choice(["NY"] * 12 + ["NY ", "", None]),
            _add_random_padding(
                rng, "Asia" if index % 3 == 0 else rng.choice(CONTINENTS)
            ),
        ]
        row = dict(
            zip(WIDE_SCHEMA.names, [row_id, *id_values, *_generate_cells(rng), None])
        )
        rows.append(rng.choice(rows) | {"row_id": row_id} if index % 20 == 19 else row)
    return rows


def _generate_file_records(
    rng: random.Random, wide: list[dict]
) -> tuple[list[str], list[list]]:
    years = range(rng.choice([1990, 2000]), rng.choice([2016, 2021, 2025]))
    columns = [
        *zip(ID_HEADERS, ID_COLUMNS),
        *((str(year), f"y{year}") for year in years),
        ("2020 est.", "y2020"),
    ]
    rng.shuffle(columns)
    rows = [
        [row[name] for _, name in columns]
        for row in rng.sample(wide, rng.randrange(1, 12))
    ]
    return [_add_random_padding(rng, header) for header, _ in columns], rows


def _generate_csv_body(rng: random.Random, wide: list[dict]) -> str:
    header, rows = _generate_file_records(rng, wide)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    )
    writer.writerows([header, *(row[: rng.choice([None] * 5 + [20])] for row in rows)])
    return rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue()


def _generate_json_body(rng: random.Random, wide: list[dict]) -> str:
    def to_json_value(header: str, cell: str | None) -> object:
        is_numeric = (
            header.strip().isdigit() and cell and cell.endswith((".0", ".25", ".75"))
        )
        return float(cell) if is_numeric else cell

    header, rows = _generate_file_records(rng, wide)
    rows = [list(map(to_json_value, header, row)) for row in rows]
    records = [
        {
            key: cell
            for key, cell in zip(header, row)
            if cell is not None or rng.random() < 0.8
        }
        for row in rows
    ]
    columns = dict(zip(header, zip(*rows)))
    document = rng.choice(
        [records, {"meta": {"data": 1}, "data": records}, {"data": columns}]
    )
    return json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def generate_file_rows(
    rng: random.Random, wide: list[dict], source_format: str
) -> list[dict]:
    """Generate rows for all edge-case files, then valid files in varied layouts, one duplicated."""
    formats = {
        "csv": (EDGE_CASE_CSV_FILES, _generate_csv_body),
        "json": (EDGE_CASE_JSON_FILES, _generate_json_body),
    }
    edge_case_bodies, generate_body = formats[source_format]
    files = [("odd", body) for body in edge_case_bodies]
    files += [
        (rng.choice(["north", "south"]), generate_body(rng, wide)) for _ in range(25)
    ]
    return [
        {
            "file_id": index * 1_000_003,
            "file_path": f"inbox/{source_format}/{subdir}/{index}.{source_format}",
            "received_at": datetime(2026, 1, 1) + timedelta(days=rng.uniform(0, 180)),
            "body": body,
        }
        for index, (subdir, body) in enumerate([*files, files[-1]], 1)
    ]


def generate_revision_rows(
    rng: random.Random, wide: list[dict], count: int = 1500
) -> list[dict]:
    """Generate revisions with tied timestamps, duplicates, and a third of the rows on a hot key."""
    rows = []
    for index in range(count):
        series = rng.choice(wide[:60])
        published_at = datetime(
            2026, rng.randint(1, 7), rng.choice([1, 8, 28])
        ) - rng.choice([timedelta(0), timedelta(microseconds=1), timedelta(hours=5)])
        delay_seconds = rng.choice([-3.5, 60.25, 86_400, 86_400.000001, 9_000_000])
        row = {name: series[name] for name in ID_COLUMNS} | {
            "revision_id": index * 7 % count,
            "continent": rng.choice([series["continent"]] * 4 + CONTINENTS[-7:]),
            "obs_year": rng.choice([None, 1999, 2000, 2015, 2019, 2020, 2020, 2025]),
            "raw_value": rng.choice(
                [series["y2019"], series["y2020"], rng.choice(EDGE_CASE_CELLS)]
            ),
            "published_at": published_at,
            "received_at": published_at + timedelta(seconds=delay_seconds),
        }
        hot_key = {"country_code": "HOT", "indicator_code": "NY", "obs_year": 2020}
        rows.append(row | hot_key if index % 3 == 0 else row)
    return rows + rng.choices(rows, k=count // 10)


def write_part_files(
    folder: Path, name: str, rows: list[dict], parts: int = 1, first: int = 0
) -> None:
    """Append part files to a table, numbered from ``first``. Each file is written atomically."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in range(parts):
        pq.write_table(
            pa.Table.from_pylist(rows[part::parts], SCHEMAS[name]),
            table_dir / "_arriving",
        )
        (table_dir / "_arriving").rename(table_dir / f"part-{first + part}.parquet")


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate randomly ordered rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    wide = generate_wide_rows(rng)
    tables = {
        "gdp_wide": wide,
        "csv_files": generate_file_rows(rng, wide, "csv"),
        "json_files": generate_file_rows(rng, wide, "json"),
        "gdp_revisions": generate_revision_rows(rng, wide),
        "job_configs": [
            {"config_id": config_id, "file_path": f"run_{config_id}.json", "body": body}
            for config_id, body in enumerate(EDGE_CASE_CONFIGS, 1)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all five edge-case tables as Parquet."""
    for name, rows in generate_edge_case_rows(seed).items():
        write_part_files(folder, name, rows, parts=3)
