"""Small input tables for tests. All rows, including the deliberately malformed CSV lines, are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NAN = float("nan")
SALES_HEADER = "date_block_num,shop_id,item_id,item_price,item_cnt_day"
ITEM_HEADER = "item_name,item_id,item_category_id"

_LINES_SCHEMA = {"file_id": "int64", "line_no": "int64", "line_text": "string"}
SCHEMAS = {
    "daily_sales": {
        "date_block_num": "int32",
        "shop_id": "int64",
        "item_id": "int64",
        "item_price": "double",
        "item_cnt_day": "double",
        "sale_date": "date32",
        "received_at": "timestamp[us]",
    },
    "scoring_pairs": {"id": "int64", "shop_id": "int64", "item_id": "int64"},
    "shops": {"shop_id": "int64", "shop_name": "string"},
    "item_catalog": {
        "item_id": "int64",
        "item_name": "string",
        "item_category_id": "int64",
    },
    "item_categories": {"item_category_id": "int64", "item_category_name": "string"},
    "sales_csv_lines": _LINES_SCHEMA,
    "item_csv_lines": _LINES_SCHEMA,
}


def to_row_multiset(df: DataFrame) -> Counter:
    """Collect a small DataFrame into a multiset of row tuples."""
    return Counter(map(tuple, df.collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def corrupt_file(path: Path) -> None:
    """Corrupt a file but preserve its size and timestamps, so only a job that reads it can detect the change."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table_name].items())
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, **rows: list[tuple]) -> str:
    """Write all input tables to ``directory``. Tables not passed in ``rows`` are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            directory / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(directory)


def make_sale(
    month, shop_id, item_id, units=1.0, price=10.0, received: str | None = None
) -> tuple:
    """Build a sales row dated the 10th of ``month``. ``received`` defaults to 20:00 on the same day."""
    sale_date = date(2021 + (month or 0) // 12, (month or 0) % 12 + 1, 10)
    received_at = (
        datetime.fromisoformat(received)
        if received
        else datetime.combine(sale_date, time(20))
    )
    return month, shop_id, item_id, price, units, sale_date, received_at


def make_archive_rows(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_landing_file(
    landing_dir: Path, file_id: int, lines: list[str], line_end: str = "\n"
) -> None:
    partition_dir = landing_dir / f"file_id={file_id}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "delivery.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )


EDGE_CASE_SALES_FILES = {
    1: [
        SALES_HEADER,
        "0,1,100,0.07,1",
        "33,59,200,42980,669.0",
        "",
        "007,1,100,5.50,-0",
    ],
    2: [SALES_HEADER],
    3: [SALES_HEADER, "0,1,100,5,1", "0,1,100,5.0,1.00", "0,1,100,05,1"],
    4: [SALES_HEADER, "0,1,100,NA,1", "0,,100,5,1", ",,,,", "NA,NA,NA,NA,NA"],
    5: [
        SALES_HEADER,
        "0,1,100,0.069999999,1",
        "0,60,100,5,670",
        "0,1,,5,-1",
        "0,1,100,42980.001,1",
    ],
    6: [
        SALES_HEADER,
        SALES_HEADER,
        "0,1,100,5,1",
        " ",
        "\t",
        "0;1;100;5;1",
        "0,1,100,5",
        "0,1,100,5,1,",
        " 0,1,100,5,1",
        "0,1,100,5,1 ",
        "+0,1,100,5,1",
        "0.0,1,100,5,1",
        "0,1,100,1e3,1",
        "0,1,100,.5,1",
        "0,1,100,5.,1",
        "0,1,100,NaN,1",
        '"0",1,100,5,1',
        '0,1,100,5,"1',
        "#0,1,100,5,1",
        "0,1,١٠٠,5,1",
        "0,1,9223372036854775808,5,1",
        "1," * 30_000,
    ],
    7: [SALES_HEADER, "127,-128,9223372036854775807,65504.0,1" + "0" * 39],
    2**40: ["0,1,100,5,1", "1,1,100,5,1"],
}
EDGE_CASE_ITEM_FILES = {
    1: [
        ITEM_HEADER,
        "first name,100,0",
        '"Книга ""Один"", том 2",200,1',
        "#hash 🎁,300,NA",
        "back\\slash\\,400,",
        '"ends in backslash\\",500,2',
        "  spaced  ,600,2",
        '"""",700,"3"',
        '"",800,""',
        '"NA",900,1',
        "no id,,1",
        "",
        '"' + 'x""' * 20_000 + '",1000,1',
    ],
    2: [ITEM_HEADER, ITEM_HEADER, '"unclosed,1,1', 'bare"quote,1,1', '"a"b,1,1'],
    3: [ITEM_HEADER, "a,1", "a,1,1,1", "a,1.0,1", "a, 1,1", " "],
    9: [ITEM_HEADER, *(f"name {i},100,{i}" for i in range(40))],
    10: [ITEM_HEADER, "last but one,100,1", "last,100,NA", ",-1,", "Same,7,0"],
}


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build table rows with nulls, NaN, duplicates, unknown and very large ids, fractions, empty months and skew."""
    rng = random.Random(7)
    shops = [0, 2, 10, 11, 12, 59, 60, -1]
    items = [-1, 7, 100, 200, 300, 400, 22169, 22170, 2**40, 2**40 + 1]

    def inject_missing(value, *missing_values):
        return rng.choice([None, *missing_values]) if rng.random() < 0.05 else value

    sales = []
    for _ in range(900):
        item_index = rng.randrange(len(items))
        month = rng.choice(
            [
                -1,
                34,
                *(month for month in range(2 * item_index, 34) if month not in (5, 20)),
            ]
        )
        sale_date = make_sale(month, 0, 0)[5] + timedelta(rng.randrange(-9, 19))
        delay = timedelta(
            rng.choice([0, 0, 0, 0, 1, 2, 30, 400]), rng.choice([0, 9_000, 86_399])
        )
        sales.append(
            (
                inject_missing(month),
                inject_missing(rng.choice(shops)),
                inject_missing(items[item_index]),
                inject_missing(
                    rng.choice(
                        [-1, 0, 0.07, 9.99, 10, 10, 12, 50, 50.01, 2049, 42980, 70000]
                    ),
                    NAN,
                ),
                inject_missing(
                    rng.choice([-3, 0, 0.25, 0.5, 1, 1, 1, 2, 19.75, 25, 669, 670]), NAN
                ),
                inject_missing(sale_date),
                datetime.combine(sale_date, time()) + delay,
            )
        )
    redelivered_rows = [
        (*row[:6], row[6] + timedelta(rng.choice([1, 500])))
        for row in rng.sample(sales, 60)
    ]
    cutoff_boundary_rows = [
        make_sale(23, 2, 23, received="2023-01-01"),
        make_sale(31, 2, 31, received="2023-08-16"),
        make_sale(33, 33, 33, received="2023-10-16"),
        make_sale(3, 2, 100, received="2021-05-06"),
        make_sale(3, 2, 100, received="2021-05-05 23:59:59.999999"),
    ]
    sales += [
        *rng.choices(sales, k=90),
        *redelivered_rows,
        *cutoff_boundary_rows,
        *[make_sale(12, 2, 100)] * 500,
    ]
    sales_lines = make_archive_rows(EDGE_CASE_SALES_FILES)
    item_lines = make_archive_rows(EDGE_CASE_ITEM_FILES)
    for rows in (sales, sales_lines, item_lines):
        rng.shuffle(rows)

    pairs = [
        (shop, item) for shop in (2, 10, 58) for item in (100, 200, 999, 2**40)
    ] + [(2, 100)]
    return {
        "daily_sales": sales,
        "scoring_pairs": [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "shops": [
            (0, '!Ёлкино ТЦ "Один", 2'),
            (2, "ёлкино тц один 2"),
            (7, "!!Zeta\nsecond line"),
            (8, ""),
            (9, "NA"),
            (10, None),
            (11, " leading space"),
            (12, "..."),
            (13, "😀 Kiosk"),
            (14, "Ｚ Kiosk"),
            (59, "No space"),
        ],
        "item_catalog": [
            (7, "Same", 0),
            (100, 'Quote ", comma, and \\', 0),
            (200, None, 1),
            (300, "two\nlines", 99),
            (400, "", None),
            (22169, "x" * 5_000, 3),
            (2**40, "NA", 4),
        ],
        "item_categories": [
            (0, "Books - Guides - Old"),
            (1, "Blu-Ray"),
            (2, "books - Guides "),
            (3, None),
            (4, "Games - "),
            (5, " - Loose"),
        ],
        "sales_csv_lines": sales_lines,
        "item_csv_lines": item_lines,
    }


def write_fuzzed_csv_tables(directory: Path) -> str:
    """Write tables whose archived CSV lines are randomly generated from edge-case fragments."""
    rng = random.Random(5)
    edge_case_fragments = [
        *'",.- \t\\#+e\r\x00\x85\u2028\ufeff\uffff',
        '""',
        '"a,b"',
        "NA",
        "ж",
        "9" * 19,
    ]
    fragments = [*edge_case_fragments, *["1", "23"] * 20]

    def generate_files(header: str) -> dict[int, list[str]]:
        def generate_line() -> str:
            return ",".join(
                "".join(rng.choices(fragments, k=rng.randrange(3)))
                for _ in header.split(",")
            )

        return {
            num_lines: [header, *(generate_line() for _ in range(num_lines))]
            for num_lines in (1, 2, 3, 5, 20_000)
        }

    return write_tables(
        directory,
        sales_csv_lines=make_archive_rows(generate_files(SALES_HEADER)),
        item_csv_lines=make_archive_rows(generate_files(ITEM_HEADER)),
    )
