"""Tests for CSV ingestion with schema inference and evolution. All files, including malformed ones, are synthetic."""

import gzip
from collections import Counter

import pytest

from tests.samples import list_files, to_row_multiset, corrupt_file
from tillgrid import BadValueError, infer_csv
from tillgrid.plans.evolving import (
    evolving_csv_ingest,
    loaded_table,
    read_malformed_lines,
)
from tillgrid.session import with_settings
from tillgrid.sources import headers
from tillgrid.sources.inference import parse_files

MIXED_SCHEMA_FILES = {
    "2021/january.csv": "shop_id,item_id,units\n1,300,2\n1,300,2\n",
    "2021/march [copy] 100%.csv": "\nshop_id,item_id,units\r\n2,,NA\r\n",
    "2022.csv": 'units,Item_ID,shop_id,note\n0.5,9007199254740993,3,"a ""b"", c"\n',
    "2023.csv": "\N{BYTE ORDER MARK}net.margin,note,shop_id,unused\n-7,007,127,\n",
}


def write(directory, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {"a.csv": "shop_id,item_id\n1,100\n", "b.csv": "item_id,shop_id\n300,2\n"}
    df = infer_csv(spark, write(tmp_path, files))
    assert df.dtypes == [("shop_id", "int"), ("item_id", "int")]
    assert to_row_multiset(df) == Counter([(1, 100), (2, 300)])


def test_merges_mixed_schemas_into_one_downcast_table(spark, tmp_path, caplog):
    report = evolving_csv_ingest(
        spark, write(tmp_path / "landing", MIXED_SCHEMA_FILES), f"{tmp_path}/out"
    )
    assert report.collect() == [
        ("shop_id", "int16", 5, 0, 0, 1.0, 127.0),
        ("item_id", "int64", 5, 2, 0, 300.0, float(2**53)),
        ("units", "float16", 5, 2, 0, 0.5, 2.0),
        ("note", "string", 5, 3, None, None, None),
        ("net.margin", "int8", 5, 4, 1, -7.0, -7.0),
        ("unused", "float64", 5, 5, 0, None, None),
    ]
    assert "rule 'negative' is broken in: net.margin (1)" in caplog.text
    df = loaded_table(spark, f"{tmp_path}/out").read()
    assert [dtype for _, dtype in df.dtypes] == [
        "smallint",
        "bigint",
        "float",
        "string",
        "tinyint",
        "double",
    ]
    assert to_row_multiset(df) == Counter(
        [
            *[(1, 300, 2.0, None, None, None)] * 2,
            (2, None, None, None, None, None),
            (3, 2**53 + 1, 0.5, 'a "b", c', None, None),
            (127, None, None, "007", -7, None),
        ]
    )


def test_infers_common_type_across_schemas_with_exclusive_bounds(spark, tmp_path):
    cases = {
        ("-127", "+126"): "int8",
        ("-128", "NaN"): "int16",
        ("32767", " 1 "): "int32",
        ("0", "2147483647"): "int64",
        ("0", "9223372036854775807"): "int64",
        ("0", "9223372036854775808"): "string",
        ("0.5", "9223372036854775808"): "float32",
        ("1", "1.0"): "float16",
        ("-65504.0", ".5"): "float32",
        ("3.4028234663852886E38", ""): "float64",
        ("-Infinity", "1"): "float64",
        ("NaN", '""'): "float64",
        ("1", "1d"): "string",
        ("2023-01-01", "NA"): "string",
    }
    columns = [(f"c{i}", *values) for i, values in enumerate(cases)]
    names, first_row, second_row = zip(*columns, strict=True)
    files = {"a.csv": [names, first_row], "b.csv": [names[::-1], second_row[::-1]]}
    landing = write(
        tmp_path,
        {name: "\n".join(map(",".join, lines)) for name, lines in files.items()},
    )
    assert [
        row.narrow_type for row in evolving_csv_ingest(spark, landing).collect()
    ] == list(cases.values())


def test_large_files_are_split_and_job_count_is_independent_of_file_count(
    spark, tmp_path
):
    def count_spark_jobs(num_files: int) -> int:
        files = {
            f"{i}.csv": "a,b\n1,2\n" if i % 2 else "b,a\n2,1\n"
            for i in range(num_files)
        }
        landing = write(
            tmp_path / str(num_files), files | {"large.csv": "b,a\n" + "2,1\n" * 2_000}
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", landing)
        with with_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
            df = infer_csv(spark, landing)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (
            to_row_multiset(df.select("a", "b")) == {(1, 2): num_files + 2_000}
            and len(df.inputFiles()) >= num_files + 8
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(landing))

    assert count_spark_jobs(30) == count_spark_jobs(2)


def test_rejects_line_with_wrong_field_count(spark, tmp_path):
    with pytest.raises(BadValueError, match=r"ragged\.csv does not fit"):
        infer_csv(
            spark,
            write(tmp_path, {"fine.csv": "a,b\n1,2\n", "ragged.csv": "a,b\n1,2,3\n"}),
        )


def test_incremental_load_reads_only_new_files_and_widens_schema_in_place(
    spark, tmp_path, stop_before_commit
):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    evolving_csv_ingest(
        spark, write(landing, {"1.csv": "shop_id,units\n1,0.5\n"}), output
    )
    initial_files = set(loaded_table(spark, output).read().inputFiles())
    corrupt_file(landing / "1.csv")
    write(landing, {"2.csv": "discount,SHOP_ID\n-5,70000\n"})

    with pytest.raises(BadValueError, match=r"discount \(1\)") as exc_info:
        evolving_csv_ingest(spark, str(landing), output, refuse_negatives=True)
    with stop_before_commit("loaded_rows"):
        evolving_csv_ingest(spark, str(landing), output)
    assert to_row_multiset(loaded_table(spark, output).read()) == Counter([(1, 0.5)])

    report = evolving_csv_ingest(spark, str(landing), output).collect()
    df = loaded_table(spark, output).read()
    assert report == exc_info.value.report.collect() and report[0] == (
        "shop_id",
        "int32",
        2,
        0,
        0,
        1.0,
        70000.0,
    )
    assert to_row_multiset(df) == Counter(
        [(1, 0.5, None), (70000, None, -5)]
    ) and initial_files < set(df.inputFiles())
    assert df.filter("shop_id < 70000").count() == 1

    files_before = list_files(output)
    assert (
        evolving_csv_ingest(spark, str(landing), output).collect() == report
        and list_files(output) == files_before
    )


def test_incompatible_type_or_modified_file_triggers_full_reload(spark, tmp_path):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    steps = [
        ("1.csv", "007", [7]),
        ("2.csv", "B2", ["007", "B2"]),
        ("2.csv", "8", [7, 8]),
    ]
    for name, value, expected in steps:
        evolving_csv_ingest(spark, write(landing, {name: f"code\n{value}\n"}), output)
        assert to_row_multiset(loaded_table(spark, output).read()) == Counter(
            zip(expected)
        )


def test_handles_directories_without_data_rows(spark, tmp_path):
    assert evolving_csv_ingest(spark, str(tmp_path)).collect() == []
    assert (
        evolving_csv_ingest(
            spark, write(tmp_path, {"empty.csv": "", "blank.csv": "\n \n"})
        ).collect()
        == []
    )
    report = evolving_csv_ingest(spark, write(tmp_path, {"header.csv": "a\n"}))
    assert report.collect() == [("a", "float64", 0, 0, 0, None, None)]


def test_renamed_column_maps_to_existing_column(spark, tmp_path):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    evolving_csv_ingest(
        spark,
        write(
            landing, {"1.csv": "shop_id,units\n1,5\n", "2.csv": "Qty,shop_id\n6,2\n"}
        ),
        output,
    )
    assert loaded_table(spark, output).read().columns == ["shop_id", "units", "Qty"]

    evolving_csv_ingest(spark, str(landing), output, renames={"QTY": "units"})
    assert to_row_multiset(loaded_table(spark, output).read()) == Counter(
        [(1, 5), (2, 6)]
    )

    corrupt_file(landing / "1.csv")
    evolving_csv_ingest(
        spark, str(landing), output, renames={"qty": "units", "store": "shop_id"}
    )
    report = evolving_csv_ingest(
        spark, write(landing, {"3.csv": "store,qty\n3,-700\n"}), output
    )
    assert report.collect() == [
        ("shop_id", "int8", 3, 0, 0, 1.0, 3.0),
        ("units", "int16", 3, 0, 1, -700.0, 6.0),
    ]
    with pytest.raises(
        BadValueError, match="2 columns of one header stand for 'units'"
    ):
        evolving_csv_ingest(
            spark, write(landing, {"4.csv": "units,qty\n1,2\n"}), output
        )
    assert to_row_multiset(loaded_table(spark, output).read()) == Counter(
        [(1, 5), (2, 6), (3, -700)]
    )


def test_malformed_lines_are_quarantined_once_and_excluded_from_type_inference(
    spark, tmp_path, stop_before_commit
):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"

    def ingest(files: dict[str, str]) -> list:
        return evolving_csv_ingest(
            spark, write(landing, files), output, set_aside_ragged=True
        ).collect()

    def read_quarantine() -> list[tuple]:
        return sorted(
            (row.file.rpartition("/")[2], row.line_text)
            for row in read_malformed_lines(spark, output).collect()
        )

    initial_bad_lines = [("1.csv", "-900,x,3"), ("1.csv", "total")]
    report = ingest({"1.csv": "a,b\n1,2\n-900,x,3\ntotal\n"})
    assert report == [
        ("a", "int8", 1, 0, 0, 1.0, 1.0),
        ("b", "int8", 1, 0, 0, 2.0, 2.0),
    ]
    with stop_before_commit("loaded_rows"):
        ingest({"2.csv": "b,a\n4,3\n5\n"})
    assert read_quarantine() == initial_bad_lines
    ingest({})
    assert read_quarantine() == [*initial_bad_lines, ("2.csv", "5")]

    ingest({"1.csv": "a,b\n1,2\n7,8\n"})
    assert read_quarantine() == [("2.csv", "5")]
    assert to_row_multiset(loaded_table(spark, output).read()) == Counter(
        [(1, 2), (7, 8), (3, 4)]
    )


@pytest.mark.parametrize("split_bytes", [200, 1 << 20], ids=["split", "whole"])
def test_malformed_multiline_records_are_quarantined_intact(
    spark, tmp_path, split_bytes
):
    valid_records = '1,"two\nlines"\n' * 20
    landing = write(
        tmp_path,
        {"notes.csv": f'id,note\n{valid_records}2,"one\ntoo",many\n{valid_records}'},
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        parsed = parse_files(spark, landing, multi_line=True, set_aside_ragged=True)
    assert to_row_multiset(parsed.fields) == {("1", "two\nlines"): 40} and (
        parsed.row_count,
        parsed.ragged_count,
    ) == (40, 1)
    assert parsed.ragged.first().line_text == '2,"one\ntoo",many'


def test_reads_large_file_header_without_full_scan(spark, tmp_path, monkeypatch):
    landing = write(
        tmp_path,
        {
            "a.csv": "x,y\n1,2\n",
            "b.csv": "\ny,x\n" + "2,1\n" * 500,
            "blank.csv": "\n" * 2_000,
        },
    )
    # Truncate the gzip file so that a full scan fails.
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"x,y\n" + b"1,2\n" * 3_000_000)[:-100]
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        with pytest.raises(Exception, match=r"c\.csv\.gz"):
            headers.group_files_by_header(spark, landing)
        monkeypatch.setattr(headers, "SMALL_FILE_BYTES", 1_000)
        file_groups = headers.group_files_by_header(spark, landing)
    assert [[path.rpartition("/")[2] for path in paths] for paths in file_groups] == [
        ["a.csv", "c.csv.gz"],
        ["b.csv"],
    ]
