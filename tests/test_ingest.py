"""Tests for validating and ingesting delivered files. The invalid lines are synthetic."""

from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.samples import (
    EDGE_CASE_SALES_FILES,
    SALES_HEADER,
    write_landing_file,
    list_files,
    to_row_multiset,
    make_sale,
    corrupt_file,
    write_fuzzed_csv_tables,
    write_tables,
)
from tillgrid import (
    SALES_CONTRACT,
    BadValueError,
    Contract,
    MissingColumnError,
    WrongTypeError,
)
from tillgrid.operators.narrowing import narrow
from tillgrid.operators.validation import count_violations
from tillgrid.plans.delivery_gate import (
    DeliveryTables,
    ingest_deliveries,
    delivery_gate,
)
from tillgrid.plans.ingest import (
    checked_ingest,
    csv_type_inference,
    load_and_validate_sales,
    sales_csv_scan,
)
from tillgrid.plans.validation import sales_quarantine
from tillgrid.streaming.ingest import read_quarantined_lines, stream_csv_ingest

VALID_LINES = [SALES_HEADER, "0,1,200,0.07,1", "33,59,22169,42980,669"]


def test_type_inference_matches_sql_on_fuzzed_lines(spark, tmp_path):
    tables = write_fuzzed_csv_tables(tmp_path)
    assert_matches_sql(
        csv_type_inference(spark, tables).toArrow(), csv_type_inference, tables
    )


def test_file_ingest_preserves_all_lines_and_never_misaligns_columns(spark, tmp_path):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    edge_case_lines = [
        "   ",
        "\t",
        "0,1,7,5,1\uffffjunk",
        "\ufffe0,1,7,5,1\ufffe",
        "\x000,1,7,5,1",
        SALES_HEADER,
        SALES_HEADER,
    ]
    swapped_column_lines = [
        "shop_id,date_block_num,item_id,item_price,item_cnt_day",
        "1,0,7,5,1",
        SALES_HEADER,
    ]
    write_landing_file(landing, 1, [SALES_HEADER, *edge_case_lines, ""])
    write_landing_file(landing, 2, swapped_column_lines)
    write_landing_file(
        landing, 3, [f"\ufeff{SALES_HEADER}", "0,1,7,5,1"], line_end="\r\n"
    )
    bad_lines = Counter(
        [
            *((1, line) for line in edge_case_lines),
            *((2, line) for line in swapped_column_lines),
        ]
    )

    scanned_df = sales_csv_scan(spark, str(landing))
    assert to_row_multiset(
        scanned_df.select("file_id", "bad_line")
    ) == bad_lines + Counter([(3, None)])
    verdicts = delivery_gate(spark, str(landing)).select("file_id", "verdict")
    assert dict(verdicts.collect()) == {1: "malformed", 2: "malformed", 3: "valid"}
    assert to_row_multiset(stream_csv_ingest(spark, str(landing), output)) == Counter(
        [(3, 0, 1, 7, 5.0, 1.0)]
    )
    assert (
        to_row_multiset(
            read_quarantined_lines(spark, output).select("file_id", "line_text")
        )
        == bad_lines
    )


def test_validation_jobs_use_custom_contract(spark, tmp_path):
    landing = tmp_path / "landing"
    extended_contract = SALES_CONTRACT.with_id_limit("date_block_num", 34)
    write_landing_file(landing, 1, [SALES_HEADER, "34,1,7,5,1"])
    tables = write_tables(
        tmp_path / "tables", daily_sales=[make_sale(34, 1, 7), make_sale(35, 1, 7)]
    )
    assert (
        delivery_gate(spark, str(landing), contract=extended_contract).first().verdict
        == "valid"
    )
    assert (
        stream_csv_ingest(spark, str(landing), contract=extended_contract).count() == 1
    )
    assert [
        row.date_block_num
        for row in sales_quarantine(spark, tables, contract=extended_contract).collect()
    ] == [35]


@pytest.mark.parametrize(
    ("line", "error", "rule", "column"),
    [
        ("0,1,200", BadValueError, "malformed", "*"),
        ("0,1,200,65504,1", WrongTypeError, "type", "item_price"),
        ("0,1,200,42980.001,1", BadValueError, "range", "item_price"),
        ("0,1,200,0.070,1.0", BadValueError, "duplicate", "*"),
    ],
)
def test_validation_raises_for_first_violated_rule(
    spark, tmp_path, line, error, rule, column
):
    write_landing_file(tmp_path, 1, VALID_LINES)
    write_landing_file(tmp_path, 2, [SALES_HEADER, line])
    with pytest.raises(error) as exc_info:
        load_and_validate_sales(spark, str(tmp_path)).table()
    assert (exc_info.value.rule, exc_info.value.column_name) == (rule, column)
    assert exc_info.value.report.count() == 22


def test_absent_contract_column_raises_missing_column_error(spark, tmp_path):
    write_landing_file(tmp_path, 1, VALID_LINES)
    with pytest.raises(MissingColumnError, match="discount"):
        load_and_validate_sales(
            spark, str(tmp_path), Contract(types={"discount": "float16"})
        )


@pytest.mark.parametrize("stopped_at", DeliveryTables._fields)
def test_files_are_ingested_exactly_once_after_failure_at_any_commit(
    spark, tmp_path, stop_before_commit, stopped_at
):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    write_landing_file(landing, 1, VALID_LINES)
    write_landing_file(landing, 2, [*VALID_LINES, "0,60,200,1,1"])
    with stop_before_commit(stopped_at):
        ingest_deliveries(spark, str(landing), output, SALES_CONTRACT)
    write_landing_file(landing, 3, VALID_LINES)
    for _ in range(2):
        verdicts = ingest_deliveries(spark, str(landing), output, SALES_CONTRACT)

    delivery_tables = DeliveryTables.at(spark, output)
    assert to_row_multiset(verdicts.select("file_id", "verdict")) == Counter(
        [(1, "valid"), (2, "range"), (3, "valid")]
    )
    assert to_row_multiset(
        delivery_tables.accepted.read().select("file_id")
    ) == Counter({(1,): 2, (3,): 2})
    assert to_row_multiset(
        delivery_tables.refused.read().drop("line_text", "file", "run")
    ) == Counter({(2, "range", "shop_id"): 3})


def test_file_without_file_id_is_quarantined(spark, tmp_path):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    write_landing_file(landing, 1, VALID_LINES)
    (landing / "stray [1] 100%, {ж}*.csv").write_text(
        f"{SALES_HEADER}\n0,1,7,5,1\nbroken\n"
    )
    verdicts = to_row_multiset(delivery_gate(spark, str(landing), output))
    assert verdicts == Counter(
        [(1, 2, "valid", 0, None), (None, 1, "unnumbered", 2, None)]
    )
    rejected_df = (
        DeliveryTables.at(spark, output).refused.read().filter("file like '%/stray%'")
    )
    assert to_row_multiset(rejected_df.select("line_text")) == Counter(
        [("0,1,7,5,1",), ("broken",)]
    )


def test_rerun_reads_only_new_or_modified_files_without_data_loss(spark, tmp_path):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    invalid_lines = [SALES_HEADER, "0,60,7,5,1"]
    for file_id, lines in enumerate([VALID_LINES, invalid_lines, invalid_lines], 1):
        write_landing_file(landing, file_id, lines)
    delivery_gate(spark, str(landing), output)

    for file_id in 1, 3:
        corrupt_file(landing / f"file_id={file_id}/delivery.csv")
    (landing / "file_id=1/afterthought.csv").write_text(f"{SALES_HEADER}\n5,5,5,5,5\n")
    (landing / "file_id=2/delivery.csv").write_text(f"{SALES_HEADER}\n0,6,7,5,1\n")
    expected = [(1, 2, "valid", 0, None), (1, 1, "late", 1, None)]
    expected += [(2, 1, "valid", 0, None), (3, 1, "range", 1, "shop_id")]
    assert to_row_multiset(delivery_gate(spark, str(landing), output)) == Counter(
        expected
    )
    delivery_tables = DeliveryTables.at(spark, output)
    assert to_row_multiset(
        delivery_tables.accepted.read().select("file_id", "shop_id")
    ) == Counter([(1, 1), (1, 59), (2, 6)])
    assert (
        delivery_tables.refused.read().filter("verdict = 'late'").first().line_text
        == "5,5,5,5,5"
    )

    files_before = list_files(output)
    assert (
        to_row_multiset(delivery_gate(spark, str(landing), output)) == Counter(expected)
        and list_files(output) == files_before
    )


def test_file_modified_after_interrupted_run_is_revalidated(
    spark, tmp_path, stop_before_commit
):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    write_landing_file(landing, 1, VALID_LINES)
    with stop_before_commit("verdicts"):
        delivery_gate(spark, str(landing), output)
    (landing / "file_id=1/delivery.csv").write_text(f"{SALES_HEADER}\nbroken\n")
    assert delivery_gate(spark, str(landing), output).first().verdict == "malformed"
    assert DeliveryTables.at(spark, output).accepted.read().isEmpty()


@pytest.mark.parametrize(
    "last_id", [7, 2**40], ids=["all files headed", "one file without header"]
)
def test_violation_counts_collected_during_load_match_separate_scans(
    spark, tmp_path, last_id
):
    for file_id, lines in EDGE_CASE_SALES_FILES.items():
        if file_id <= last_id:
            write_landing_file(tmp_path, file_id, lines)
    scanned_df = sales_csv_scan(spark, str(tmp_path))
    sales = scanned_df.filter("bad_line is null").drop("file_id", "bad_line")
    expected = [("malformed", "*", scanned_df.count() - sales.count())]
    expected += count_violations(sales, SALES_CONTRACT, narrow(sales).types).collect()
    assert [
        row[:3]
        for row in load_and_validate_sales(spark, str(tmp_path)).report.collect()
    ] == expected
