from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Observation

from tests.samples import SALES_HEADER, write_landing_file, to_row_multiset
from tests.test_panel import EIGHT_ROW_PANEL, SALES
from tillgrid import (
    BadValueError,
    MissingColumnError,
    PanelSpec,
    WrongTypeError,
    panel_from_csv,
)
from tillgrid.cli import main
from tillgrid.jobs import JOBS
from tillgrid.model import PANEL_COLUMNS
from tillgrid.operators import narrowing
from tillgrid.plans.csv_job import CSV_FILES, load_csv_inputs
from tillgrid.plans.panel import panel_table
from tillgrid.session import with_settings

SPEC = PanelSpec(scoring_month=2)
TRAIN_LINES = [SALES_HEADER, *(",".join(map(str, row)) for row in SALES)]
OTHER_FILES = {
    "test.csv": ["ID,shop_id,item_id", "0,2,100", "1,59,400"],
    "shops.csv": [
        "shop_name,shop_id",
        '"Alpha Mall ""North""",2',
        "Omega Киоск,7",
        '"!Beta Street, 5",10',
        '"Gamma ""Plaza"", east",59',
    ],
    "items.csv": ["item_id,item_category_id", "100,0", "200,1", "300,9"],
    "item_categories.csv": [
        "item_category_name,item_category_id",
        "Books - Guides,0",
        "Films - Blu-Ray,1",
    ],
}


def write_csv_folder(input_dir: Path, train_lines: list[str] = TRAIN_LINES) -> str:
    input_dir.mkdir()
    for name, lines in {"train.csv": train_lines, **OTHER_FILES}.items():
        (input_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(input_dir)


@pytest.mark.parametrize(
    ("train", "error", "rule", "column"),
    [
        ([*TRAIN_LINES, "0,300,100,1.0,1.0"], WrongTypeError, "type", "shop_id"),
        ([*TRAIN_LINES, "0,web,100,1.0,1.0"], WrongTypeError, "type", "shop_id"),
        ([*TRAIN_LINES, "2,2,100,1.0,1.0"], BadValueError, "range", "date_block_num"),
        ([*TRAIN_LINES, "0,2,301,1.0,1.0"], BadValueError, "range", "item_id"),
        (
            [*TRAIN_LINES, "0,2,100,NA,1.0", TRAIN_LINES[1]],
            BadValueError,
            "missing",
            "item_price",
        ),
        ([*TRAIN_LINES, TRAIN_LINES[1]], BadValueError, "duplicate", "*"),
        (
            [f"{SALES_HEADER},discount", "0,2,100,1.0,1.0,-0.5"],
            BadValueError,
            "negative",
            "discount",
        ),
        (
            [line.rsplit(",", 1)[0] for line in TRAIN_LINES],
            MissingColumnError,
            "absent",
            "item_cnt_day",
        ),
    ],
)
def test_invalid_sales_fail_job_before_panel_is_written(
    spark, tmp_path, train, error, rule, column
):
    with pytest.raises(error) as exc_info:
        panel_from_csv(
            spark, write_csv_folder(tmp_path / "in", train), f"{tmp_path}/out", SPEC
        )
    assert (exc_info.value.rule, exc_info.value.column_name) == (rule, column)
    assert not (tmp_path / "out" / "panel").exists()


def test_reruns_after_crash_commit_one_complete_panel(
    spark, tmp_path, stop_before_commit
):
    input_dir = write_csv_folder(tmp_path / "in")
    output_dir = f"{tmp_path}/out"
    with stop_before_commit("panel"):
        panel_from_csv(spark, input_dir, output_dir, SPEC)
    assert not panel_table(spark, output_dir).exists()
    for _ in range(2):
        panel_from_csv(spark, input_dir, output_dir, SPEC)
        assert to_row_multiset(panel_table(spark, output_dir).read()) == Counter(
            EIGHT_ROW_PANEL
        )
    assert len(list(tmp_path.glob("out/panel/_commits/*.json"))) == 1
    assert to_row_multiset(
        spark.read.parquet(f"{output_dir}/panel").select(PANEL_COLUMNS)
    ) == Counter(EIGHT_ROW_PANEL)

    Path(input_dir, "train.csv").write_text(SALES_HEADER)
    assert panel_from_csv(spark, input_dir, output_dir, SPEC).count() == 2


def test_type_narrowing_does_not_rescan_loaded_inputs(spark, tmp_path, monkeypatch):
    choose_types = narrowing.choose_types
    scanned_files = []

    def choose_types_spy(df):
        scanned_files.append(df.inputFiles())
        return choose_types(df)

    monkeypatch.setattr(narrowing, "choose_types", choose_types_spy)
    panel = panel_from_csv(
        spark, write_csv_folder(tmp_path / "in"), f"{tmp_path}/out", SPEC
    )
    assert to_row_multiset(panel) == Counter(EIGHT_ROW_PANEL)
    assert scanned_files == [[]] * len(CSV_FILES)


@pytest.mark.parametrize(
    "shops",
    ["shop_name\nAlpha", "shop_name,floors\nAlpha,3"],
    ids=["text", "inferred number"],
)
def test_input_without_declared_numeric_columns_raises_for_missing_id(
    spark, tmp_path, shops
):
    input_dir = write_csv_folder(tmp_path / "in")
    Path(input_dir, "shops.csv").write_text(shops)
    with pytest.raises(MissingColumnError, match="shop_id"):
        panel_from_csv(spark, input_dir, f"{tmp_path}/out", SPEC)


@pytest.mark.parametrize(
    "lines",
    [
        [],
        ["NA,,NA,NaN,"],
        ["0,2,100,NaN,1", "0,2,100,NaN,1", ",127,40000,1e39,-Infinity"],
    ],
    ids=len,
)
def test_types_profiled_during_load_match_separate_scan(spark, tmp_path, lines):
    input_dir = write_csv_folder(tmp_path / "in", [SALES_HEADER, *lines])
    profiles = {name: Observation() for name in CSV_FILES}
    observed_df = load_csv_inputs(spark, input_dir, profiles=profiles).daily_sales
    from_observation = narrowing.narrow(observed_df, seen=profiles["daily_sales"])
    from_scan = narrowing.narrow(load_csv_inputs(spark, input_dir).daily_sales)
    assert (from_observation.types, from_observation.chosen.collect()) == (
        from_scan.types,
        from_scan.chosen.collect(),
    )


def test_large_catalog_file_is_split_across_tasks(spark, tmp_path):
    input_dir = write_csv_folder(tmp_path / "in")
    items = [
        "item_name,item_id,item_category_id",
        *(f'"a, ""b""",{item_id},0' for item_id in range(5_000)),
    ]
    Path(input_dir, "items.csv").write_text("\n".join(items))
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        catalog = load_csv_inputs(spark, input_dir).item_catalog
    assert len(catalog.inputFiles()) > 5 and catalog.count() == 5_000


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr("tillgrid.cli.get_session", lambda: spark)
    return main


def test_cli_builds_panel_and_reports_validation_errors(spark, command_line, tmp_path):
    command_line(
        [
            "csv-to-panel",
            write_csv_folder(tmp_path / "good"),
            f"{tmp_path}/out",
            "--scoring-month",
            "2",
        ]
    )
    with pytest.raises(SystemExit, match="rule 'duplicate'"):
        command_line(
            [
                "csv-to-panel",
                write_csv_folder(tmp_path / "bad", [*TRAIN_LINES, TRAIN_LINES[1]]),
                f"{tmp_path}/out",
            ]
        )
    assert to_row_multiset(panel_table(spark, f"{tmp_path}/out").read()) == Counter(
        EIGHT_ROW_PANEL
    )


def test_cli_lists_and_runs_jobs(spark, command_line, small_tables, tmp_path, capsys):
    command_line(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    command_line(
        [
            "run",
            "period_coverage",
            small_tables,
            "--scoring-month",
            "12",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 12


def test_cli_accepts_landing_and_contract_options(spark, command_line, tmp_path):
    write_landing_file(tmp_path / "landing", 1, [SALES_HEADER, "34,1,7,5,1"])
    (tmp_path / "contract.json").write_text('{"ranges": {"date_block_num": [0, 34]}}')
    options = [
        "--landing",
        f"{tmp_path}/landing",
        "--contract",
        f"{tmp_path}/contract.json",
    ]
    command_line(["run", "delivery_gate", *options, "--result", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").first().verdict == "valid"


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["sales_quarantine", "tables", "--scoring-month", "35"],
            "does not take --scoring-month",
        ),
        (
            ["monthly_totals", "tables", "--contract", "any.json"],
            "does not take --contract",
        ),
        (["stream_monthly_totals"], "needs --landing"),
    ],
)
def test_cli_rejects_unsupported_or_missing_job_options(
    command_line, arguments, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        command_line(["run", *arguments])
