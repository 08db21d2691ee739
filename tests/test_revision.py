from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.samples import (
    list_files,
    make_edge_case_rows,
    to_row_multiset,
    make_sale,
    corrupt_file,
    write_tables,
)
from tillgrid import BadValueError, Contract, MissingColumnError, WrongTypeError
from tillgrid.cli import main
from tillgrid.maintenance.revision import (
    contract_revision_impact,
    contract_revision_rollout,
    revert_revision,
    revise_contract,
    revision_history,
    verdict_changes_table,
)
from tillgrid.model import RECEIVED, SALE_COLUMNS
from tillgrid.plans.validation import (
    read_accepted_sales,
    get_active_contract,
    sales_quarantine,
    validated_sales_table,
)

OLD_CONTRACT = Contract(
    types={"shop_id": "int64"},
    ranges={"date_block_num": (0, 33), "item_price": (0.07, 100)},
)
NEW_CONTRACT = replace(
    OLD_CONTRACT, ranges={"date_block_num": (0, 34), "item_price": (1, 100)}
)
SALES = [
    *[make_sale(0, 1, 7)] * 2,
    *[make_sale(34, 1, 7)] * 3,
    *[make_sale(1, 1, 7, price=0.5)] * 2,
    make_sale(34, None, 7),
    make_sale(34, 1, 7, price=0.5),
]
EXPECTED_CHANGES = Counter(
    [
        (34, "range", "accepted"),
        *[(34, "range", "duplicate")] * 2,
        (1, "accepted", "range"),
        (1, "duplicate", "range"),
        (34, "range", "missing"),
    ]
)


def verdicts(changes_df) -> Counter:
    return to_row_multiset(
        changes_df.select("date_block_num", "old_verdict", "new_verdict")
    )


def reference_split(sales: list[tuple], contract: Contract) -> list[tuple]:
    """Validate rows in plain Python, appending the rejection reason, violating column and outcome to each."""
    seen, validated_rows = set(), []
    for row in (
        tuple(value if value == value else None for value in row) for row in sales
    ):
        values = dict(zip([*SALE_COLUMNS, RECEIVED], row, strict=True))
        numeric_values = {
            name: value
            for name, value in values.items()
            if isinstance(value, int | float)
        }
        violations = [
            ("range", name)
            for name, (low, high) in contract.ranges.items()
            if name in numeric_values
            and (
                numeric_values[name] < low
                or (high is not None and numeric_values[name] > high)
            )
        ]
        violations += [
            ("negative", name)
            for name in numeric_values
            if contract.forbids_negatives and numeric_values[name] < 0
        ]
        violations += [
            ("missing", name)
            for name in values
            if contract.check_missing and values[name] is None
        ]
        violations += [("duplicate", None)] * (
            contract.check_duplicates and row in seen
        )
        validated_rows.append(
            (*row, *violations[0], "quarantine")
            if violations
            else (*row, None, None, "accepted")
        )
        seen.add(row)
    return validated_rows


def test_successive_revisions_match_full_revalidation(spark, odd_tables, tmp_path):
    sales = make_edge_case_rows()["daily_sales"]
    output = str(tmp_path)
    assert contract_revision_rollout(
        spark, odd_tables, output, OLD_CONTRACT, OLD_CONTRACT
    ).isEmpty()
    contracts = [
        NEW_CONTRACT,
        NEW_CONTRACT.without("duplicate"),
        OLD_CONTRACT.without("missing", "negative"),
        Contract(ranges={"shop_id": (2, None)}),
        Contract(check_missing=False, check_duplicates=False),
        OLD_CONTRACT,
    ]
    before = reference_split(sales, OLD_CONTRACT)
    for contract in contracts:
        changes_df, after = revise_contract(spark, output, contract), reference_split(
            sales, contract
        )
        transitions = [
            (*a[:7], a[7] or "accepted", b[7] or "accepted")
            for a, b in zip(before, after, strict=True)
        ]
        assert to_row_multiset(changes_df) == Counter(
            row for row in transitions if row[7] != row[8]
        )
        table, before = validated_sales_table(spark, output), after
        assert (
            to_row_multiset(table.read()) == Counter(after)
            and get_active_contract(table) == contract
        )


@pytest.mark.parametrize("stopped_at", ["verdict_changes", "screened_sales"])
def test_rollout_is_idempotent_after_interrupted_commit(
    spark, tmp_path, stop_at_commit, stopped_at
):
    tables = write_tables(tmp_path / "tables", daily_sales=SALES)
    output = f"{tmp_path}/out"
    sales_quarantine(spark, tables, output, OLD_CONTRACT)
    with stop_at_commit(stopped_at):
        contract_revision_rollout(spark, tables, output, NEW_CONTRACT, OLD_CONTRACT)
    table = validated_sales_table(spark, output)
    assert to_row_multiset(table.read()) == Counter(
        reference_split(SALES, get_active_contract(table))
    )

    assert (
        verdicts(
            contract_revision_rollout(spark, tables, output, NEW_CONTRACT, OLD_CONTRACT)
        )
        == EXPECTED_CHANGES
    )
    files_before = list_files(output)
    assert (
        verdicts(
            contract_revision_rollout(spark, tables, output, NEW_CONTRACT, OLD_CONTRACT)
        )
        == EXPECTED_CHANGES
    )
    assert (
        contract_revision_rollout(
            spark, tables, output, NEW_CONTRACT, NEW_CONTRACT
        ).isEmpty()
        and list_files(output) == files_before
    )
    assert to_row_multiset(table.read()) == Counter(
        reference_split(SALES, NEW_CONTRACT)
    )
    assert verdicts(verdict_changes_table(spark, output).read()) == EXPECTED_CHANGES


def test_widening_range_does_not_read_or_rewrite_accepted_rows(spark, tmp_path):
    tables = write_tables(tmp_path / "tables", daily_sales=SALES)
    output = f"{tmp_path}/out"
    sales_quarantine(spark, tables, output, OLD_CONTRACT)
    accepted_files = {
        path: path.read_bytes() for path in tmp_path.rglob("outcome=accepted/*.parquet")
    }
    for path in accepted_files:
        corrupt_file(path)
    revise_contract(
        spark,
        output,
        replace(
            OLD_CONTRACT, ranges={**OLD_CONTRACT.ranges, "date_block_num": (0, 34)}
        ),
    )
    for path, content in accepted_files.items():
        path.write_bytes(content)
    assert {path.as_uri().replace("%3D", "=") for path in accepted_files} < set(
        read_accepted_sales(spark, output).inputFiles()
    )
    assert to_row_multiset(
        read_accepted_sales(spark, output).select("date_block_num")
    ) == {(0,): 1, (1,): 1, (34,): 2}


@pytest.mark.parametrize(
    ("faulty", "error", "column"),
    [
        (
            replace(NEW_CONTRACT, types={"item_price": "int64"}),
            WrongTypeError,
            "item_price",
        ),
        (
            replace(NEW_CONTRACT, types={"discount": "float64"}),
            MissingColumnError,
            "discount",
        ),
        (
            replace(NEW_CONTRACT, ranges={"reason": (0, 1)}),
            MissingColumnError,
            "reason",
        ),
    ],
)
def test_invalid_contract_raises_before_any_write(
    spark, tmp_path, faulty, error, column
):
    tables = write_tables(tmp_path / "tables", daily_sales=SALES)
    output = f"{tmp_path}/out"
    for contracts in (faulty, OLD_CONTRACT), (NEW_CONTRACT, faulty):
        with pytest.raises(error, match=column):
            contract_revision_rollout(spark, tables, output, *contracts)
    assert not list_files(output)
    sales_quarantine(spark, tables, output, OLD_CONTRACT)
    files_before = list_files(output)
    with pytest.raises(error, match=column):
        revise_contract(spark, output, faulty)
    with pytest.raises(ValueError, match="another contract"):
        contract_revision_rollout(spark, tables, output, NEW_CONTRACT, Contract())
    assert list_files(output) == files_before


def test_withdrawing_row_rewrites_only_affected_file(spark, tmp_path, as_if_huge):
    sales = [make_sale(0, 1, item, price=float(item)) for item in range(1, 81)]
    tables = write_tables(tmp_path / "tables", daily_sales=sales)
    output = f"{tmp_path}/our output"
    sales_quarantine(spark, tables, output, OLD_CONTRACT)
    table = validated_sales_table(spark, output)
    for min_price in 2, 3:
        contract = replace(
            OLD_CONTRACT, ranges={**OLD_CONTRACT.ranges, "item_price": (min_price, 100)}
        )
        files_before = set(read_accepted_sales(spark, output).inputFiles())
        assert verdicts(revise_contract(spark, output, contract)) == {
            (0, "accepted", "range"): 1
        }
        assert (
            len(files_before) > 4
            and len(files_before - set(read_accepted_sales(spark, output).inputFiles()))
            == 1
        )
        assert to_row_multiset(table.read()) == Counter(
            reference_split(sales, contract)
        )

    def list_parquet_files(paths: list[str]) -> set:
        return {
            file
            for file in Path(table.path).rglob("*.parquet")
            if any(map(file.is_relative_to, paths))
        }

    current_files = list_parquet_files(table.current_folders())
    unused_files = list_parquet_files(table.unused_folders())
    assert (
        not current_files & unused_files
        and current_files | unused_files == list_parquet_files([table.path])
    )


@pytest.mark.parametrize(
    "new",
    [
        NEW_CONTRACT,
        OLD_CONTRACT,
        NEW_CONTRACT.without("duplicate"),
        OLD_CONTRACT.without("range", "missing"),
    ],
)
def test_revision_impact_matches_diff_of_full_validations(spark, odd_tables, new):
    before, after = (
        reference_split(make_edge_case_rows()["daily_sales"], contract)
        for contract in (OLD_CONTRACT, new)
    )
    transitions = (
        (old_row[0], old_row[-3] or "accepted", new_row[-3] or "accepted")
        for old_row, new_row in zip(before, after, strict=True)
    )
    impact = contract_revision_impact(spark, odd_tables, new, OLD_CONTRACT).collect()
    assert {row[:3]: row.row_count for row in impact} == Counter(
        transition for transition in transitions if transition[1] != transition[2]
    )


def test_revision_enforces_max_withdrawn_and_can_be_reverted(
    spark, tmp_path, stop_before_commit, monkeypatch
):
    monkeypatch.setattr("tillgrid.cli.get_session", lambda: spark)
    tables = write_tables(tmp_path / "tables", daily_sales=SALES)
    output = f"{tmp_path}/out"
    contract_revision_rollout(spark, tables, output, OLD_CONTRACT, OLD_CONTRACT)
    files_before = list_files(output)
    with pytest.raises(BadValueError, match="would withdraw 1 accepted") as exc_info:
        contract_revision_rollout(
            spark, tables, output, NEW_CONTRACT, OLD_CONTRACT, max_withdrawn=0
        )
    NEW_CONTRACT.save(spark, f"{tmp_path}/new.json")
    command = [
        "run",
        "contract_revision_rollout",
        tables,
        "--output",
        output,
        "--contract",
        f"{tmp_path}/new.json",
    ]
    with pytest.raises(SystemExit, match="only 0 may go"):
        main([*command, "--max-withdrawn", "0"])
    assert (
        exc_info.value.report.collect() == [("range", "item_price", 1)]
        and list_files(output) == files_before
    )

    assert (
        verdicts(revise_contract(spark, output, NEW_CONTRACT, max_withdrawn=1))
        == EXPECTED_CHANGES
    )
    with stop_before_commit("screened_sales"):
        revert_revision(spark, output, 1)
    main(["revisions", output, "--revert", "1"])
    table = validated_sales_table(spark, output)
    assert (
        to_row_multiset(table.read()) == Counter(reference_split(SALES, OLD_CONTRACT))
        and get_active_contract(table) == OLD_CONTRACT
    )
    assert revert_revision(spark, output, 1).isEmpty()
    assert [row[:3] for row in revision_history(spark, output).collect()] == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    with pytest.raises(ValueError, match="no revision 3"):
        revert_revision(spark, output, 3)
