from collections import Counter
from types import SimpleNamespace

import pytest

from tests.samples import ITEM_HEADER, SALES_HEADER, write_landing_file, to_row_multiset
from tillgrid import infer_csv, read_csv
from tillgrid.operators import merge
from tillgrid.operators.merge import MergeOnReadTable
from tillgrid.session import new_session_with_settings, with_settings
from tillgrid.sources import files
from tillgrid.sources.csv import write_csv
from tillgrid.sources.deliveries import ITEM_LAYOUT, SALES_LAYOUT, read_deliveries
from tillgrid.sources.workspace import literal_table, materialize, shared_folder


def test_csv_round_trip_is_lossless(spark, tmp_path):
    names = [
        'a "b", c',
        "",
        None,
        "NA",
        " padded ",
        "back\\",
        '\\"',
        "two\nlines",
        "#first",
        "Ёж 🎁",
    ]
    rows = [(name, index - 2**62, index / 7) for index, name in enumerate(names)] + [
        ("x", None, None)
    ]
    df = literal_table(spark, rows, "name string, id bigint, price double")
    write_csv(df, f"{tmp_path}/csv")
    loaded_df = read_csv(
        spark, f"{tmp_path}/csv", {"id": "bigint", "price": "double"}, multi_line=True
    )
    assert loaded_df.dtypes == df.dtypes and to_row_multiset(
        loaded_df
    ) == to_row_multiset(df)


def test_infers_csv_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text('name,id,price\n"a ""b"", c",1,2.5\nx,NA,3\n')
    df = infer_csv(spark, f"{tmp_path}/any.csv")
    assert df.dtypes == [("name", "string"), ("id", "int"), ("price", "double")]
    assert to_row_multiset(df) == Counter([('a "b", c', 1, 2.5), ("x", None, 3.0)])


def test_read_deliveries_handles_crlf_line_endings(spark, tmp_path):
    write_landing_file(
        tmp_path, 3, [SALES_HEADER, "0,1,2,3.5,NA", "", "broken"], line_end="\r\n"
    )
    df = read_deliveries(spark, str(tmp_path), SALES_LAYOUT).drop("line_text")
    assert to_row_multiset(df) == Counter(
        [(3, 0, 1, 2, 3.5, None, None), (3, None, None, None, None, None, "broken")]
    )


def test_large_delivery_preserves_row_order_across_partitions(spark, tmp_path):
    lines = [f"name,{item_id},0" for item_id in range(3_000)]
    write_landing_file(tmp_path / "landing", 1, [ITEM_HEADER, *lines[:2_000]])
    (tmp_path / "landing/file_id=1/delivery-2.csv").write_text(
        "\n".join([ITEM_HEADER, *lines[2_000:]])
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        df = materialize(
            read_deliveries(
                spark, f"{tmp_path}/landing", ITEM_LAYOUT, with_position=True
            )
        )
    assert [row.item_id for row in df.orderBy("position").collect()] == list(
        range(3_000)
    )


def create_months_df(spark, *rows):
    return literal_table(spark, rows, "month int, value string")


def test_layers_are_merged_on_read_and_compacted_above_max_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_LAYERS", 2)
    table = MergeOnReadTable(
        spark, str(tmp_path), "month", keys=["month", "key"], combine={"units": "sum"}
    )
    for merge_count, (latest, expected_layers) in enumerate(
        [("z", 1), (None, 2), ("b", 1), ("a", 2)], 1
    ):
        table.merge(
            literal_table(
                spark,
                [(1, None, 1, latest)],
                "month int, key int, units bigint, latest string",
            )
        )
        assert (
            to_row_multiset(table.read()) == Counter([(1, None, merge_count, latest)])
            and len(table.current_folders()) == expected_layers
        )


def test_write_new_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_new_text(spark, f"{tmp_path}/note", "первый")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "первый"


def test_materialize_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_new_session_inherits_settings_and_isolates_overrides(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    with with_settings(spark, {threshold_key: 123}):
        new_session = new_session_with_settings(spark, {partitions_key: 2})
    assert (
        new_session.conf.get(threshold_key),
        new_session.conf.get(partitions_key),
        spark.conf.get(partitions_key),
    ) == ("123", "2", "8")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
