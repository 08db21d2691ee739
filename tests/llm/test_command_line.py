import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import create_documents_df, collect_sorted_by_id
from tillgrid.llm import __main__ as command_line


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    create_documents_df(spark, ["a\nb\nc", "x\na\nb\nc"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command_line.main(["deduplicated_lines", str(tmp_path), f"{tmp_path}/out"])
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(["license_scan", str(tmp_path), f"{tmp_path}/out"])
    assert [
        row.text for row in collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/out"))
    ] == ["a\nb\nc", "x"]
