import os

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import collect_sorted_by_id, prose, table, words
from tests.llm.test_line_dedup import brute_force_dedup
from tests.llm.test_near_duplicates import brute_force_groups, reference_component_roots
from tillgrid.llm.line_dedup import RunThreshold
from tillgrid.llm.minhash import MinHash
from tillgrid.llm.pieces import PieceModel

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose("item", 30)
PASSAGE = prose("passage", 60)
LONG_TEXT = prose("long", 100_000)
SAMPLE_LINES = [prose(f"verse {i}", 9) for i in range(40)]


def write_tables(spark, tables_dir, rows) -> str:
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    clean_docs = {
        doc_id: (prose(doc_id, 80, language), language)
        for doc_id, language in enumerate(["aa", "dd"] * 10)
    }
    edge_case_docs = {
        20: (None, "aa"),
        21: ("12 34", "aa"),
        22: (f"{prose('x', 80, 'aa')} {prose('x', 80, 'dd')}", None),
        23: (f"{prose(23, 80)}\n{PASSAGE}", None),
        24: (f"{PASSAGE}\n{prose(24, 80)}", "aa"),
        25: clean_docs[0],
        26: (" ".join(["changed", *words(2, 80)[1:]]), "aa"),
        27: (f"{prose(27, 80)} {ITEM}", "aa"),
        28: (LONG_TEXT, "aa"),
        29: ("", "aa"),
        30: ("\n".join(SAMPLE_LINES), "aa"),
        31: ("\n".join([*SAMPLE_LINES[:9], prose(31, 9), *SAMPLE_LINES[10:]]), "aa"),
        None: (prose("anonymous", 80), "aa"),
    }
    rows = [
        (doc_id, text, language, None, len(text or ""))
        for doc_id, (text, language) in (clean_docs | edge_case_docs).items()
    ]
    tables_dir = write_tables(spark, tmp_path, rows + rows[:1])

    docs, ids, dropped_ids = (
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        {row[0] for row in rows},
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{tables_dir}/{name}")
        docs = spark.read.parquet(f"{tables_dir}/{name}")
        assert docs.columns == corpus_pipeline.COLUMNS or name == "sentencepiece"
        dropped_ids.append(
            ids - (ids := {row.doc_id for row in docs.select("doc_id").collect()})
        )
    assert dropped_ids == [{20, 21, 22, 29}, {25}, {26, 31}, {27}, set()]

    result = collect_sorted_by_id(docs)
    model = PieceModel.load()
    assert [row.doc_id for row in result] == [*clean_docs, 23, 24, 28, 30, None]
    assert (result[20].lang, result[21].text, result[22].text) == (
        "aa",
        prose(24, 80),
        LONG_TEXT,
    )
    for row in result:
        assert model.decode(row.piece_ids) == row.text and row.n_chars == len(row.text)


def test_stages_after_language_id_match_reference(spark, medium_tables, tmp_path):
    result = collect_sorted_by_id(
        corpus_pipeline.run(spark, medium_tables, str(tmp_path))
    )
    language_id_output = pq.read_table(next(tmp_path.glob("*/language_id"))).sort_by(
        "doc_id"
    )
    ids = language_id_output["doc_id"].to_pylist()
    original_texts = language_id_output["text"].to_pylist()
    deduped_texts = [
        text for text, _, _ in brute_force_dedup(original_texts, RunThreshold())
    ]

    non_blank_indices = [i for i, text in enumerate(deduped_texts) if text.strip()]
    doc_indices, versions = zip(
        *(
            (i, text)
            for i in non_blank_indices
            for text in {deduped_texts[i], original_texts[i]}
        ),
        strict=True,
    )
    edges = [
        (doc_indices[version], doc_indices[root])
        for version, _, root, _ in brute_force_groups(versions, MinHash())
    ]
    roots = reference_component_roots(len(ids), edges)

    items = [
        item.upper()
        for item in pq.read_table(f"{medium_tables}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    retained_indices = [
        i
        for i in non_blank_indices
        if roots[i] == i and not any(map(deduped_texts[i].upper().__contains__, items))
    ]
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    expected = [
        (ids[i], deduped_texts[i], tokenizer.encode(deduped_texts[i]))
        for i in retained_indices
    ]
    assert [(row.doc_id, row.text, row.piece_ids) for row in result] == expected


def test_unlabelled_corpus_is_kept_with_warning(spark, caplog):
    docs = table(
        spark,
        [(1, prose(1, 9), None, None, None), (2, "12", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_clear_languages(spark, docs, "").collect()
    ] == [1]
    assert "languages are not identified" in caplog.text


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)]], ids=["no rows", "only nulls"]
)
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect() == []
    )


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name: str):
        def run_stage(spark, docs, sf_dir):
            calls.append(name)
            return (
                docs.filter("assert_true(doc_id < 0, 'stopped by the test') is null")
                if len(calls) == 2
                else docs
            )

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    tables_dir = write_tables(spark, tmp_path, [(1, "a", "aa", None, 1)])
    output_dir = f"{tmp_path}/out"
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, tables_dir, output_dir)
    assert [
        corpus_pipeline.run(spark, tables_dir, output_dir).count() for _ in range(2)
    ] == [1, 1]
    assert calls == ["first", "second", "second"]

    table(spark, [(2, "b", "aa", None, 1)], DOCUMENTS_SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet", mode="append"
    )
    assert corpus_pipeline.run(spark, tables_dir, output_dir).count() == 2 and calls[
        3:
    ] == ["first", "second"]
