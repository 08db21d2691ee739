import math
import re
import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    collect_sorted_by_id,
    prose,
    table,
)
from tillgrid.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
    hash_ngrams,
)
from tillgrid.llm.queries import language_predictions

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (prose(seed, 80, language), language)
    for language in SYLLABLES
    for seed in range(20)
]
EDGE_CASE_EXAMPLES = [
    (None, "aa"),
    ("", "bb"),
    ("123 !", "digits"),
    ("unlabelled", None),
    *[EXAMPLES[0]] * 50,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, EXAMPLES + EDGE_CASE_EXAMPLES, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize(("count", "distance"), [(2, 1), (4, 4), (7, 32), (100, 15)])
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = make_codewords(count, 63)
    assert (
        (codewords[:, None] != codewords).sum(axis=2) + 99 * np.eye(count)
    ).min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < count).all()


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch, size):
    texts = ["", "a", f"{prose(1, 9, 'dd')} -- 12345678 ... {prose(2, 9, 'bb')}."]
    expected = [sorted(np.concatenate([*hash_ngrams(text)])) for text in texts]
    monkeypatch.setattr("tillgrid.llm.language.CHARACTERS_AT_ONCE", size)
    assert [
        sorted(np.concatenate([*hash_ngrams(text)])) for text in texts
    ] == expected and len(expected[1]) == 3 + 2 + 1


def test_decoding_corrects_bit_errors_and_flags_ties(model):
    margins = model.codewords[2] * np.where(
        np.arange(model.codewords.shape[1]) < 2, -1, 1
    )
    assert model.decode(margins, 2.0)[::2] == ("cc", False)
    tied_model = LanguageModel(
        ["x", "y"], make_codewords(2, 63), np.ones((2, 1)), model.classifiers
    )
    assert tied_model.decode(np.zeros(1), 2.0) == ("x", 0.5, True)


def test_predictions_on_unseen_and_edge_case_texts(spark, model):
    unambiguous = [
        (prose("new", 30, language).upper(), language) for language in SYLLABLES
    ] * 2
    unambiguous.append((f"{prose(1, 1000, 'aa')} {prose(2, 200_000, 'bb')}", "bb"))
    mixed_text = f"{prose(1, 100, 'aa')} {prose(1, 100, 'dd')}"
    docs = create_documents_df(
        spark, [text for text, _ in unambiguous] + [mixed_text, None, "", "4 + 4"]
    )
    result = collect_sorted_by_id(identify_languages(docs, model))
    assert [(row.lang_pred, row.ambiguous) for row in result[:-4]] == [
        (language, False) for _, language in unambiguous
    ]
    assert all(0.8 < row.score <= 1 for row in result[:-4])
    assert result[-4].ambiguous and result[-4].lang_pred in ("aa", "dd")
    assert {
        (row.lang_pred, row.score, row.ambiguous, row.kept) for row in result[-3:]
    } == {("und", 0.0, True, "extra")}


def reference_prediction(model: LanguageModel, text: str) -> tuple:
    """Predict the language with scalar loops: hash each n-gram, average the classifier weights and decode."""
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    buckets = []
    for start in range(len(padded)):
        ngram_hash = 1
        for character in padded[start : start + 4]:
            ngram_hash = (
                (ngram_hash + (0 if character == " " else ord(character) + 1))
                * 0x9E3779B1
                % 2**32
            )
            buckets.append(ngram_hash >> 15)
    margins = [
        max(-1, min(1, sum(weights) / (len(buckets) + 20)))
        for weights in model.classifiers[buckets].T.tolist()
    ]
    losses = [
        math.sumprod(
            weights,
            [
                math.exp(-3 * bit * margin)
                for bit, margin in zip(codeword, margins, strict=True)
            ],
        )
        for codeword, weights in zip(
            model.codewords.tolist(), model.bit_weights.tolist(), strict=True
        )
    ]
    best_loss, second_loss = sorted(losses)[:2]
    score = pytest.approx(1 / best_loss / sum(1 / loss for loss in losses), abs=1e-4)
    return model.languages[losses.index(best_loss)], score, second_loss < 2 * best_loss


def test_predictions_match_reference_implementation(spark, model):
    cases = product(SYLLABLES, SYLLABLES, (0, 7))
    texts = [
        f"{prose(first, 9, first).title()}, 42: {prose(second, size, second)}"
        for first, second, size in cases
    ]
    result = collect_sorted_by_id(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert [(row.lang_pred, row.score, row.ambiguous) for row in result] == [
        reference_prediction(model, t) for t in texts
    ]
    assert {row.ambiguous for row in result} == {False, True}


def test_empty_and_duplicate_rows_do_not_skew_training_sample(spark, model):
    noise_df = spark.range(500_000).selectExpr(
        f"if(id % 50 = 0, '{EXAMPLES[0][0]}', '') as text", "'aa' as lang"
    )
    retrained = fit_language_model(
        table(spark, EXAMPLES, LABELLED_SCHEMA).select("text", "lang").union(noise_df)
    )
    np.testing.assert_array_equal(retrained.classifiers, model.classifiers)


def test_model_is_independent_of_row_order_and_edge_case_rows(spark, model):
    retrained = fit_language_model(
        table(spark, EXAMPLES[::-1], LABELLED_SCHEMA).repartition(7)
    )
    assert retrained.languages == model.languages == sorted(SYLLABLES)
    np.testing.assert_array_equal(retrained.classifiers, model.classifiers)


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), (EXAMPLES[:3], ("aa", 1.0))]
)
def test_fewer_than_two_languages(spark, examples, expected):
    model = fit_language_model(table(spark, examples, LABELLED_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, ["text"]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select(
        "doc_id", "lang"
    )
    result = language_predictions(spark, medium_tables).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert np.mean([row.lang_pred == row.lang for row in result if row.held_out]) > 0.98
