import math

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, collect_sorted_by_id, prose, table
from tillgrid.llm.convnet import (
    CHUNK,
    PADDING,
    REPEAT,
    WIDTH,
    ByteConvNet,
    split_into_chunks,
    train,
)
from tillgrid.llm.quality_classifier import fit_quality_network, score_quality
from tillgrid.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, count: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(seed, count).replace(" ", "$$$ ")


@pytest.mark.parametrize("words", [3, 36, 40, 500])
def test_chunks_cover_every_byte_window(words):
    data = prose(1, words, "cc").encode()
    chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in split_into_chunks(data.decode())
    ]
    assert all(
        any(data[i : i + WIDTH] in chunk for chunk in chunks) for i in range(len(data))
    )
    assert split_into_chunks("").shape == (1, CHUNK)


def test_repeat_token_replaces_only_interior_bytes_of_repeated_span():
    phrase = b"the quick brown fox"
    (chunk,) = split_into_chunks(f"{phrase.decode()}, {phrase.decode()}!")
    assert chunk[chunk != PADDING].tolist() == [
        *phrase,
        *b", ",
        *phrase[:8],
        *[REPEAT] * 4,
        *phrase[12:],
        *b"!",
    ]


def test_repetition_detection_generalises_to_words_not_repeated_in_training():
    def repeat_word(seed, language: str) -> str:
        return f"{prose(seed, 1, language)} " * 150

    languages = list(enumerate(["aa", "bb", "cc"] * 10))
    texts = [prose(i, 150, language) for i, language in languages] + [
        repeat_word(i, "aa") for i in range(3)
    ]
    network = train(texts, [1] * 30 + [0] * 3, steps=100)
    for i, language in languages:
        unseen_texts = repeat_word(f"new {i}", language), prose(
            f"new {i}", 150, language
        )
        assert [
            network.probability(split_into_chunks(text)) >= 0.5 for text in unseen_texts
        ] == [False, True]


def reference_probability(network: ByteConvNet, text: str) -> float:
    """Compute the network's forward pass in pure Python."""
    embedding, filters, hidden, hidden_bias, output, (output_bias,) = (
        layer.tolist() for layer in network
    )
    data, activations = text.encode(), []
    for start in [*range(0, len(data) - 256, 240), max(len(data) - 256, 0)]:
        chunk = data[start : start + 256]
        repeats = {
            i + 8 for i in range(len(chunk) - 15) if chunk.find(chunk[i : i + 16]) < i
        }
        tokens = [REPEAT if i in repeats else byte for i, byte in enumerate(chunk)] + [
            PADDING
        ] * (256 - len(chunk))
        windows = [
            sum((embedding[token] for token in tokens[i : i + 4]), [])
            for i in range(253)
        ]
        pooled = [
            max(math.sumprod(weights, window) for window in windows)
            for weights in filters
        ]
        units = zip(zip(*hidden, strict=True), hidden_bias, strict=True)
        activations.append(
            [math.tanh(math.sumprod(pooled, weights) + bias) for weights, bias in units]
        )
    unit_activations = list(zip(*activations, strict=True))
    features = [sum(values) / len(values) for values in unit_activations] + list(
        map(max, unit_activations)
    )
    return 1 / (1 + math.exp(-math.sumprod(features, output) - output_bias))


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(2)
    network = ByteConvNet(
        *(rng.normal(size=layer.shape) / 4 for layer in ByteConvNet.untrained(rng))
    )
    texts = [
        "",
        "a",
        "ab" * 128,
        "ab" * 128 + "c",
        prose(1, 30, "dd"),
        junk(2, 80) * 2,
        prose(3, 700, "cc"),
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(create_documents_df(spark, texts), network)
        )
    ]
    assert scores == pytest.approx(
        [reference_probability(network, text) for text in texts], abs=1e-6
    )
    assert len(set(scores)) == len(texts)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteConvNet(
        *(rng.normal(size=layer.shape) / 4 for layer in ByteConvNet.untrained(rng))
    )
    chunks = split_into_chunks(prose(1, 120, "bb"))
    for name, gradient in network.gradient(chunks, 1)._asdict().items():
        step = rng.normal(size=gradient.shape) * 1e-7
        perturbed_networks = [
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        ]
        losses = [
            -np.log(perturbed.probability(chunks)) for perturbed in perturbed_networks
        ]
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_trains_on_edge_case_rows_and_scores_without_truncation(spark):
    texts = [(prose if i % 2 else junk)(i, 20 + 3 * i) for i in range(60)] + [None, ""]
    labels = [(i, i % 2) for i in range(62)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (99, 1),
    ]
    network = fit_quality_network(
        create_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA), steps=60
    )
    unseen_texts = [
        prose("a", 200),
        prose("a", 200),
        junk("b", 200),
        prose("c", 2000) + junk("d", 200_000),
        None,
        "",
    ]
    result = collect_sorted_by_id(
        score_quality(create_documents_df(spark, unseen_texts), network)
    )
    assert [row.predicted for row in result[:4]] == [1, 1, 0, 0]
    assert (
        result[0].score == result[1].score
        and 0 <= result[4].score == result[5].score <= 1
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        "tillgrid.llm.quality_classifier.train", lambda texts, labels, steps: texts
    )
    docs = create_documents_df(spark, ["x" * i for i in range(50)])
    labels = table(spark, [(i, 1) for i in range(50)], LABELS_SCHEMA)
    assert fit_quality_network(docs, labels, max_bytes=10) == [
        "",
        "x",
        "xx",
        "xxx",
        "xxxx",
    ]
    sample = fit_quality_network(docs, labels, max_examples=7)
    assert len(sample) == 7 and sample == fit_quality_network(
        docs.repartition(5), labels.repartition(2), max_examples=7
    )


def test_empty_tables(spark):
    network = fit_quality_network(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(create_documents_df(spark, ["text"]), network).select(
        "score", "predicted"
    ).first() == (0.5, 1)
    assert score_quality(create_documents_df(spark, []), network).collect() == []


def test_held_out_accuracy(spark, large_tables):
    labels = spark.read.parquet(f"{large_tables}/labels.parquet")
    held_out = (
        quality_scores(spark, large_tables)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in 0, 1:
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.9
        )
