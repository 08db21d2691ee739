"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 values. For each bit, a linear classifier over hashed character n-grams
separates the two groups of languages. A text is assigned the language whose codeword is nearest to the classifier
margins under an exponential loss, with each bit weighted by its training accuracy for that language (loss-weighted
decoding: Escalera, Pujol and Radeva, 2010). Training tasks accumulate integer sums, so the result is independent
of partitioning, and no text is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.llm.frames import annotate, store, sanitize_text
from tillgrid.llm.words import UPPERCASE_PATTERN, WordTokenizer
from tillgrid.sources.workspace import literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_ORDER = 4
BUCKET_BITS = 17
# Pseudo-count of zero-weight n-grams added when averaging margins, so that very short texts get low confidence.
SMOOTHING_NGRAMS = 20
# Steepness of the exponential loss as a bit's margin disagrees with the codeword.
LOSS_SLOPE = 3.0
# Chunk size in characters for n-gram hashing, which bounds memory use on long texts.
CHARACTERS_AT_ONCE = 1 << 13

_LETTERS = WordTokenizer(r"[\p{L}\p{M}]", UPPERCASE_PATTERN)
_NUM_BUCKETS = 1 << BUCKET_BITS
_FIXED_POINT_SCALE = 1 << 12
_RIDGE_PENALTY = 1e-4
_EXAMPLES_PER_TASK = 2000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``codewords`` and ``bit_weights`` have a row per language, ``classifiers`` a column per bit."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    classifiers: np.ndarray

    def decode(
        self, margins: np.ndarray, min_loss_ratio: float
    ) -> tuple[str, float, bool]:
        """Return the lowest-loss language, its normalized inverse loss, and whether the prediction is ambiguous."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        losses = (
            self.bit_weights
            * np.exp(-LOSS_SLOPE * self.codewords * margins.clip(-1, 1))
        ).sum(axis=1)
        best, runner_up = losses.argsort(kind="stable")[:2]
        score = 1 / (losses[best] / losses).sum()
        return (
            self.languages[best],
            round(float(score), 6),
            bool(losses[runner_up] < min_loss_ratio * losses[best]),
        )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = 5000,
    max_bits: int = 63,
) -> LanguageModel:
    """Fit a model on a sample of about ``examples_per_language`` distinct texts for each language in ``docs``.

    Sampling is deterministic, by text hash. Rows with a null language or no letters are ignored. A model fitted
    without any usable rows labels every text as undetermined.
    """
    labelled_df = docs.select(
        named(language_column).cast("string").alias("lang"),
        named(text_column).alias("text"),
    )
    languages, examples_df = _sample_per_language(
        labelled_df.dropna(subset="lang"), examples_per_language
    )

    counts = _sum_by_language(examples_df, len(languages), _NUM_BUCKETS, _count_ngrams)
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    labels = [languages[row] for row in nonempty_rows]
    codewords = make_codewords(len(nonempty_rows), max_bits)
    if len(nonempty_rows) < 2:
        return LanguageModel(
            labels, codewords, codewords, np.zeros((_NUM_BUCKETS, 0), np.float32)
        )

    def sum_statistic(statistic: Callable[[str], np.ndarray], size: int) -> np.ndarray:
        def accumulate(total: np.ndarray, text: str) -> None:
            total += statistic(text)

        return _sum_by_language(examples_df, len(languages), size, accumulate)[
            nonempty_rows
        ]

    classifiers = _fit_bit_classifiers(
        _build_ngram_profiles(counts[nonempty_rows]), codewords, sum_statistic
    )
    return LanguageModel(
        labels,
        codewords,
        _compute_bit_weights(classifiers, codewords, sum_statistic),
        classifiers,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_loss_ratio: float = 2.0,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the runner-up's loss is less than ``min_loss_ratio`` times the lowest loss. Ties are
    broken by language name in ascending order.

    Text that is null or has no letters is labelled ``und``, with score 0, and flagged as ambiguous. Rows are processed
    independently, without truncation or a shuffle, so duplicates are preserved and empty input returns an empty
    DataFrame. Existing columns pass through, except those with the same name as an output column, which are replaced.
    """

    def identify(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        return model.decode(
            _average_ngram_weights(model.classifiers, text), min_loss_ratio
        )

    return annotate(
        docs,
        sanitize_text(text_column),
        identify,
        "lang_pred string, score double, ambiguous boolean",
    )


def make_codewords(n_languages: int, max_bits: int) -> np.ndarray:
    """Return the exhaustive code if it fits in ``max_bits``, otherwise the best-separated of 100 random codes."""
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if (n_splits := 2 ** (n_languages - 1) - 1) <= max_bits:
        return 1.0 - 2 * (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        )
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], max_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams in chunks, using lowercased words separated by single spaces."""
    padded = f" {text} "
    overlap = np.zeros(0, np.uint32)
    for start in range(0, len(padded), CHARACTERS_AT_ONCE):
        codes = np.concatenate(
            [overlap, _LETTERS.codes(padded[start : start + CHARACTERS_AT_ONCE])]
        )
        codes = codes[np.concatenate([[True], (codes[1:] | codes[:-1]) != 0])]
        hashes = np.ones(len(codes) + 1, np.uint32)
        hashes_by_order = []
        for order in range(min(MAX_ORDER, len(codes))):
            hashes = (hashes[:-1] + codes[order:]) * np.uint32(0x9E3779B1)
            # Skip n-grams that lie entirely in the overlap; they were emitted with the previous chunk.
            hashes_by_order.append(hashes[max(len(overlap) - order, 0) :])
        yield np.concatenate(hashes_by_order) >> (32 - BUCKET_BITS)
        overlap = codes[1 - MAX_ORDER :]


def _count_ngrams(counts: np.ndarray, text: str) -> None:
    for buckets in hash_ngrams(text):
        np.add.at(counts, buckets, 1)


def _average_ngram_weights(weights: np.ndarray, text: str) -> np.ndarray:
    """Return the smoothed mean of the ``weights`` rows for the n-grams in ``text``."""
    total = np.zeros(weights.shape[1])
    count = SMOOTHING_NGRAMS
    for buckets in hash_ngrams(text):
        total += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        count += len(buckets)
    return total / count


def _build_ngram_profiles(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's mean-centered log frequency per language, plus a flag for whether it was seen in training."""
    log_freqs = np.log(
        (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32) + 1e-6
    )
    return np.column_stack([*(log_freqs - log_freqs.mean(axis=0)), counts.any(axis=0)])


def _fit_bit_classifiers(
    profiles: np.ndarray, codewords: np.ndarray, sum_statistic: Callable
) -> np.ndarray:
    """Fit each bit's n-gram weights as a linear combination of ``profiles``, using ridge regression."""
    size = profiles.shape[1] + 1

    def feature_outer_product(text: str) -> np.ndarray:
        features = np.rint(
            np.append(_average_ngram_weights(profiles, text), 1) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        return np.outer(features, features).ravel()

    moments = sum_statistic(feature_outer_product, size * size).reshape(-1, size, size)
    # Normalize by the number of examples so that all languages are weighted equally.
    moments = moments / moments[:, -1:, -1:]
    gram = moments[:, :-1, :-1].sum(axis=0)
    means = moments[:, -1, :-1]
    coefs = np.linalg.solve(
        gram + _RIDGE_PENALTY * np.eye(size - 1), means.T @ codewords
    )
    return profiles @ coefs.astype(np.float32)


def _compute_bit_weights(
    classifiers: np.ndarray, codewords: np.ndarray, sum_statistic: Callable
) -> np.ndarray:
    """Return each bit's smoothed training accuracy per language, normalized to sum to 1 for each language."""
    votes = sum_statistic(
        lambda text: np.append(_average_ngram_weights(classifiers, text) > 0, True),
        codewords.shape[1] + 1,
    )
    n_positive, n_total = votes[:, :-1], votes[:, -1:]
    n_correct = np.where(codewords > 0, n_positive, n_total - n_positive) + 1
    return n_correct / n_correct.sum(axis=1, keepdims=True)


def _sample_per_language(
    labelled_df: DataFrame, examples_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of ``text``, with its language's index in ``row``."""
    # Count only distinct, eligible texts; empty rows and duplicates would inflate the count and shrink the sample.
    eligible_df = labelled_df.select(
        "lang", sanitize_text("text").alias("text")
    ).filter(F.col("text").rlike(r"\p{L}"))
    distinct_df = eligible_df.select("lang", F.xxhash64("text")).distinct()
    lang_counts = sorted(
        distinct_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    fractions = [
        (language, row, examples_per_language / count)
        for row, (language, count) in enumerate(lang_counts)
    ]
    fractions_df = F.broadcast(
        literal_table(
            labelled_df.sparkSession, fractions, "lang string, row int, share double"
        )
    )
    sampled_df = eligible_df.join(fractions_df, "lang").filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < F.col("share") * (1 << 52)
    )
    texts_df = sampled_df.select("row", "text")
    # A task emits one count vector per language it sees, so give each partition one shard of a single language.
    n_shards = math.ceil(examples_per_language / _EXAMPLES_PER_TASK)
    partition_id = F.col("row") * n_shards + F.pmod(F.hash("text"), F.lit(n_shards))
    return [language for language, _ in lang_counts], store(
        texts_df.distinct().repartitionById(
            len(lang_counts) * n_shards or 1, partition_id
        )
    )


def _sum_by_language(
    examples_df: DataFrame,
    n_languages: int,
    size: int,
    accumulate: Callable[[np.ndarray, str], None],
) -> np.ndarray:
    """Return one integer vector of length ``size`` per language, built by calling ``accumulate`` on each example."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            pair
            for batch in batches
            for pair in zip(batch["row"].to_pylist(), batch["text"], strict=True)
        )
        for lang_idx, group in groupby(examples, itemgetter(0)):
            total = np.zeros(size, np.int64)
            for _, text in group:
                accumulate(total, text.as_py())
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                [lang_idx * size + nonzero, total[nonzero]], ["cell", "value"]
            )

    sums_df = (
        examples_df.mapInArrow(sum_partition, "cell long, value long")
        .groupBy("cell")
        .sum("value")
    )
    flat_indices, values = sums_df.toArrow().columns
    totals = np.zeros(n_languages * size, np.int64)
    totals[flat_indices.to_numpy()] = values.to_numpy()
    return totals.reshape(n_languages, size)
