"""Score document quality with a byte-level convolutional network.

The network has fewer than 2,000 parameters and is trained on a bounded sample of the labelled documents. Inference
runs on the executors over the full text of every document, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.llm.convnet import ByteConvNet, split_into_chunks, train
from tillgrid.llm.frames import annotate, sanitize_text


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 4000,
    max_bytes: int = 32 << 20,
    steps: int = 300,
) -> ByteConvNet:
    """Train on the full texts of at most ``max_examples`` labelled documents, sampled by id hash.

    If the sample exceeds ``max_bytes``, the longest texts are dropped. Null ids and labels other than 0 and 1 are
    ignored. Duplicate rows count once, and an id with both labels gets their mean. Null texts are treated as empty.
    With no training examples, the network scores every text 0.5.
    """
    valid_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("id").agg(
        ((F.min("label") + F.max("label")) / 2).alias("label")
    )
    sampled_labels = labels_by_id.orderBy(F.xxhash64("id"), "id").limit(max_examples)

    texts = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .select("id", "label", sanitize_text("text").alias("text"))
        .distinct()
    )
    num_bytes = F.octet_length("text")
    size_window = Window.orderBy(num_bytes, "id", "text")
    ranked = examples.withColumns(
        {
            "rank": F.rank().over(size_window),
            "bytes": F.sum(num_bytes).over(size_window),
        }
    )
    sample = (
        ranked.filter((F.col("rank") <= max_examples) & (F.col("bytes") <= max_bytes))
        .toArrow()
        .sort_by("rank")
    )
    return train(sample["text"].to_pylist(), sample["label"].to_pylist(), steps)


def score_quality(
    docs: DataFrame,
    network: ByteConvNet,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Null texts are scored as empty strings. Rows are scored independently and without truncation, so duplicate rows
    are preserved and empty input produces empty output. Other columns pass through, except that output columns
    replace existing columns of the same name.
    """

    def score_text(text: str) -> tuple[float]:
        return (round(network.probability(split_into_chunks(text)), 6),)

    scored = annotate(docs, sanitize_text(text_column), score_text, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
