"""Document quality classifier: an additive model over document-level text features.

Features are extracted on the executors. Only the features of a bounded sample of labelled documents
are collected to the driver for training. The model's small lookup tables are sent to every task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from hiremill.llm.additive_model import AdditiveModel, fit_additive_model
from hiremill.llm.arrays import (
    code_points,
    run_starts,
    values_of,
    hash_windows,
    hash_words,
)
from hiremill.llm.corpus import (
    bounded_sample,
    read_corpus_table,
    read_documents,
    text_or_empty,
)

# Maximum number of labelled documents used for training.
MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3

CHARACTER_KINDS = (
    "small",
    "capital",
    "digit",
    "space",
    "stop",
    "comma",
    "exclamation",
    "symbol",
)
FEATURES = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    *("log_words", "log_word_length", "log_words_per_line", "distinct_line_share"),
    *(
        "distinct_word_share",
        "top_word_share",
        "doubled_word_share",
        "distinct_phrase_share",
    ),
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set. False for a null id."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents labelled in ``labels`` (``doc_id``, ``quality``).

    Held-out documents, null ids, null texts and labels other than 0 and 1 are excluded. Duplicate
    labels count once, and conflicting labels are both kept. With no labels, the model scores every
    text as 0.5.
    """
    distinct_labels = (
        labels.select("doc_id", col("quality").cast("int")).dropna().distinct()
    )
    train_labels = distinct_labels.filter(
        col("quality").isin(0, 1) & ~is_held_out(col("doc_id"))
    )
    sampled_labels = broadcast(
        bounded_sample(train_labels, max_rows, "doc_id", "quality")
    )
    kind_table = _build_character_kind_table()

    @arrow_udf("ARRAY<DOUBLE>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_build_feature_matrix(texts, kind_table)), pa.list_(pa.float64())
        )

    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("draw"),
            "quality",
            features_udf("text").alias("x"),
        )
        .orderBy("draw", "quality")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        examples["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column: the probability, from 0 to 1, that the document is good quality.

    The score depends only on the text, and null is treated as empty. The row count is preserved.
    """
    return docs.withColumn("score", _score_column(model))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with the schema unchanged."""
    return docs.filter(_score_column(model) >= threshold)


def _score_column(model: AdditiveModel) -> Column:
    kind_table = _build_character_kind_table()

    @arrow_udf("DOUBLE")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts, kind_table)))

    return score_udf(text_or_empty())


def _build_character_kind_table() -> np.ndarray:
    """Build a lookup table from code point to character kind, up to U+FFFF.

    Higher code points, mostly emoji, count as symbols.
    """
    kind_by_char = {
        ".": "stop",
        "。": "stop",
        "!": "exclamation",
        **dict.fromkeys(",;:?'\"()-", "comma"),
    }
    kind_by_category = {"L": "small", "M": "small", "N": "digit"}

    def classify(char: str) -> str:
        if char.isspace() or char.isupper():
            return "space" if char.isspace() else "capital"
        return kind_by_char.get(char) or kind_by_category.get(
            unicodedata.category(char)[0], "symbol"
        )

    return np.array(
        [CHARACTER_KINDS.index(classify(chr(n))) for n in range(1 << 16)],
        dtype=np.uint8,
    )


def _build_feature_matrix(texts: pa.Array, kind_table: np.ndarray) -> np.ndarray:
    return np.array(
        [_extract_features(text, kind_table) for text in values_of(texts)]
    ).reshape(-1, len(FEATURES))


def _extract_features(text: str, kind_table: np.ndarray) -> Sequence[float]:
    """Return the feature vector of a text, in ``FEATURES`` order."""
    kind_counts = np.bincount(
        kind_table.take(code_points(text), mode="clip"), minlength=len(CHARACTER_KINDS)
    )
    word_hashes = hash_words(text.encode())
    trigram_hashes = np.sort(hash_windows(word_hashes, 3))
    word_counts = np.diff(run_starts(np.sort(word_hashes)), append=len(word_hashes))
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    num_words = max(len(word_hashes), 1)
    return [
        *kind_counts / max(len(text), 1),
        *np.log1p(
            [len(word_hashes), len(text) / num_words, len(word_hashes) / len(lines)]
        ),
        len(set(lines)) / len(lines),
        max(len(word_counts), 1) / num_words,
        (word_counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
        (len(run_starts(trigram_hashes)) + 1) / (len(trigram_hashes) + 1),
    ]


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Train without the held-out labels, then return each document's score and predicted label."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = train_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
