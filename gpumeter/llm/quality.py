"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad text. A document compresses better
with the dictionary of its own class, and logistic regression maps the bytes saved per input byte
to the probability that it is good. Compressed size is a second feature, because a text that is
highly compressible with either dictionary shows almost no savings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from gpumeter.llm.batches import as_bytes, map_text_blocks
from gpumeter.llm.sampling import sample_by_label
from gpumeter.runtime import union_all
from gpumeter.sources.scratch import materialize

BAD, GOOD = 0, 1

# Texts are compressed in chunks of this size. Otherwise a long text would mostly back-reference
# itself instead of the dictionary, weakening the signal as its length grows.
CHUNK_BYTES = 1024

_COMPRESSION_LEVEL = 3
_EXCERPT_CHARS = 4096

# Every third sampled text is held out from dictionary training to calibrate the score.
_CALIBRATION_STEP = 3

# L2 regularisation keeps the coefficients finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and a logistic regression over the :meth:`measure` features."""

    bad_dictionary: bytes
    good_dictionary: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def measure(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return two compression features per text, both normalised by its length in bytes.

        The features are the good dictionary's savings over the bad one, and its compressed size.
        """
        compressors = _build_compressor(self.bad_dictionary), _build_compressor(
            self.good_dictionary
        )

        def extract_features(text: bytes) -> tuple[float, float]:
            chunks = _split_into_chunks(text)
            raw_size = max(len(text), 1)
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            )
            return (bad_size - good_size) / raw_size, good_size / raw_size

        return np.array(list(map(extract_features, texts)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its features."""
        return _sigmoid(features @ self.slopes + self.intercept)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_class: int = 20_000,
    chars_per_class: int = 3_000_000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Train both dictionaries on a sample of the labelled documents and calibrate the score.

    Labels other than 0 and 1, null ids and empty texts are ignored. Texts are deduplicated per
    class, so a text with both labels counts for both. If either class has no calibration text,
    every document scores the smoothed fraction of good labels, or 0.5 if there are no labels.

    Args:
        docs_df: Document texts, keyed by id.
        labels_df: Labels keyed by id: 1 for good documents and 0 for bad ones.
        id_col: Join key of the two DataFrames.
        text_col: Name of the text column.
        label_col: Name of the label column.
        rows_per_class: Maximum number of labelled documents to look up per class.
        chars_per_class: Maximum number of characters to sample from those documents per class.
        dictionary_bytes: Maximum size of each dictionary.
    """
    valid_labels_df = labels_df.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_labels_df = valid_labels_df.filter(
        col("id").isNotNull() & col("label").isin(BAD, GOOD)
    )
    label_counts = Counter(dict(valid_labels_df.groupBy("label").count().collect()))
    sampled_labels_df = union_all(
        valid_labels_df.filter(col("label") == label)
        .orderBy(xxhash64("id"))
        .limit(rows_per_class)
        for label in (BAD, GOOD)
    )
    texts = docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
    labelled_df = materialize(
        texts.join(broadcast(sampled_labels_df), "id"), "labelled-texts"
    )
    samples = sample_by_label(
        labelled_df, "label", "text", chars_per_class, _EXCERPT_CHARS
    )

    texts_by_class = [
        [text.encode() for text in samples.get(label, [])] for label in (BAD, GOOD)
    ]
    holdout_by_class = [texts[1::_CALIBRATION_STEP] for texts in texts_by_class]
    for texts in texts_by_class:
        del texts[1::_CALIBRATION_STEP]
    model = QualityModel(
        *(
            _train_dictionary(texts, dictionary_bytes)
            for texts in _remove_shared_lines(*texts_by_class)
        )
    )
    prior_log_odds = float(np.log((label_counts[GOOD] + 1) / (label_counts[BAD] + 1)))
    if not all(holdout_by_class):
        return replace(model, intercept=prior_log_odds)
    *slopes, intercept = _fit_logistic_regression(*map(model.measure, holdout_by_class))
    return replace(model, slopes=tuple(slopes), intercept=intercept + prior_log_odds)


def score_quality(
    docs_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's compression ``savings`` and a ``score`` from 0 (bad) to 1 (good).

    Null and empty texts are scored with a compressed size of zero. Rows are scored independently,
    so duplicates are kept. Existing columns with an output name are overwritten.
    """

    def score_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features = model.measure(as_bytes(texts))
        return features[:, 0], model.probabilities(features)

    return map_text_blocks(
        docs_df, text_col, score_block, "savings double, score double"
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _remove_shared_lines(
    bad_texts: Sequence[bytes], good_texts: Sequence[bytes]
) -> list[list[bytes]]:
    """Remove lines that appear in both classes, treating them as boilerplate."""
    shared_lines = set(b"\n".join(bad_texts).split(b"\n")) & set(
        b"\n".join(good_texts).split(b"\n")
    )
    return [
        [
            b"\n".join(line for line in text.split(b"\n") if line not in shared_lines)
            for text in texts
        ]
        for texts in (bad_texts, good_texts)
    ]


def _train_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            max_bytes, chunks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:max_bytes]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    bad_features: np.ndarray, good_features: np.ndarray
) -> list[float]:
    """Fit the log odds of the good class with balanced class weights; return slopes and intercept."""
    class_sizes = np.array([len(bad_features), len(good_features)])
    design = np.column_stack(
        [np.concatenate([bad_features, good_features]), np.ones(class_sizes.sum())]
    )
    targets = np.repeat([BAD, GOOD], class_sizes)
    weights = np.repeat(class_sizes.mean() / class_sizes, class_sizes)
    penalty = np.diag(_RIDGE_PENALTY * design.var(axis=0) + 1e-6)
    coefficients = np.zeros(len(penalty))
    for _ in range(50):
        fitted = _sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (targets - fitted)) - penalty @ coefficients
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + penalty
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients.tolist()
