"""Latent semantic analysis: TF-IDF vectors of passages, reduced by a distributed randomised SVD."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gpumeter.llm.batches import (
    EncodedWords,
    block_slices,
    run_ids_and_positions,
    run_starts,
    utf8_bytes,
)
from gpumeter.llm.shipping import ship_package

# Words are hashed into this many buckets to bound the model size. Term 0 is reserved for padding.
NUM_TERM_BUCKETS = 1 << 18

# Eigenvalues below this fraction of the largest are float32 rounding noise.
_NOISE_TOLERANCE = 1e-6

# Approximate number of values a task or the driver merges. The fan-in is always at least two.
_VALUES_PER_TASK = 32 * NUM_TERM_BUCKETS

_OVERSAMPLING = 16
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and each text's offsets into them."""
    content, bounds = utf8_bytes(pc.utf8_lower(texts))
    buffers = pa.py_buffer(bounds), pa.py_buffer(
        _BYTE_NORMALIZATION_TABLE.take(content)
    )
    words = EncodedWords.of(pa.LargeStringArray.from_buffers(len(texts), *buffers))
    needs_cleaning = pc.invert(pc.utf8_is_alnum(words.vocabulary))
    cleaned = pc.replace_substring_regex(
        words.vocabulary.filter(needs_cleaning), r"[^\pL\pM\pN]+", ""
    )
    words = words._replace(
        vocabulary=pc.replace_with_mask(words.vocabulary, needs_cleaning, cleaned)
    )
    words = words.filled()
    return words.hashes(), words.bounds


class Passages(NamedTuple):
    """Fixed-width sliding windows with 50% overlap that fully cover a batch of texts.

    Attributes:
        words: Hash of every word in the texts.
        bounds: Start and end offsets of each text in ``words``.
        text: Source text index of each passage. A text shorter than the window is one passage.
        start: Start offset of each passage in ``words``.
        terms: One row per passage holding its distinct terms, with zeros in the other positions.
    """

    words: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Passages:
        """Split each text into passages of ``width`` words, aligning the last to the text's end."""
        words, bounds = hash_normalized_words(texts)
        word_counts = np.diff(bounds)
        stride = max(width // 2, 1)
        last_start = np.maximum(word_counts - width, 0)
        text_idx, window_idx = run_ids_and_positions(
            np.where(word_counts > 0, -(-last_start // stride) + 1, 0)
        )
        start = bounds[text_idx] + np.minimum(window_idx * stride, last_start[text_idx])

        term_ids = np.maximum(words.astype(np.int32) & (NUM_TERM_BUCKETS - 1), 1)
        terms = sliding_window_view(np.pad(term_ids, (0, width)), width)[start]
        short_passages = np.flatnonzero(word_counts[text_idx] < width)
        terms[short_passages] *= (
            np.arange(width) < word_counts[text_idx[short_passages], None]
        )
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(words, bounds, text_idx, start, terms)

    def around(self, passage_idx: int, before: int, after: int) -> list[int]:
        """Return a passage's word hashes with ``before`` and ``after`` words of context.

        The context is clipped to the passage's source text.
        """
        text_idx = self.text[passage_idx]
        start = self.start[passage_idx]
        context_start = max(start - before, self.bounds[text_idx])
        context_end = min(
            start + self.terms.shape[1] + after, self.bounds[text_idx + 1]
        )
        return self.words[context_start:context_end].tolist()

    def frequencies(self) -> np.ndarray:
        """Count the passages that contain each term. Index 0 holds the total passage count."""
        counts = np.bincount(self.terms.ravel(), minlength=NUM_TERM_BUCKETS).astype(
            float
        )
        counts[0] = len(self.terms)
        return counts


class SparseRows(NamedTuple):
    """A sparse matrix with ``size`` rows in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        product = np.zeros((self.size, dense.shape[1]), dense.dtype)
        starts = run_starts(self.rows)
        lengths = np.diff(starts, append=len(self.rows))
        for length in np.unique(lengths):
            entries = starts[lengths == length, None] + np.arange(length)
            factors = dense.take(self.columns[entries], axis=0)
            product[self.rows[entries[:, 0]]] = (
                self.values[entries][:, None] @ factors
            )[:, 0]
        return product

    def transposed(self, num_columns: int) -> SparseRows:
        """Return the transpose, given this matrix's number of columns."""
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            num_columns, self.columns[order], self.rows[order], self.values[order]
        )


@dataclass(frozen=True)
class TermWeights:
    """Converts passages to L2-normalised TF-IDF vectors, then selects the ``indexed`` terms.

    Term frequency is binary, so repeating a word in a passage does not increase its weight.
    """

    idf: np.ndarray
    indexed: np.ndarray

    @cached_property
    def _column_of(self) -> np.ndarray:
        columns = np.full(NUM_TERM_BUCKETS, -1, np.int32)
        columns[self.indexed] = np.arange(len(self.indexed))
        return columns

    def vectors(self, terms: np.ndarray) -> SparseRows:
        """Vectorise :attr:`Passages.terms`: one row per passage, one column per indexed term."""
        weights = self.idf.take(terms)
        columns = self._column_of.take(terms).ravel()
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        entries = np.flatnonzero(columns >= 0)
        rows = entries // terms.shape[1]
        values = weights.take(entries) / norms[rows]
        return SparseRows(len(terms), rows, columns[entries], values)


def term_frequencies(texts_df: DataFrame, width: int) -> np.ndarray:
    """Sum :meth:`Passages.frequencies` over the ``text`` column of a DataFrame."""
    return _tree_sum(
        texts_df,
        lambda block: Passages.of(block["text"], width).frequencies(),
        (NUM_TERM_BUCKETS,),
    )


def randomized_svd(
    texts_df: DataFrame,
    weights: TermWeights,
    width: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Return the top right singular vectors of the passage-term matrix ``A``, as columns.

    Uses the Nystrom variant from Halko, Martinsson and Tropp (2011). One pass over the passages
    multiplies the Gram matrix of ``A`` by a random basis, and the vectors are derived from that
    sketch. Only partial sums leave the executors, and their size is independent of passage count.

    Args:
        texts_df: Rows with ``text`` and a ``scale`` factor for that text's passages in ``A``.
        weights: TF-IDF weights used to vectorise the passages.
        width: Number of words per passage.
        rank: Maximum number of vectors to return.
        power_iterations: Number of extra passes, each of which moves the basis closer to the top
            singular vectors.
        seed: Seed for the random basis, which is the same in every task regardless of partitioning.
    """
    num_terms = len(weights.indexed)
    sketch_size = min(rank + _OVERSAMPLING, num_terms)

    def multiply_gram_by_basis(block: pa.RecordBatch) -> np.ndarray:
        passages = Passages.of(block["text"], width)
        vectors = weights.vectors(passages.terms)
        scales = (
            block["scale"].to_numpy().astype(np.float32)[passages.text[vectors.rows]]
        )
        vectors = vectors._replace(values=vectors.values * scales)
        return vectors.transposed(num_terms).times(vectors.times(basis))

    sketch = np.random.default_rng(seed).standard_normal((num_terms, sketch_size))
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(sketch)[0].astype(np.float32)
        sketch = _tree_sum(texts_df, multiply_gram_by_basis, (num_terms, sketch_size))
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    factor = (
        sketch
        @ eigvecs
        / np.sqrt(np.maximum(eigvals, _NOISE_TOLERANCE * (eigvals[-1] or 1)))
    )
    singular_vectors = np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
    return np.ascontiguousarray(singular_vectors, np.float32)


def _tree_sum(
    texts_df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks, first per partition and then with ``treeAggregate``."""
    ship_package(texts_df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows] for batch in batches for rows in block_slices(batch["text"])
        )
        total = sum(map(block_fn, blocks), np.zeros(shape))
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = texts_df.mapInArrow(sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row[0])
    )
    fan_in = max(2, _VALUES_PER_TASK // math.prod(shape))
    depth = max(2, math.ceil(math.log(partial_sums.getNumPartitions() or 1, fan_in)))
    total = partial_sums.treeAggregate(0.0, np.add, np.add, depth)
    return (np.zeros(shape).ravel() + total).reshape(shape)
