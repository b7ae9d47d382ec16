"""Utilities for applying numpy functions to a text column in bounded-size blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gpumeter.llm.columns import clean_text, unique_column_name
from gpumeter.llm.shipping import ship_package

# Limits worker memory, since intermediate arrays take tens of bytes per byte of text.
BLOCK_BYTES = 2 << 20

# Per-row overhead added to the text size, which limits the row count in a block of empty texts.
_ROW_BYTES = 64


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about :data:`BLOCK_BYTES`. Longer texts are not split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = run_starts(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_text_blocks(
    docs: DataFrame,
    text_col: str,
    func: Callable[..., Sequence],
    output_schema: StructType | str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Apply a function to each block of texts and add its outputs as columns.

    Only the texts and ``extra_cols`` are sent to Python workers, and no shuffle is required.

    Args:
        docs: Input DataFrame. Existing columns with an output column's name are replaced.
        text_col: Text column, passed to ``func`` after :func:`~.columns.clean_text`.
        func: Takes Arrow arrays of the texts and ``extra_cols``, and returns one sequence of
            values per output column.
        output_schema: Names and types of the output columns.
        *extra_cols: Additional input columns for ``func``.
    """
    ship_package(docs.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch if isinstance(batch, tuple) else (batch,)
            for rows in block_slices(inputs[0]):
                columns = func(*(values[rows] for values in inputs))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Spark does not evaluate the UDF again for a downstream filter.
    block_udf = arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = unique_column_name(docs, "results")
    return (
        docs.withColumn(temp_col, block_udf(clean_text(text_col), *extra_cols))
        .withColumns({name: col(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of ``bytes``, whose ``split()`` only splits on ASCII whitespace."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    strings = texts.cast(pa.large_string())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_ids_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run ID and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``n`` is ``vocabulary[ids[bounds[n]:bounds[n + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(), tokens.offsets.to_numpy(), encoded.dictionary
        ).filled()

    def filled(self) -> EncodedWords:
        """Return a copy with empty words removed."""
        non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]
        return EncodedWords(
            self.ids[non_empty],
            sizes_to_offsets(non_empty)[self.bounds],
            self.vocabulary,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike IDs, hashes are stable across blocks."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]
