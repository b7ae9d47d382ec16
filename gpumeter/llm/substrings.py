"""Exact substring deduplication across documents using De Bruijn graph compaction.

:mod:`~gpumeter.llm.debruijn` finds the repeated paths and the walks along them. Joins then extract
each path's text once from its source, concatenate the paths of each walk, and compare the result
with the words of the walk's document. Hashes only generate candidates, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gpumeter.llm import debruijn
from gpumeter.llm.batches import as_bytes, block_slices, map_text_blocks
from gpumeter.llm.columns import clean_text, unique_column_name
from gpumeter.sources.scratch import materialize

# A path's text is stored as the first word of each edge plus the words of its last node.
_PATH_TYPE = pa.struct(
    {"start": pa.int64(), "lead": pa.string(), "last_node": pa.string()}
)
_PATH_TEXT_SCHEMA = pa.schema(
    {"source": pa.int64(), "tile": pa.int64(), "paths": pa.list_(_PATH_TYPE)}
)

# Each row is a span that matches its source, or a mismatched window with ``stray_words`` set.
_VERIFICATION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc", "text_hash", "start", "end"), pa.int64()),
        "stray_words": pa.binary(),
    }
)

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_bits: int = 32,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so the first document keeps a passage and repeats within a document are kept.
    Null and empty texts have no words. Each input row produces one output row based on its own
    text. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Existing columns with the same name as an output column are
    replaced, and empty input produces an empty result.

    Args:
        docs: Documents with an integer id. Texts are shuffled once if there are no other columns.
        window: Minimum length of a duplicate span, in words.
        id_col: Name of the id column.
        text_col: Name of the text column.
        key_bits: Number of hash bits used to find candidates. Does not affect the result.

    Returns:
        The input rows with ``n_words``, ``n_removed``, the ``removed`` spans (0-based word offsets,
        end exclusive) and ``kept_text``, the remaining words joined by single spaces.
    """
    if window < 1 or not 1 <= key_bits <= 32:
        raise ValueError("window must be at least 1, and key_bits from 1 to 32")
    doc_col = unique_column_name(docs, "doc")
    spans_col = unique_column_name(docs, "spans")
    docs_with_id = docs.where(col(id_col).isNotNull())
    texts = docs_with_id.select(
        col(id_col).cast("long").alias("doc"), clean_text(text_col)
    )
    walks = materialize(
        debruijn.find_repeated_walks(texts.toDF("doc", "text"), window, key_bits),
        "walks",
    )

    # All three joins with the texts have the same left side, so Spark shuffles it only once.
    def join_texts(items: DataFrame) -> DataFrame:
        joined = docs_with_id.join(
            items.toDF(doc_col, spans_col), col(id_col) == col(doc_col)
        )
        inputs = joined.select(
            doc_col, xxhash64(text_col), clean_text(text_col), spans_col
        )
        return inputs.toDF("doc", "text_hash", "text", "work")

    paths = debruijn.build_unitigs(walks).groupBy("source")
    paths = paths.agg(sort_array(collect_list(struct("tile", "start", "end"))))
    path_texts = _flat_map_documents(
        join_texts(paths), _extract_path_texts, window, _PATH_TEXT_SCHEMA
    )
    match_results = _flat_map_documents(
        join_texts(_build_candidate_matches(walks, path_texts)),
        _verify_candidate_matches,
        window,
        _VERIFICATION_SCHEMA,
    )
    repeats = _collect_confirmed_spans(match_results).toDF(doc_col, spans_col)

    annotated = docs_with_id.join(repeats, col(id_col) == col(doc_col), "left").drop(
        doc_col
    )
    docs_without_id = docs.where(col(id_col).isNull()).withColumn(spans_col, lit(None))
    return map_text_blocks(
        annotated.union(docs_without_id),
        text_col,
        _remove_spans,
        _RESULT_SCHEMA,
        xxhash64(text_col),
        spans_col,
    ).drop(spans_col)


def _build_candidate_matches(walks: DataFrame, path_texts: DataFrame) -> DataFrame:
    """Collect each document's candidate matches by rebuilding the source passage of each walk."""
    start = col("source_start")
    end = col("source_start") + col("edges")
    walk_paths = F.filter(
        "paths", lambda path: (path["start"] >= start) & (path["start"] < end)
    )
    passage = concat_ws(" ", "taken.lead", try_element_at("taken.last_node", lit(-1)))
    candidate = struct(
        "starts", (col("doc") > col("source")).alias("is_later"), passage
    )
    return (
        walks.join(path_texts, ["source", "tile"])
        .withColumn("taken", walk_paths)
        .groupBy("doc")
        .agg(collect_list(candidate))
    )


def _collect_confirmed_spans(match_results: DataFrame) -> DataFrame:
    """Collect each document's verified spans and any mismatched windows seen under a smaller id.

    A mismatched window is a hash collision with its source. Its exact duplicates have the same
    hash and are mismatches too, so it is enough to compare mismatched windows with each other.
    """
    is_verified = col("stray_words").isNull()
    duplicate_window = Window.partitionBy("stray_words", when(is_verified, col("doc")))
    return (
        match_results.withColumn("first_doc", F.min("doc").over(duplicate_window))
        .where(is_verified | (col("doc") > col("first_doc")))
        .groupBy("doc")
        .agg(collect_list(struct("text_hash", "start", "end")))
    )


def _as_tuples(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Convert each list of structs to tuples, with strings as bytes. Null lists become empty."""
    fields = [
        (
            as_bytes(field) if pa.types.is_string(field.type) else field.to_numpy(False)
        ).tolist()
        for field in lists.flatten().flatten()
    ]
    rows = zip(*fields)
    return (
        list(islice(rows, size))
        for size in lists.value_lengths().fill_null(0).to_pylist()
    )


def _flat_map_documents(
    docs: DataFrame, func: Callable[..., Iterable[tuple]], k: int, schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over each document's id, text hash, words and work items, passing ``k``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows] for batch in batches for rows in block_slices(batch["text"])
        )
        for block in map(debruijn.distinct_texts, blocks):
            ids = block["doc"].to_pylist()
            hashes = block["text_hash"].to_pylist()
            words = map(bytes.split, as_bytes(block["text"]))
            documents = zip(ids, hashes, words, _as_tuples(block["work"]))
            output_rows = [row for document in documents for row in func(*document, k)]
            yield pa.RecordBatch.from_struct_array(
                pa.array(output_rows, pa.struct(schema))
            )

    return docs.mapInArrow(process_batches, from_arrow_schema(schema))


def _extract_path_texts(
    source: int, _text_hash: int, words: list[bytes], paths: list[tuple], k: int
) -> Iterator[tuple]:
    for tile, tile_paths in groupby(paths, itemgetter(0)):
        path_texts = [
            (start, b" ".join(words[start:end]), b" ".join(words[end : end + k - 1]))
            for _, start, end in tile_paths
        ]
        yield source, tile, path_texts


def _verify_candidate_matches(
    doc: int, text_hash: int, words: list[bytes], claims: list[tuple], k: int
) -> Iterator[tuple]:
    verified = []
    candidates = (
        (starts, is_later, passage.split()) for starts, is_later, passage in claims
    )
    for start, is_later, source_words in (
        (pos, *rest) for starts, *rest in candidates for pos in starts
    ):
        if (
            len(source_words) >= k
            and words[start : start + len(source_words)] == source_words
        ):
            verified += [(start, start + len(source_words))] * is_later
            continue
        for pos in range(start, min(start + len(source_words), len(words)) - k + 1):
            if words[pos : pos + k] != source_words[pos - start : pos - start + k]:
                yield doc, text_hash, pos, pos + k, b" ".join(words[pos : pos + k])
            elif is_later:
                verified.append((pos, pos + k))
    for start, end in _merge_spans(verified):
        yield doc, text_hash, start, end, None


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    texts: pa.Array, text_hashes: pa.Array, repeats: pa.ListArray
) -> Iterator[tuple]:
    results = []
    for text, row_hash, spans in zip(
        as_bytes(texts), text_hashes.to_pylist(), _as_tuples(repeats)
    ):
        words = text.split()
        removed = _merge_spans(
            (start, end) for text_hash, start, end in spans if text_hash == row_hash
        )
        bounds = [0, *(bound for span in removed for bound in span), len(words)]
        segments = (
            b" ".join(words[start:end])
            for start, end in batched(bounds, 2)
            if start < end
        )
        n_removed = sum(end - start for start, end in removed)
        results.append((len(words), n_removed, removed, b" ".join(segments)))
    return zip(*results)
