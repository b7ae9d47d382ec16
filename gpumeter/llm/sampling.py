"""Deterministic, size-limited stratified sampling of labelled text for model training."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from gpumeter.runtime import create_dataframe

# Labels are classes such as languages. Higher cardinality indicates the wrong column was passed.
MAX_LABELS = 500

# Oversample because duplicates inflate the character totals but are only sampled once.
_OVERSAMPLING = 4

_HASH_RANGE = 1 << 52


def sample_by_label(
    docs: DataFrame,
    label_col: str,
    text_col: str,
    chars_per_label: int,
    excerpt_chars: int,
) -> dict[object, list[str]]:
    """Collect distinct excerpts totalling at most ``chars_per_label`` characters per label.

    A text longer than ``excerpt_chars`` contributes one excerpt at a hash-derived offset, so no
    single text dominates the sample. The result depends only on the texts, not on row order or
    partitioning. Null labels and null or empty texts are excluded.

    Raises:
        ValueError: There are more than :data:`MAX_LABELS` distinct labels.
    """
    text = col(text_col)
    size = lit(min(excerpt_chars, chars_per_label))
    start = pmod(xxhash64(text), greatest(length(text) - size + 1, lit(1))) + 1
    excerpt = make_valid_utf8(text.substr(start.cast("int"), size))
    excerpts = (
        docs.filter(col(label_col).isNotNull() & (text != ""))
        .select(col(label_col).alias("label"), excerpt.alias("text"))
        .withColumn("lot", pmod(xxhash64("text"), lit(_HASH_RANGE)) / _HASH_RANGE)
    )
    fraction = _OVERSAMPLING * chars_per_label / F.sum(length("text"))
    cutoffs = excerpts.groupBy("label").agg(
        greatest(fraction, F.min("lot")).alias("last_lot")
    )
    cutoff_rows = cutoffs.limit(MAX_LABELS + 1).collect()
    if len(cutoff_rows) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")

    running_total = F.sum(length("text")).over(
        Window.partitionBy("label").orderBy("lot", "text")
    )
    sampled = (
        excerpts.join(
            broadcast(create_dataframe(docs.sparkSession, cutoff_rows, cutoffs.schema)),
            "label",
        )
        .filter(col("lot") <= col("last_lot"))
        .select("lot", "text", "label")
        .distinct()
        .withColumn("so_far", running_total)
        .filter(col("so_far") <= chars_per_label)
    )
    samples = defaultdict(list)
    for row in sorted(sampled.collect()):
        samples[row.label].append(row.text)
    return dict(sorted(samples.items()))
