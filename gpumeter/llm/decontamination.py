"""Detect benchmark contamination in documents, including paraphrased items.

Every document passage is projected into a :mod:`~gpumeter.llm.latent` space and compared with the
benchmark passages by cosine similarity. Candidates are then verified using the word-level longest
common subsequence (LCS), which tolerates insertions and substitutions, and the item's answer.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gpumeter.llm.batches import map_text_blocks
from gpumeter.llm.columns import clean_text, unique_column_name
from gpumeter.llm.latent import (
    Passages,
    TermWeights,
    hash_normalized_words,
    randomized_svd,
    term_frequencies,
)
from gpumeter.sources.scratch import materialize

# A term is a stop word if it occurs in more than this fraction of passages in both the corpus and
# the benchmark. Requiring both preserves an item's term weights no matter how often it has leaked.
_STOP_SHARE = 0.02
_STOP_PASSAGES = 8

# Items without an answer are treated as completion tasks, with this many final words as the answer.
_CLOSING_WORDS = 5

# Approximate number of cosine similarities held in memory at once.
_COSINES = 1 << 20

_EVIDENCE_FIELDS = "lcs_share double, answer_found boolean, cosine double"


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Attributes:
        passage_words: Number of words per passage.
        rank: Dimensionality of the latent space.
        power_iterations: Number of power iterations in the randomised SVD. They refine the leading
            dimensions at the expense of outlier items, which must be detected just as reliably.
        min_cosine: Minimum cosine similarity for a passage pair to become a candidate.
        index_chars: Approximate maximum number of benchmark characters in the index sent to tasks.
            Larger benchmarks are searched one shard at a time.
    """

    passage_words: int = 32
    rank: int = 192
    power_iterations: int = 0
    min_cosine: float = 0.3
    index_chars: int = 500_000


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for classifying a candidate as a leak.

    Attributes:
        min_share: Minimum fraction of an item's passage that must occur in order within a document
            window 1.5 times its length.
        answered_share: Minimum fraction required when the item's answer occurs nearby.
        min_words: Minimum LCS length in words. Shorter items are too common to count as leaked.
        quote_words: Number of consecutive matching words that counts as a leak regardless of the
            fraction matched.
    """

    min_share: float = 0.6
    answered_share: float = 0.4
    min_words: int = 8
    quote_words: int = 13

    def weigh(
        self, item: Sequence[int], answer: Sequence[int], context: Sequence[int]
    ) -> tuple[float, bool] | None:
        """Return ``(lcs_share, answer_found)``, or None if the candidate is not a leak."""
        min_length = min(self.quote_words, math.ceil(self.answered_share * len(item)))
        lcs_length = longest_common_subsequence(
            item, context, len(item) * 3 // 2, max(min_length, self.min_words)
        )
        if not lcs_length:
            return None
        lcs_share = lcs_length / len(item)
        answer_found = _has_common_ngram(answer, context, len(answer))
        is_leak = lcs_share >= (self.answered_share if answer_found else self.min_share)
        if is_leak or _has_common_ngram(item, context, self.quote_words):
            return lcs_share, answer_found
        return None


def longest_common_subsequence(
    item: Sequence[int], words: Sequence[int], window_size: int, at_least: int = 0
) -> int:
    """Return the maximum LCS length between ``item`` and any ``window_size`` consecutive ``words``.

    Uses a bit-parallel algorithm (Hyyrö, 2004). Returns 0 if the length is below ``at_least``.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        word_masks[word] |= 1 << i
    hits = [
        (pos, word_masks[word]) for pos, word in enumerate(words) if word in word_masks
    ]
    full_mask = (1 << len(item)) - 1

    def compute_lcs_length(first_hit: int, end: int) -> int:
        unmatched = full_mask
        for pos, mask in hits[first_hit:]:
            if pos >= end:
                break
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(item) - unmatched.bit_count()

    upper_bound = compute_lcs_length(0, len(words))
    best = 0
    for first_hit, (pos, _) in enumerate(hits if upper_bound >= at_least else ()):
        if best >= min(upper_bound, len(hits) - first_hit):
            break
        best = max(best, compute_lcs_length(first_hit, pos + window_size))
    return best if best >= at_least else 0


def _has_common_ngram(one: Sequence[int], other: Sequence[int], n: int) -> bool:
    ngrams = set(zip(*(one[offset:] for offset in range(n))))
    return not ngrams.isdisjoint(zip(*(other[offset:] for offset in range(n))))


class BenchmarkIndex(NamedTuple):
    """Index of benchmark passages. A projection times ``probes`` gives cosine similarities."""

    item_ids: list
    answers: list[list[int]]
    passages: Passages
    weights: TermWeights
    basis: np.ndarray
    probes: np.ndarray

    def candidates(
        self, terms: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (input passage, benchmark passage, cosine) for pairs that meet ``min_cosine``."""
        batch_size = max(1, _COSINES // self.probes.shape[1])
        for start in range(0, len(terms), batch_size):
            projected = self.weights.vectors(terms[start : start + batch_size]).times(
                self.basis
            )
            cosines = projected @ self.probes
            for row in np.flatnonzero(cosines.max(axis=1) >= min_cosine).tolist():
                for col in np.flatnonzero(cosines[row] >= min_cosine).tolist():
                    yield start + row, col, min(float(cosines[row, col]), 1.0)

    def leaks(
        self, texts: pa.Array, min_cosine: float, evidence: MatchCriteria
    ) -> list[list[tuple]]:
        """Return the benchmark items found in each text, with each item's highest match scores."""
        width = self.passages.terms.shape[1]
        passages = Passages.of(texts, width)
        matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage, benchmark_passage, cosine in self.candidates(
            passages.terms, min_cosine
        ):
            item, text_matches = (
                self.passages.text[benchmark_passage],
                matches[passages.text[passage]],
            )
            item_words = self.passages.around(benchmark_passage, 0, 0)
            context = passages.around(passage, width, 2 * width)
            if result := evidence.weigh(item_words, self.answers[item], context):
                scores = (*result, cosine)
                text_matches[item] = tuple(
                    map(max, scores, text_matches.get(item, scores))
                )
        return [
            [(self.item_ids[item], *scores) for item, scores in hits.items()]
            for hits in matches
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    answer_col: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Search each full text for benchmark items and add ``leaks`` and ``contaminated`` columns.

    Matching ignores case and punctuation. Null or empty texts, null, empty or very short items,
    and empty benchmarks produce no matches. Rows are evaluated independently, so document IDs are
    not used and duplicate rows are preserved. Duplicate items count once, but identical items with
    different IDs are all reported. Existing columns with an output column's name are replaced.
    The term weights and the latent space are fitted on every passage of every row.

    Args:
        docs: Input documents. They are scanned three times and never shuffled.
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        text_col: Text column in ``docs``.
        answer_col: Answer column in ``benchmark``. Items without an answer are treated as
            completion tasks, with their last five words as the answer.
        retrieval: Settings for candidate retrieval.
        evidence: Thresholds for classifying a candidate as a leak.

    Returns:
        The input rows with the added columns. Leaks are sorted by ``item_id``, and each includes
        ``answer_found`` and the maximum ``lcs_share`` and ``cosine`` across its passages.
    """
    answer = clean_text(answer_col) if answer_col else lit("")
    items = benchmark.select(
        "item_id", clean_text("text").alias("text"), answer.alias("answer")
    )
    items = items.filter(F.col("text") != "").distinct()
    total_chars = items.agg(F.sum(length("text") + length("answer"))).first()[0] or 0
    num_shards = math.ceil(total_chars / retrieval.index_chars)

    texts = docs.select(clean_text(text_col).alias("text"))
    frequencies = term_frequencies(texts, retrieval.passage_words)

    leaks_type = (
        f"array<struct<item_id {dict(items.dtypes)['item_id']}, {_EVIDENCE_FIELDS}>>"
    )
    leaks_col = unique_column_name(docs, "leaks")
    matches_col = unique_column_name(docs, "found")
    result = docs.withColumn(leaks_col, array().cast(leaks_type))
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        if index := _build_index(shard_items, texts, frequencies, retrieval):
            search = partial(_find_leaks, index, retrieval.min_cosine, evidence)
            result = materialize(result, "searched") if shard else result
            result = map_text_blocks(
                result, text_col, search, f"{matches_col} {leaks_type}"
            )
            result = result.withColumn(leaks_col, concat(leaks_col, matches_col)).drop(
                matches_col
            )
    output_cols = {"contaminated": size(leaks_col) > 0, "leaks": sort_array(leaks_col)}
    return result.withColumns(output_cols).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    answer_col: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving all input columns."""
    wrapped = docs.select(struct("*").alias("row"), F.col(text_col).alias("text"))
    annotated = find_contamination(
        wrapped, benchmark, "text", answer_col, retrieval, evidence
    )
    return annotated.filter(~F.col("contaminated")).select("row.*")


def _find_leaks(
    index: BenchmarkIndex, min_cosine: float, evidence: MatchCriteria, texts: pa.Array
) -> tuple:
    return (index.leaks(texts, min_cosine, evidence),)


def _compute_term_weights(corpus: np.ndarray, benchmark: np.ndarray) -> TermWeights:
    """Weight terms by their mean IDF across corpus and benchmark, and index the benchmark terms."""
    idf = (
        sum(np.log((1 + counts[0]) / (1 + counts)) for counts in (corpus, benchmark))
        / 2
        + 1
    )
    is_common = [
        c > max(_STOP_SHARE * c[0], _STOP_PASSAGES) for c in (corpus, benchmark)
    ]
    idf[is_common[0] & is_common[1]] = idf[0] = 0
    return TermWeights(idf.astype(np.float32), np.flatnonzero(idf * benchmark))


def _build_index(
    items: DataFrame,
    corpus: DataFrame,
    frequencies: np.ndarray,
    retrieval: RetrievalConfig,
) -> BenchmarkIndex | None:
    """Fit a latent index on the corpus and a benchmark shard, or return None if no term is indexed."""
    table = items.toArrow().sort_by([("text", "ascending"), ("item_id", "ascending")])
    if not table.num_rows:
        return None
    passages = Passages.of(table["text"].combine_chunks(), retrieval.passage_words)
    weights = _compute_term_weights(frequencies, passages.frequencies())
    if not len(weights.indexed):
        return None

    # Cap the corpus's total weight at the benchmark's so benchmark terms stay distinguishable.
    scale = min(1.0, math.sqrt(len(passages.terms) / max(frequencies[0], 1)))
    training_texts = items.select("text", lit(1.0).alias("scale"))
    training_texts = training_texts.union(corpus.select("text", lit(scale)))
    basis = randomized_svd(
        training_texts,
        weights,
        retrieval.passage_words,
        retrieval.rank,
        retrieval.power_iterations,
    )

    # Divide by the squared norm so an exact copy has cosine 1 regardless of projection loss.
    projected = weights.vectors(passages.terms).times(basis)
    probes = projected.T / np.maximum(np.square(projected).sum(axis=1), 1e-9)
    words, offsets = hash_normalized_words(table["answer"].combine_chunks())
    answer_words = np.split(words, offsets[1:-1])
    texts = np.split(passages.words, passages.bounds[1:-1])
    answers = [
        answer.tolist() or item[-_CLOSING_WORDS:].tolist()
        for answer, item in zip(answer_words, texts)
    ]
    return BenchmarkIndex(
        table["item_id"].to_pylist(), answers, passages, weights, basis, probes
    )
