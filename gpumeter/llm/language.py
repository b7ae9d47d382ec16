"""Language identification using cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's sample text. Each phrase costs
the bits needed to encode a pointer into that sample, so the number of phrases per byte estimates
the text's cross-entropy with the language. The language with the lowest cost is selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gpumeter.llm.automaton import PADDING, SuffixAutomaton
from gpumeter.llm.batches import run_ids_and_positions, utf8_bytes, map_text_blocks
from gpumeter.llm.sampling import sample_by_label

UNDETERMINED = "und"

# Texts are parsed in parallel lanes of this many bytes, so one long text takes no more steps than
# many short ones. Phrases end at lane boundaries, which are the same for every language.
LANE_BYTES = 512

_EXCERPT_CHARS = 512
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language sample. Ties are broken by mapping order."""

    automata: Mapping[str, SuffixAutomaton]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, probability and cross-entropy in bits per byte."""
        if not self.automata:
            zeros = np.zeros(len(texts))
            return (
                np.full(len(texts), UNDETERMINED),
                zeros,
                np.ma.masked_all_like(zeros),
            )
        content, offsets = _fold(texts)
        sizes = np.diff(offsets)
        bits = np.array(list(self._bits(content, sizes)))
        min_bits = bits.min(axis=0)
        is_unknown = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                is_unknown,
                UNDETERMINED,
                np.array(list(self.automata))[bits.argmin(axis=0)],
            ),
            np.where(is_unknown, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
            np.ma.array(min_bits / np.maximum(sizes, 1), mask=is_unknown),
        )

    def _bits(self, content: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each text's bit cost per language. A phrase encodes an offset or a literal byte."""
        text_ids, lane_indices = run_ids_and_positions(-(-sizes // LANE_BYTES))
        remaining = sizes[text_ids] - lane_indices * LANE_BYTES
        lanes = np.full((len(lane_indices), LANE_BYTES), PADDING, np.uint8)
        lanes[np.arange(LANE_BYTES) < remaining[:, None]] = content
        lanes = np.ascontiguousarray(lanes.T)
        for automaton in self.automata.values():
            phrase_counts = np.bincount(
                text_ids, automaton.count_phrases(lanes), len(sizes)
            )
            yield phrase_counts * np.log2(automaton.sample_bytes + 256)


def fit_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    chars_per_language: int = 100_000,
) -> LanguageModel:
    """Build each language's automaton from at most ``chars_per_language`` sampled characters.

    Rows with a missing language or text are ignored, and duplicate texts count once. Returns an
    empty model if there is no labelled text.
    """
    samples = sample_by_label(
        labelled_docs, lang_col, text_col, chars_per_language, _EXCERPT_CHARS
    )
    automata = {}
    for language, excerpts in samples.items():
        sample, _ = _fold(pa.array([" ".join(excerpts)]))
        automata[str(language)] = SuffixAutomaton.of(sample.tobytes())
    return LanguageModel(automata)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict each full text's language and add ``lang_pred``, ``score`` and ``cross_entropy``.

    The score is the predicted language's probability among the trained languages. Cross-entropy,
    in bits per byte, is high for texts in any other language. Ties are broken by language name.
    Texts that are null or contain no letters get ``und`` with score 0 and null cross-entropy, as
    do all texts if the model is empty. Rows are evaluated independently, so duplicates are
    preserved. Existing columns with an output column's name are replaced.
    """
    output_schema = "lang_pred string, score double, cross_entropy double"
    return map_text_blocks(docs, text_col, model.identify, output_schema)


def _fold(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing runs of ASCII non-letters to one space."""
    content, offsets = utf8_bytes(pc.utf8_lower(texts))
    content = _BYTE_NORMALIZATION_TABLE.take(content)
    is_space = content == _SPACE
    keep_mask = np.ones(len(content) + 1, bool)
    keep_mask[1:-1] = ~(is_space[1:] & is_space[:-1])
    keep_mask[offsets] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return content[keep_mask[:-1]], offsets - dropped_before
