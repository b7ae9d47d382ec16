"""Detect and redact personally identifiable information (PII).

Regexes with validators detect the four PII types that have a strict format. A conditional random
field (CRF) over word shapes adds what they miss: names, street addresses, national ids,
credentials, local phone numbers, mistyped card numbers and obfuscated email addresses.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, xxhash64

from gpumeter.llm.batches import sizes_to_offsets, map_text_blocks
from gpumeter.llm.crf import Crf
from gpumeter.llm.shapes import LEADING_PUNCTUATION, TRAILING_PUNCTUATION, shape_tokens

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")


class Span(NamedTuple):
    """A PII span, in code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(match: str) -> bool:
    return all(float(octet) <= 255 for octet in match.split("."))


# Regex and validator for each PII type. To keep matching linear on long runs of letters or digits,
# the email pattern also consumes runs without a domain, and the IP pattern only matches from the
# start of a number.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda m: "@" in m,
    ),
    "ip": (r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def match_patterns(text: str) -> list[Span]:
    """Return each PII type's leftmost non-overlapping regex matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@dataclass(frozen=True)
class PiiTagger:
    """BIO word tagger: 0 is outside, ``2n + 1`` begins ``kinds[n]``, ``2n + 2`` continues it."""

    kinds: tuple[str, ...]
    crf: Crf

    def tag(self, lines: pa.Array) -> dict[int, list[Span]]:
        """Return spans keyed by line index, omitting lines with no tagged words."""
        tokens = shape_tokens(lines)
        labels = self.crf.decode(tokens)
        bounds = tokens.bounds
        tagged_lines = np.unique(
            np.searchsorted(bounds, np.flatnonzero(labels), side="right") - 1
        )
        return {
            idx: self._spans(
                lines[idx].as_py(), labels[bounds[idx] : bounds[idx + 1]].tolist()
            )
            for idx in tagged_lines.tolist()
        }

    def _spans(self, line: str, labels: list[int]) -> list[Span]:
        spans: list[Span] = []
        inside_label = None
        for word, label in zip(_WORD_PATTERN.finditer(line), labels):
            if label % 2:
                spans.append(Span(self.kinds[label // 2], *word.span()))
                inside_label = label + 1
            elif label == inside_label:
                spans[-1] = spans[-1]._replace(end=word.end())
            else:
                inside_label = None
        trimmed = (_trim_punctuation(line, span) for span in spans)
        return [span for span in trimmed if span.start < span.end]


def fit_pii_tagger(
    examples_df: DataFrame, max_rows: int = 5000, max_chars: int = 1000
) -> PiiTagger:
    """Train the tagger on labelled data, such as :func:`~.pii_examples.generate_synthetic_examples`.

    Args:
        examples_df: ``text`` and its ``spans`` (``kind``, ``start`` and ``end``, in code points).
            Null ``spans`` are treated as empty, and a span with a null field is ignored. With no
            examples, the tagger detects nothing.
        max_rows: Maximum number of training examples, sampled by hash.
        max_chars: Longer texts are skipped, since examples are expected to be sentences.
    """
    eligible_df = examples_df.select("text", "spans").filter(
        length("text") <= max_chars
    )
    rows = eligible_df.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    annotations = [
        [Span(s.kind, s.start, s.end) for s in row.spans or () if s] for row in rows
    ]
    annotations = [
        [span for span in spans if None not in span] for spans in annotations
    ]
    kinds = tuple(sorted({span.kind for spans in annotations for span in spans}))
    labels = [
        label
        for row, row_spans in zip(rows, annotations)
        for label in _bio_labels(row.text, row_spans, kinds)
    ]
    tokens = shape_tokens(pa.array([row.text for row in rows], pa.string()))
    return PiiTagger(
        kinds, Crf.fit(tokens, np.array(labels, np.intp), 2 * len(kinds) + 1)
    )


def find_pii(
    docs_df: DataFrame, tagger: PiiTagger, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add its PII spans and a redacted copy.

    Null and empty texts have no spans and stay null or empty. Rows are processed independently, so
    ids are ignored and duplicates are kept. Existing columns with an output name are overwritten.

    Returns:
        The input rows with ``pattern_spans`` (from :func:`match_patterns`), ``spans`` (those plus
        the parts of tagger spans they do not cover) and ``redacted`` (the text with spans replaced
        by placeholders such as ``[EMAIL]``). Spans are sorted by start offset, then in
        :data:`PATTERN_KINDS` order.
    """
    output_schema = (
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, redacted string"
    )
    result_df = map_text_blocks(
        docs_df,
        text_col,
        lambda texts: _detect_and_redact(texts, tagger),
        output_schema,
    )
    return result_df.withColumn("redacted", coalesce("redacted", text_col))


def _bio_labels(text: str, spans: list[Span], kinds: tuple[str, ...]) -> Iterator[int]:
    previous = None
    for word in _WORD_PATTERN.finditer(text):
        span = next(
            (s for s in spans if s.start < word.end() and word.start() < s.end), None
        )
        yield 2 * kinds.index(span.kind) + 1 + (span == previous) if span else 0
        previous = span


def _trim_punctuation(line: str, span: Span) -> Span:
    left_trimmed = line[span.start : span.end].lstrip(LEADING_PUNCTUATION + " ")
    start = span.end - len(left_trimmed)
    return Span(
        span.kind, start, start + len(left_trimmed.rstrip(TRAILING_PUNCTUATION + " "))
    )


def _subtract_matched_spans(
    line: str, tagger_spans: Iterable[Span], pattern_spans: Iterable[Span]
) -> Iterator[Span]:
    """Yield the parts of tagger spans that no regex covers and that contain a letter or digit."""
    covered = bytearray(len(line))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in tagger_spans:
        for gap in re.compile(b"\0+").finditer(covered, start, end):
            if any(map(str.isalnum, line[gap.start() : gap.end()])):
                yield _trim_punctuation(line, Span(kind, *gap.span()))


def _detect_and_redact(texts: pa.Array, tagger: PiiTagger) -> tuple[list, list, list]:
    """Detect and redact PII line by line, since spans never cross a newline.

    The redacted value is None for texts without PII, to avoid sending them back to the JVM.
    """
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    line_to_row = split_texts.value_parent_indices().to_numpy()
    starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[:-1] - starts[split_texts.offsets.to_numpy()[line_to_row]]

    candidate_lines = pc.indices_nonzero(
        pc.match_substring_regex(lines, "[0-9@]")
    ).to_pylist()
    tagger_spans = tagger.tag(lines)
    pattern_spans = defaultdict(list)
    all_spans = defaultdict(list)
    for line_idx in sorted({*candidate_lines, *tagger_spans}):
        line, offset = lines[line_idx].as_py(), int(offsets[line_idx])
        line_matches = match_patterns(line)
        extra_spans = _subtract_matched_spans(
            line, tagger_spans.get(line_idx, ()), line_matches
        )
        for spans_by_row, spans in (
            (pattern_spans, line_matches),
            (all_spans, [*line_matches, *extra_spans]),
        ):
            ordered = sorted(spans, key=lambda span: span.start)
            spans_by_row[line_to_row[line_idx]] += [
                Span(kind, start + offset, end + offset) for kind, start, end in ordered
            ]

    rows = range(len(texts))
    redacted = [
        _redact(texts[row].as_py(), all_spans[row]) if all_spans[row] else None
        for row in rows
    ]
    return (
        [pattern_spans[row] for row in rows],
        [all_spans[row] for row in rows],
        redacted,
    )


def _redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans merge under the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
