"""Language-independent word-shape features."""

from __future__ import annotations

import re
from bisect import bisect
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gpumeter.llm.batches import EncodedWords
from gpumeter.llm.crf import TokenSequences

# Surrounding punctuation that is not considered part of a word.
LEADING_PUNCTUATION = "\"'[{<*#“‘«"
TRAILING_PUNCTUATION = "\"'.,;:!?)]}>*#$%&”’»"

# Context keywords used as lexical features, grouped by the category they indicate.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra dear",
    "name": "name named signed surname",
    "street": "street st road rd avenue ave lane drive boulevard blvd",
    "secret": "token password passwd secret key api_key apikey bearer",
    "phone": "call phone tel mobile fax",
    "at": "at",
    "dot": "dot",
}

_CUE_WORDS = {word: cue for cue, words in CUES.items() for word in words.split()}
_CUE_BY_INDEX = ["", *_CUE_WORDS.values()]
_LENGTH_BUCKETS = (2, 3, 5, 8, 12, 16, 20, 32)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+", re.DOTALL)


class _ShapeTable(dict):
    """Maps uppercase letters to ``A``, other letters to ``a`` and digits to ``9``.

    All other characters are unchanged.
    """

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        letter_shape = "A" if char.isupper() else "a"
        self[code_point] = (
            "9" if char.isdecimal() else letter_shape if char.isalpha() else char
        )
        return self[code_point]


_SHAPE_TABLE = _ShapeTable()


def shape_tokens(lines: pa.Array) -> TokenSequences:
    """Tokenize each line into words. Words with identical features share a token type."""
    words = EncodedWords.of(lines)
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, LEADING_PUNCTUATION + TRAILING_PUNCTUATION + "(")
    )
    cue_ids = (
        pc.index_in(normalized, pa.array(_CUE_WORDS, normalized.type))
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    shape_text = "\n".join(words.vocabulary.to_numpy(zero_copy_only=False)).translate(
        _SHAPE_TABLE
    )
    shape_ids, shapes = pd.factorize(
        np.array(shape_text.split("\n"), object)[: len(cue_ids)]
    )
    pair_ids, shape_cue_pairs = pd.factorize(shape_ids * len(_CUE_BY_INDEX) + cue_ids)

    type_ids: dict[tuple[str, ...], int] = {}
    pair_type_ids = [
        type_ids.setdefault(
            _features(shapes[shape_id], _CUE_BY_INDEX[cue_id]), len(type_ids)
        )
        for shape_id, cue_id in zip(*np.divmod(shape_cue_pairs, len(_CUE_BY_INDEX)))
    ]
    word_type_ids = np.array(pair_type_ids, np.int32)[pair_ids]
    return TokenSequences(list(type_ids), word_type_ids[words.ids], words.bounds)


@lru_cache(maxsize=1 << 14)
def _features(shape: str, cue: str) -> tuple[str, ...]:
    left_stripped = shape.lstrip(LEADING_PUNCTUATION)
    core = left_stripped.rstrip(TRAILING_PUNCTUATION)
    classes = "".join(sorted(set(core) & set("Aa9@=:")))
    short_shape = _REPEATED_CHAR_PATTERN.sub(r"\1", core)
    features = [
        f"classes={classes}",
        f"shape={short_shape if len(short_shape) <= 8 else 'long'}",
        f"before={shape[: len(shape) - len(left_stripped)][-1:]}",
        f"after={left_stripped[len(core) :][:1]}",
    ]
    if "9" in core:
        features.append(
            f"classes={classes},length={bisect(_LENGTH_BUCKETS, len(core))}"
        )
    if classes == "9" and len(core) < 20:
        features.append(f"digits={core}")
    if cue:
        features += [f"cue={cue}", f"cue={cue},shape={short_shape}"]
    return tuple(features)
