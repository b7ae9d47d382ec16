"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from gpumeter.llm.batches import EncodedWords, as_bytes, map_text_blocks

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# About 150 bytes per entry. The cache is cleared when full; frequent words repopulate it quickly.
_WORD_CACHE_SIZE = 700_000

_TEXTS_PER_CALL = 32
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_EMPTY_IDS = pa.scalar(b"", pa.large_binary())
_PROBE_TEXT = f" {_LETTERS}{_PUNCTUATION}\tIt's  2 o'clock,\r\nÉté; naïve. Straße? (x)\x0b\x0cthe The the.\n"


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordCache(dict):
    """Lazily populated cache of packed token ids, keyed by word."""

    def __init__(self, encode_word: Callable[[str], Sequence[int]]) -> None:
        super().__init__()
        self._ids_of = encode_word

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = _pack_ids(self._ids_of(word))
        return ids

    def look_up(self, words: pa.Array) -> pa.Array:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        encoded = words.dictionary_encode()
        packed_ids = map(
            self.__getitem__, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array(packed_ids, _EMPTY_IDS.type).take(encoded.indices)


class _WordEncoder:
    """Encodes each distinct word once.

    The letters of a plain Latin word are passed directly to the tokenizer's model, using a
    character mapping precomputed from its normalizer and pre-tokenizer. Everything else goes
    through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def preprocess(text: str) -> str:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer is not None:
                text = "".join(
                    part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
                )
            return text

        char_map = {ord(char): preprocess(char) for char in _LETTERS}
        tokenize = tokenizer.model.tokenize
        self._folds_case = preprocess("A") == preprocess("a")
        self._stems = _WordCache(
            lambda stem: [token.id for token in tokenize(stem.translate(char_map))]
        )
        self._rests = _WordCache(
            lambda remainder: tokenizer.encode(remainder, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_ids, bounds, words = EncodedWords.of(texts)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
        stems = self._stems.look_up(
            pc.ascii_lower(stems) if self._folds_case else stems
        )
        remainders = self._rests.look_up(
            pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        )
        word_tokens = pc.binary_join_element_wise(stems, remainders, _EMPTY_IDS).take(
            word_ids
        )
        text_tokens = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, word_tokens), _EMPTY_IDS
        )
        return as_bytes(text_tokens).tolist()


class Encoder:
    """Produces the same ids as a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer discards whitespace, each distinct word is encoded only once, which is several
    times faster. This is detected with a probe text; other tokenizers encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        return self._fastest(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fastest(self) -> Callable[[pa.Array], list[bytes]]:
        encode_by_word = _WordEncoder(self._tokenizer).encode
        probe = pa.array([_PROBE_TEXT])
        return (
            encode_by_word
            if encode_by_word(probe) == self._whole(probe)
            else self._whole
        )

    def _whole(self, texts: pa.Array) -> list[bytes]:
        return [
            _pack_ids(encoding.ids)
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``max_tokens`` ids.

    A null or empty text produces one chunk containing only ``end_id``. Each row is chunked
    independently, even if its id is null or duplicated. Other columns are dropped, and empty input
    produces an empty result.

    Args:
        docs: Documents with id and text columns.
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only needed on the driver.
        max_tokens: Number of tokens per chunk. A document's last chunk may be shorter.
        end_id: End-of-document token id appended to each document.
        id_col: Name of the id column.
        text_col: Name of the text column.

    Returns:
        One row per chunk: the id, ``piece`` (0-based chunk index), ``start`` (token offset in the
        document), ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    end_token = _pack_ids([end_id])
    chunk_bytes = max_tokens * ID_BYTES

    def chunk_texts(texts: pa.Array) -> tuple[list[list[bytes]]]:
        encoded = (ids + end_token for ids in encoder.encode(texts))
        return (
            [
                [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
                for ids in encoded
            ],
        )

    return (
        map_text_blocks(
            docs.select(id_col, text_col), text_col, chunk_texts, "pieces array<binary>"
        )
        .select(id_col, posexplode("pieces").alias("piece", "token_ids"))
        .select(
            id_col,
            "piece",
            (col("piece").cast("long") * max_tokens).alias("start"),
            (length("token_ids") / ID_BYTES).cast("long").alias("length"),
            "token_ids",
        )
    )
