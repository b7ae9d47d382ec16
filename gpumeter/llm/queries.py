"""LLM data operators configured with production settings, run on a directory of corpus tables.

The directory must contain ``<table>.parquet`` for each of the :data:`TABLES` that a query reads.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from gpumeter.llm.decontamination import find_contamination
from gpumeter.llm.language import fit_language_model, identify_languages
from gpumeter.llm.packing import pack_pieces
from gpumeter.llm.pii import PATTERN_KINDS, find_pii, fit_pii_tagger
from gpumeter.llm.pii_examples import generate_synthetic_examples
from gpumeter.llm.quality import QualityModel, fit_quality_model, score_quality
from gpumeter.llm.search import top_inner_products
from gpumeter.llm.simhash import simhash_components
from gpumeter.llm.substrings import remove_repeated_spans
from gpumeter.llm.tokens import tokenize_and_chunk
from gpumeter.llm.urls import ALLOW, BLOCK, Rule, classify_urls, create_rule_table
from gpumeter.sources.dataset import Dataset

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

# Minimum score to keep a document. Dropping a good document costs more than keeping a bad one.
MIN_QUALITY = 0.3

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Vector components are scaled by this factor and floored to integers so that scores are exact.
_QUANTIZATION_SCALE = 1024
_QUERY_STRIDE = 100
_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the :data:`TABLES` using the schema stored in its files."""
    return Dataset(spark, data_dir).read_as_stored(table_name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks of at most :data:`SEQUENCE_TOKENS`, each with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the kept text's hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, window=13).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = build_token_chunks(read_table(spark, data_dir, "documents"))
    return pack_pieces(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_components(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the strongest match for each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_position = array_position(
        "leaks.lcs_share", array_max("leaks.lcs_share")
    ).cast("int")
    return contamination.select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        get("leaks", best_position - 1).alias("clearest"),
    ).select("doc_id", "contaminated", "n_items", "clearest.*")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the pattern-matched spans."""

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_pii(docs, fit_pii_tagger(generate_synthetic_examples(spark))).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and allow/block verdict under :data:`URL_RULES`."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


URL_FILTER_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for every 100th vector, excluding itself."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * _QUANTIZATION_SCALE
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % _QUERY_STRIDE == 0), k=10
    )


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 10
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "cross_entropy"
    )
