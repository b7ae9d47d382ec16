"""Build training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the directory of corpus
tables. Every stage except the last returns only the columns of ``documents``. All stages accept
empty input and treat null text as an empty string.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gpumeter.llm import queries
from gpumeter.llm.decontamination import drop_contaminated
from gpumeter.llm.packing import assemble_sequences, pack_pieces
from gpumeter.llm.pii import find_pii, fit_pii_tagger
from gpumeter.llm.pii_examples import generate_synthetic_examples
from gpumeter.llm.quality import score_quality
from gpumeter.llm.simhash import drop_near_duplicates
from gpumeter.session import get_session
from gpumeter.sources.scratch import materialize

COLUMNS = list(queries.TABLES["documents"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which scores only the text.

    The classifier is trained on the labelled documents in ``sf_dir``. Without labels, all rows
    are kept.
    """
    scored_df = score_quality(
        docs.select(COLUMNS), queries.train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group (nulls last).

    Exact duplicate rows are removed too, and all texts without words form a single group.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``sf_dir``, regardless of id."""
    return drop_contaminated(
        docs.select(COLUMNS), queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    tagged_df = find_pii(
        docs.select(COLUMNS), fit_pii_tagger(generate_synthetic_examples(spark))
    )
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return tagged_df.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences. Empty text yields one EOS token.

    :func:`gpumeter.llm.packing.assemble_sequences` converts the result to one row per sequence.
    """
    return pack_pieces(queries.build_token_chunks(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    packed_df = run_pipeline(spark or get_session("corpus-pipeline"), args.data)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
