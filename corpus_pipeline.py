"""Convert raw documents to packed training sequences, materializing the output of each stage.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except
the last preserve the input columns, and all accept an empty DataFrame.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tillhouse.llm.corpus import load_documents, load_labels, configure_session
from tillhouse.llm.credentials import redact_secrets
from tillhouse.llm.documents import unpack_row
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.quality_rules import drop_rejected
from tillhouse.llm.queries import BYTE_TOKENIZER, SEQUENCE_TOKENS
from tillhouse.llm.substrings import deduplicate_substrings
from tillhouse.llm.tokens import get_tokenizer_path
from tillhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including null and empty texts.

    Rows are evaluated individually, even with null or duplicate ids. A null `lang` forms its own
    stratum.
    """
    configure_session(spark)
    return drop_rejected(docs, load_labels(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group, keeping the row with the smallest id (nulls last)."""
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first occurrence.

    Documents are retained even if they become empty. For duplicate ids, the row with the longest
    text is kept. Rows with a null id pass through unchanged.
    """
    configure_session(spark)
    return _apply_text_operator(docs, lambda df: deduplicate_substrings(df, window=20))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential parts without dropping any rows."""
    configure_session(spark)
    return _apply_text_operator(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token ids and sequence position.

    An empty text yields only the end-of-document token.
    """
    configure_session(spark)
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator` to `text`, keeping all columns and updating `n_chars` on length changes."""
    metadata = struct("*").withField("text", lit(None).cast("string"))
    texts = docs.select(
        "doc_id", "text", length("text").alias("before"), metadata.alias("row")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_length = when(length("text") != col("before"), length("text"))
        row = row.withField("n_chars", coalesce(updated_length, "row.n_chars"))
    return unpack_row(operator(texts).select(row.alias("row")))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
