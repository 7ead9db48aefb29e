"""Queries that run each corpus operator with production settings, given `(spark, corpus_dir)`.

They return counts and digests instead of texts and token ids, so that runs can be compared.
"""

from collections.abc import Buffer, Callable
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, expr, sha2

from tillhouse.llm.batches import token_ids_to_numpy, map_columns
from tillhouse.llm.bpe import decode_batch, encode_batch
from tillhouse.llm.classifier import fit_quality_model
from tillhouse.llm.corpus import load_documents, load_labels
from tillhouse.llm.documents import text_or_empty, split_words
from tillhouse.llm.hamming import as_hex
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.records import map_records, read_index, write_records
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substrings import deduplicate_substrings
from tillhouse.llm.text_stats import add_text_stats
from tillhouse.llm.tokens import get_tokenizer_path
from tillhouse.sources.scratch import materialize, create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# DuckDB reference query for `repeated_passages` that enumerates every window.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    docs = load_documents(spark, corpus_dir).select("doc_id", "text")
    with_checksum = docs.withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(with_checksum, shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words; return word counts and a digest of each result."""
    text_digest = sha2(concat_ws(" ", split_words(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    docs = load_documents(spark, corpus_dir).select("doc_id", "text")
    return deduplicate_substrings(docs, window=20).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    docs = load_documents(spark, corpus_dir)
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third of the labels."""
    is_holdout = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    docs = load_documents(spark, corpus_dir).select("doc_id", "text")
    doc_stats = materialize(add_text_stats(docs).drop("text"))
    model = fit_quality_model(
        doc_stats, load_labels(spark, corpus_dir).filter(~is_holdout)
    )
    return model.score(doc_stats).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def token_records(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as binary records, then read back per-document token counts and checksums."""
    records_dir = f"{create_scratch_folder(spark)}/records"
    docs = load_documents(spark, corpus_dir)
    write_records(docs, records_dir, get_tokenizer_path(WORD_TOKENIZER), end_id=1)
    output_schema = "n_tokens long, ids_crc32 long"
    return map_records(
        read_index(spark, records_dir),
        records_dir,
        output_schema,
        lambda ids: _hash_token_ids(ids, crc32),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encode_batch(texts, tokenizer_path)
        decoded = decode_batch(ids, tokenizer_path).cast(pa.binary()).to_pylist()
        return [*_hash_token_ids(ids, _sha256), pa.array(map(_sha256, decoded))]

    docs = load_documents(spark, corpus_dir).select("doc_id", "text")
    output_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_columns(docs, ["text"], output_schema, encode_and_decode)


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component id at Hamming distance <= 2."""
    docs = load_documents(spark, corpus_dir)
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text stats and whether it passes its language's calibrated rules."""
    docs = load_documents(spark, corpus_dir).select("doc_id", "text", "lang")
    doc_stats = materialize(add_text_stats(docs).drop("text"))
    return apply_quality_rules(doc_stats, load_labels(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _sha256(data: Buffer) -> str:
    return sha256(data).hexdigest()


def _hash_token_ids(id_lists: pa.Array, hash_fn: Callable) -> list[pa.Array]:
    """Return the length and digest of each id list, hashed as little-endian 32-bit integers."""
    id_arrays = token_ids_to_numpy(id_lists)
    return [
        pa.array(map(len, id_arrays)),
        pa.array([hash_fn(ids.astype("<u4")) for ids in id_arrays]),
    ]
