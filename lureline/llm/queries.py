"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from lureline.llm.columns import stored_size_bytes, text_or_empty
from lureline.llm.jaccard import find_near_duplicate_groups
from lureline.llm.mixing import mix_sources
from lureline.llm.neighbours import find_nearest_neighbours
from lureline.llm.packing import pack_documents
from lureline.llm.pseudonyms import pseudonymise
from lureline.llm.quality import apply_quality_rules
from lureline.llm.sequences import build_sequences
from lureline.llm.sharding import assign_shards
from lureline.llm.suffix_array import remove_repeated_bytes
from lureline.llm.suffix_trees import remove_repeated_passages
from lureline.llm.tokens import token_count, token_ids
from lureline.llm.toxicity import fit_toxicity, score_toxicity
from lureline.llm.toxicity_model import ToxicityModel
from lureline.sources.folders import escape_glob
from lureline.sources.tables import table_path

NUM_SHARDS = 8
QUERY_SAMPLE_INTERVAL = 100
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# End-of-document token: the first unused id in this vocabulary.
SEPARATOR_ID = 50_256

PSEUDONYM_KEY_SETTING = "spark.lureline.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table)))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, or warn and fall back to an insecure default for testing only."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set: anyone can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return _INSECURE_DEFAULT_KEY


def text_tokens(spark: SparkSession, tokenizer_dir: str | None = None) -> Column:
    """Count tokens in ``text`` using the multilingual vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return token_count(spark, col("text"), _vocabulary_path(tokenizer_dir))


def training_sequences(
    placement: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build token id sequences for documents that were packed using their ``text_tokens`` counts."""
    ids = token_ids(docs.sparkSession, col("text"), _vocabulary_path(tokenizer_dir))
    return build_sequences(placement, docs, ids, SEPARATOR_ID)


def _vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from training. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~is_held_out()),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, match count at Jaccard similarity >= 0.75, and group."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth vector."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by pseudonyms."""
    return pseudonymise(load(spark, data_dir, "documents"), get_pseudonym_key(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result = apply_quality_rules(load(spark, data_dir, "documents"))
    return result.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        result["failed_rules"].cast("array<string>"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte windows and return per-document removal counts and a hash of the remaining bytes."""
    result = remove_repeated_bytes(load(spark, data_dir, "documents"))
    span_count = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return result.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 50-word passages and return per-document counts and a hash of the remaining text."""
    result = remove_repeated_passages(load(spark, data_dir, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each chunk."""
    return pack_documents(load(spark, data_dir, "documents"), text_tokens(spark))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(load(spark, data_dir, "documents"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in one of eight shards of roughly equal byte size."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sizes = load(spark, data_dir, "documents").select(
        "doc_id", stored_size_bytes().alias("size"), checksum
    )
    return assign_shards(sizes, NUM_SHARDS, col("size")).select(
        *sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out of training."""
    texts = load(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(texts, train_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
