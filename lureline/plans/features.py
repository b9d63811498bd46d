"""Feature extraction jobs: tokenisation, term counts, vocabularies, TF-IDF and the feature matrix."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number

from lureline.functions.terms import FIELD_COLUMNS, tokenize
from lureline.operators.extractor import (
    FeatureExtractor,
    summarize_feature_matrix,
    get_feature_names,
    compute_tfidf_weights,
)
from lureline.operators.frequent_terms import estimate_top_terms
from lureline.operators.signal_stats import compare_class_means
from lureline.operators.sizing import create_small_dataframe, repartition_if_small
from lureline.operators.vocabulary import (
    DEFAULT_LIMITS,
    VocabularyLimits,
    select_vocabulary_terms,
    count_terms,
    vocabularies_from,
)
from lureline.plans.inputs import IS_TRAIN, clean_corpus, materialize_extractor_inputs
from lureline.reporting import log_tables
from lureline.sources.folders import ScratchFolder
from lureline.sources.tables import read_table


def extract_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Fit the extractor on the cached training split and transform both splits into sparse feature vectors.

    Also logs the shape of each split's matrix and the signals whose class means differ.
    """
    emails = materialize_extractor_inputs(
        ScratchFolder(spark), data_dir, clean_corpus(spark, data_dir, workspace)
    )
    extractor = FeatureExtractor(limits).fit(emails.filter(IS_TRAIN))
    widths = {
        "width": extractor.space.width,
        **{name: len(block) for name, block in extractor.space.blocks.items()},
    }
    shapes = emails.groupBy("split").agg(
        count("*").alias("n_rows"), *(lit(n).alias(k) for k, n in widths.items())
    )
    log_tables(
        {
            "Feature matrix": shapes,
            "Signals whose class means differ": compare_class_means(
                emails.filter(IS_TRAIN)
            ),
        }
    )
    return extractor.transform(emails).selectExpr(
        "row_id",
        "split",
        "label",
        f"{extractor.space.width} AS width",
        "features.idx AS feature_idx",
        "features.values AS feature_values",
    )


def email_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every raw body and subject into case- and accent-folded words."""
    tokens = [
        tokenize(column).alias(f"{field}_tokens")
        for field, column in FIELD_COLUMNS.items()
    ]
    return repartition_if_small(read_table(spark, data_dir, "raw_emails")).select(
        "row_id", *tokens
    )


def term_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute collection, document and phishing document frequencies of training unigrams and bigrams."""
    counts = count_terms(
        _load_train_split(spark, data_dir, workspace), [lit(True), col("label") == 1]
    )
    return counts.selectExpr(
        "field",
        "term",
        "counts[0].cf AS cf",
        "counts[0].df AS df",
        "counts[1].df AS df_phishing",
    )


def approx_top_terms(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Estimate the most frequent training terms and their counts, as a cheap preview of vocabulary candidates."""
    return estimate_top_terms(
        _load_train_split(spark, data_dir, workspace), limits.sizes
    )


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Fit body and subject vocabularies on the training split and return each term's index, counts and IDF."""
    terms = _fit_train_vocabulary(spark, data_dir, workspace, limits)
    term_no = row_number().over(Window.partitionBy("field").orderBy("term")) - 1
    return spark.createDataFrame(terms).select(
        "field", "term", term_no.alias("term_no"), "cf", "df", "idf"
    )


def feature_catalog(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """List the index, block and name of every column in the feature matrix."""
    terms = _fit_train_vocabulary(spark, data_dir, workspace, limits)
    features = get_feature_names(vocabularies_from(terms))
    return create_small_dataframe(
        spark,
        [(idx, *pair) for idx, pair in enumerate(features)],
        "idx int, block string, feature string",
    )


def tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the count and normalised TF-IDF weight of every vocabulary term in each clean email."""
    emails = clean_corpus(spark, data_dir, workspace).select(
        "row_id", "split", *FIELD_COLUMNS.values()
    )
    emails = emails if workspace else ScratchFolder(spark).store(emails, "split")
    return compute_tfidf_weights(
        emails,
        vocabularies_from(_select_vocabulary_terms(emails.filter(IS_TRAIN), limits)),
    )


def feature_matrix_shape(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Summarise the size and sparsity of each block of the feature matrix, per split."""
    emails = materialize_extractor_inputs(
        ScratchFolder(spark), data_dir, clean_corpus(spark, data_dir, workspace)
    )
    extractor = FeatureExtractor(limits).fit(emails.filter(IS_TRAIN))
    return summarize_feature_matrix(extractor.transform(emails), extractor.space)


def _load_train_split(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    return clean_corpus(spark, data_dir, workspace).filter(IS_TRAIN)


def _fit_train_vocabulary(
    spark: SparkSession, data_dir: str, workspace: str | None, limits: VocabularyLimits
) -> pa.Table:
    train_df = _load_train_split(spark, data_dir, workspace).select(
        *FIELD_COLUMNS.values()
    )
    with ScratchFolder(spark) as scratch:
        return _select_vocabulary_terms(
            train_df if workspace else scratch.store(train_df), limits
        )


def _select_vocabulary_terms(
    materialized_train_df: DataFrame, limits: VocabularyLimits
) -> pa.Table:
    (terms,) = select_vocabulary_terms(
        materialized_train_df, [lit(True)], [materialized_train_df.count()], limits
    )
    return terms
