"""Test best-fit packing against a full scan of the bins, and tokenisation against whole-text encoding."""

import base64
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, regexp_extract_all, transform, when

from lureline.llm import queries
from lureline.llm.packing import BestFitPacker, pack_documents
from lureline.llm.sequences import build_sequences
from lureline.llm.tokens import SPLIT_PATTERN
from tests.llm.support import (
    make_document,
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts


@pytest.fixture(scope="module")
def encode():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_valid_packing(pieces, rows, count_tokens, capacity, per_source=1):
    """Assert each token is packed once within the capacity, cluster and source limits, and return the bin count."""
    lengths = [(row["doc_id"], count_tokens(row["text"] or "") + 1) for row in rows]
    expected = [
        (doc_id, start, min(capacity, n - start))
        for doc_id, n in lengths
        for start in range(0, n, capacity)
    ]
    assert Counter(
        (piece["doc_id"], piece["token_start"], piece["n_tokens"]) for piece in pieces
    ) == Counter(expected)
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["bin_offset"]):
        bin_pieces = bins[piece["bin_id"]]
        assert (
            piece["bin_offset"]
            == sum(other["n_tokens"] for other in bin_pieces)
            <= capacity - piece["n_tokens"]
        )
        assert piece["cluster"] is None or all(
            other["cluster"] != piece["cluster"] for other in bin_pieces
        )
        assert (
            piece["source"] is None
            or sum(other["source"] == piece["source"] for other in bin_pieces)
            < per_source
        )
        bin_pieces.append(piece)
    return len(bins)


def assert_round_trip(sequences, pieces, rows, encode, separator):
    """Assert each row's tokens can be rebuilt from the piece offsets and the sequences have no extra tokens."""
    sequences_by_bin = {sequence["bin_id"]: sequence for sequence in sequences}
    recovered_tokens = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["token_start"]):
        sequence, start = sequences_by_bin[piece["bin_id"]], piece["bin_offset"]
        assert (
            sequence["doc_ids"][sequence["piece_offsets"].index(start)]
            == piece["doc_id"]
        )
        tokens = sequence["token_ids"][start : start + piece["n_tokens"]]
        recovered_tokens[
            piece["doc_id"], piece["text_hash"], piece["source"], piece["copy"]
        ] += tokens
    expected = Counter(
        (row["doc_id"], *encode(row["text"] or ""), separator) for row in rows
    )
    assert (
        Counter((key[0], *tokens) for key, tokens in recovered_tokens.items())
        == expected
    )
    assert sum(len(sequence["token_ids"]) for sequence in sequences) == sum(
        piece["n_tokens"] for piece in pieces
    )


def char_token_ids_column():
    return transform(
        regexp_extract_all("text", lit("."), 0), lambda char: F.ascii(char)
    )


BITS = st.sampled_from([0, 1, 2, 4])


@given(
    st.lists(st.tuples(st.integers(1, 12), BITS, BITS), max_size=80), st.integers(1, 2)
)
def test_each_piece_is_placed_in_best_fitting_compatible_bin(pieces, per_source):
    packer = BestFitPacker(12, per_source)
    bins = defaultdict(list)
    for size, source, cluster in pieces:
        loads = {
            bin_id: sum(piece[0] for piece in bin_pieces)
            for bin_id, bin_pieces in bins.items()
            if sum(bool(piece[1] & source) for piece in bin_pieces) < per_source
            and not any(p[2] & cluster for p in bin_pieces)
        }
        bin_id, offset = packer.place(size, source, cluster)
        assert offset == max(
            (load for load in loads.values() if load + size <= 12), default=0
        )
        assert loads[bin_id] == offset if offset else bin_id not in bins
        bins[bin_id].append((size, source, cluster))


def test_skewed_source_and_duplicates_are_spread_across_pools_and_bins(spark):
    rng = random.Random(0)
    rows = [
        make_document(
            n, f"{n}" + "x" * rng.randrange(150), f"source {n % 3 and n % 11}"
        )
        for n in range(600)
    ]
    rows += [make_document(1000, "the same row")] * 300
    docs = create_documents_df(spark, rows)
    results = [
        collect_as_dicts(
            pack_documents(df, length("text"), 100, per_source=2, pool_pieces=150)
        )
        for df in (docs, docs.repartition(5))
    ]
    assert_valid_packing(results[0], rows, len, 100, per_source=2)
    assert_same_rows(*results)
    assert sorted(
        piece["copy"] for piece in results[0] if piece["doc_id"] == 1000
    ) == list(range(300))
    assert max(Counter(piece["bin_id"] >> 32 for piece in results[0]).values()) < 200


def test_accepts_custom_cluster_column_and_nulls_never_conflict(spark):
    docs = create_documents_df(
        spark, [make_document(n, "same", None) for n in range(4)]
    )
    packed_df = pack_documents(
        docs, length("text"), cluster=when(col("doc_id") < 2, "pair")
    )
    assert sorted(
        row["count"] for row in packed_df.groupBy("bin_id").count().collect()
    ) == [1, 3]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_extra_columns(spark, encode, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    packed_df = pack_documents(docs, queries.text_tokens(spark))
    pieces = collect_as_dicts(packed_df)
    assert_valid_packing(pieces, rows, lambda text: len(encode(text)), 2048)
    assert_round_trip(
        collect_as_dicts(queries.training_sequences(packed_df, docs)),
        pieces,
        rows,
        encode,
        queries.SEPARATOR_ID,
    )


def test_sequences_preserve_duplicate_rows_and_distinguish_texts_sharing_an_id(spark):
    rows = [make_document(1, "a row that is cut and often repeated")] * 700
    rows += [
        make_document(doc_id, text, None)
        for doc_id in (2, None)
        for text in ("one", "two", "two", "")
    ]
    docs = create_documents_df(spark, rows)
    packed_df = pack_documents(docs, length("text"), 16, cluster=col("doc_id"))
    sequences = collect_as_dicts(
        build_sequences(packed_df, docs, char_token_ids_column(), 0)
    )
    assert_round_trip(sequences, collect_as_dicts(packed_df), rows, str.encode, 0)


def test_build_sequences_raises_when_text_differs_from_packed_text(spark):
    packed_df = pack_documents(
        create_documents_df(spark, make_document_rows(["hidden"])), length("text")
    )
    with pytest.raises(PySparkException, match="not those that were packed"):
        build_sequences(
            packed_df,
            create_documents_df(spark, make_document_rows(["secret"])),
            char_token_ids_column(),
            0,
        ).collect()


def test_packing_efficiency_on_sample_data(spark, encode, sample_dir):
    pieces = collect_as_dicts(queries.packed_sequences(spark, sample_dir))
    n_bins = assert_valid_packing(
        pieces,
        read_sample_rows(sample_dir, "documents"),
        lambda text: len(encode(text)),
        2048,
    )
    assert sum(piece["n_tokens"] for piece in pieces) > 0.98 * n_bins * 2048


def test_chunked_token_counts_match_whole_text_encoding(spark, encode):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "a",
        "é",
        "the",
        "'s",
        "12",
        ".",
        "語",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    token_counts = (
        create_documents_df(spark, make_document_rows(texts))
        .select("doc_id", queries.text_tokens(spark))
        .collect()
    )
    assert dict(token_counts) == {
        doc_id: len(encode(text)) for doc_id, text in enumerate(texts)
    }
