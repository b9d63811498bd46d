"""Compute token counts or token ids for texts using a published byte-level BPE vocabulary.

Texts are split at spaces that no token can span, and each distinct piece is encoded once. Pieces over
10,000 characters are encoded in chunks of that length, because the encoder cannot handle arbitrarily long input.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lureline.llm.arrays import offsets
from lureline.llm.texts import ByteTokens, binary_array, split_text_batches

MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenisation pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 400_000
_MAX_PIECE_LENGTH = 10_000


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Return each text's token count, or 0 for null. The ``.tiktoken`` file is read on the driver and broadcast."""
    return _make_tokeniser_udf(spark, vocabulary_path, _TokenCountCache, "long")(text)


def token_ids(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Return each text's token ids, using the same tokenisation as ``token_count``."""
    return _make_tokeniser_udf(spark, vocabulary_path, _TokenIdCache, "array<int>")(
        text
    )


def _make_tokeniser_udf(
    spark: SparkSession, path: str, cache_cls: type[_TokenCache], result_type: str
) -> Callable[[Column], Column]:
    with open(path, "rb") as file:
        content = file.read(MAX_VOCABULARY_BYTES + 1)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    vocabulary = spark.sparkContext.broadcast(content)

    @arrow_udf(result_type)
    def tokenise(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = cache_cls(vocabulary.value)
        for column in columns:
            batches = split_text_batches([pa.record_batch({"text": column})])
            yield pa.concat_arrays(
                [cache.of_texts(ByteTokens(batch["text"])) for batch in batches]
            )

    return tokenise


class _TokenCache(dict):
    """Cache of tokenisation results per text piece, computed on first access."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: bytes) -> int | bytes:
        text, ids = piece.decode(errors="replace"), []
        for start in range(0, len(text), _MAX_PIECE_LENGTH):
            ids += self.encoding.encode_ordinary(
                text[start : start + _MAX_PIECE_LENGTH]
            )
        value = self.keep(ids)
        if len(self) < _MAX_CACHED_PIECES and len(piece) < 64:
            self[piece] = value
        return value

    def of_texts(self, texts: ByteTokens) -> pa.Array:
        """Return one result per text. Splits at spaces next to a visible ASCII character, which always start a token."""
        is_visible = (texts.data > 32) & (texts.data < 127)
        is_split_point = np.zeros(len(texts.data) + 1, bool)
        is_split_point[1:-2] = (texts.data[1:-1] == 32) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_split_point[texts.bounds] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = binary_array(texts.data, split_points).dictionary_encode()
        values = list(
            map(self.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))
        )
        return self.combine(
            values,
            pieces.indices.to_numpy(),
            np.searchsorted(split_points, texts.bounds),
        )

    def keep(self, ids: list[int]) -> int | bytes:
        """Convert a piece's token ids to the value to cache."""
        raise NotImplementedError

    def combine(
        self, values: list, piece_idx: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Aggregate piece values per text. Text ``i`` is ``piece_idx[bounds[i]:bounds[i + 1]]``, indexing ``values``."""
        raise NotImplementedError


class _TokenCountCache(_TokenCache):
    keep = staticmethod(len)

    def combine(
        self, values: list[int], piece_idx: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        return pa.array(np.diff(offsets(np.array(values, np.int64)[piece_idx])[bounds]))


class _TokenIdCache(_TokenCache):
    def keep(self, ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def combine(
        self, values: list[bytes], piece_idx: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        packed_ids = ByteTokens(pa.array(values, pa.large_binary()).take(piece_idx))
        ids = packed_ids.data.view(np.int32)
        return pa.ListArray.from_arrays(packed_ids.bounds[bounds] // ids.itemsize, ids)
