"""Access to e-mail tokens, either recomputed on each pass or cached on the executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType

from lureline.functions.batches import split_batches
from lureline.functions.terms import FIELD_COLUMNS, Tokens, tokenise_texts
from lureline.operators.signals import SIGNALS, signal_array

# Consecutive e-mails with a bounded total text size: the requested columns, and the tokens by field.
TokenSlice = tuple[pa.Table, dict[str, Tokens]]

# Tokenised e-mails store their signals in one array column, as caching and Arrow have per-column overhead.
SIGNAL_ARRAY_COLUMN = "signal_list"

_ADAPT_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class TokenizedMail:
    """E-mails with signals, tokenised once and cached for all passes of a fit. Use as a context manager.

    The e-mails in a slice share one word list, so their tokens are cached together in the slice's last row.
    The cached rows must never be filtered or shuffled. Lost partitions are recomputed from lineage.
    """

    def __init__(self, emails: DataFrame) -> None:
        df = emails.withColumn(SIGNAL_ARRAY_COLUMN, signal_array()).drop(*SIGNALS)
        token_schema = StructType(
            [
                StructField(_packed_column(field), BinaryType())
                for field in FIELD_COLUMNS
            ]
        )
        schema = StructType([*df.drop(*FIELD_COLUMNS.values()).schema, *token_schema])
        self._rows = df.mapInArrow(_pack_slices, schema)

    def __enter__(self) -> TokenizedMail:
        _persist(self._rows)
        try:
            # Materialise the cache now, so that concurrent passes do not each populate it.
            self._rows.count()
        except BaseException:
            self._rows.unpersist()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()


Mail = DataFrame | TokenizedMail


def as_dataframe(emails: Mail) -> DataFrame:
    """Return the e-mails and their signals as a DataFrame, for steps that need neither text nor tokens."""
    if not isinstance(emails, TokenizedMail):
        return emails
    signals = {name: col(SIGNAL_ARRAY_COLUMN)[i] for i, name in enumerate(SIGNALS)}
    return emails._rows.withColumns(signals).drop(
        SIGNAL_ARRAY_COLUMN, *map(_packed_column, FIELD_COLUMNS)
    )


def map_tokens(
    emails: Mail,
    fields: Iterable[str],
    columns: Sequence[Column | str],
    func: Callable[[Iterator[TokenSlice]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's slices, which contain ``columns`` and the tokens of ``fields``.

    For a ``TokenizedMail``, ``columns`` cannot reference the text columns and can access signals only
    through ``SIGNAL_ARRAY_COLUMN``.
    """
    fields = list(fields)
    if isinstance(emails, TokenizedMail):
        df, read_slices = (
            emails._rows.select(*map(_packed_column, fields), *columns),
            _unpack_slices,
        )
    else:
        df, read_slices = (
            emails.select(*map(FIELD_COLUMNS.get, fields), *columns),
            _tokenize_slices,
        )
    return df.mapInArrow(lambda batches: func(read_slices(batches, fields)), schema)


def _persist(df: DataFrame) -> None:
    """Persist with adaptive partition coalescing. By default a cache keeps every shuffle partition, however small."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_ADAPT_CACHED_PARTITIONS)
    conf.set(_ADAPT_CACHED_PARTITIONS, True)
    try:
        df.persist()
    finally:
        conf.set(_ADAPT_CACHED_PARTITIONS, previous_value)


def _packed_column(field: str) -> str:
    return f"packed_{field}_tokens"


def _tokenize_slices(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[TokenSlice]:
    text_cols = [FIELD_COLUMNS[field] for field in fields]
    for batch in split_batches(batches, *text_cols):
        tokens = {
            field: tokenise_texts(batch[name]) for field, name in zip(fields, text_cols)
        }
        yield pa.Table.from_batches([batch]).drop_columns(text_cols), tokens


def _pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, tokens in _tokenize_slices(filter(len, batches), list(FIELD_COLUMNS)):
        null_padding = pa.nulls(len(table) - 1, pa.binary())
        for field in FIELD_COLUMNS:
            packed = pa.concat_arrays(
                [null_padding, pa.array([_pack(tokens[field], len(table))])]
            )
            table = table.append_column(_packed_column(field), packed)
        yield from table.to_batches()


def _unpack_slices(
    batches: Iterator[pa.RecordBatch], fields: Sequence[str]
) -> Iterator[TokenSlice]:
    """Reconstruct the original slices, regardless of Spark's batch boundaries."""
    packed_cols = list(map(_packed_column, fields))
    pending = []
    for batch in batches:
        start = 0
        for last in np.flatnonzero(batch[packed_cols[0]].is_valid()).tolist():
            tokens = {
                field: _unpack(batch[name][last].as_buffer())
                for field, name in zip(fields, packed_cols)
            }
            yield pa.Table.from_batches(
                [*pending, batch[start : last + 1]]
            ).drop_columns(packed_cols), tokens
            start, pending = last + 1, []
        pending.append(batch[start:])


def _pack(tokens: Tokens, n_rows: int) -> bytes:
    ids = tokens.ids.astype(np.min_scalar_type(len(tokens.words)))
    sizes = np.diff(np.searchsorted(tokens.rows, np.arange(n_rows + 1, dtype=np.int32)))
    return pickle.dumps((tokens.words, ids, sizes.astype(np.int32)), protocol=5)


def _unpack(packed: pa.Buffer) -> Tokens:
    words, ids, sizes = pickle.loads(packed)
    return Tokens(
        words,
        ids.astype(np.int32),
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
    )
