"""Byte-level BPE of a text column: token ids by ``tiktoken`` and a local file of ranks, and their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from candlewick.llm.tokens import rank_encoder
from candlewick.llm.words import slices

#: Token ids that are decoded at once inside a task; one longer row is decoded alone.
SLICE_IDS = 1_000_000


def id_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch by rows so that each part holds about ``SLICE_IDS`` ids."""
    sizes = batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // SLICE_IDS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return (batch.slice(begin, end - begin) for begin, end in zip(cuts, cuts[1:], strict=False) if end > begin)


def with_made_column(
    rows: DataFrame,
    name: str,
    kind: DataType,
    cut: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    make: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    """``rows`` with column ``name``, made for the parts that ``cut`` gives of each batch, in place of an older one."""
    others = [field for field in rows.schema if field.name != name]
    schema = StructType([*others, StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cut(batch):
                kept = [part.column(field.name) for field in others]
                yield pa.RecordBatch.from_arrays([*kept, make(part)], names=[*(field.name for field in others), name])

    return rows.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` by the rank file at path ``ranks``.

    A null text counts as empty and has no ids.  The strings of special tokens
    are ordinary text.  Repeated rows and null keys stay as they are, a column
    that is named ``ids`` already is replaced, all others are kept, and an
    empty table stays empty.
    """

    def ids(part: pa.RecordBatch) -> pa.Array:
        encoder = rank_encoder(ranks)
        found = [encoder.encode(text.as_py() or "") for text in part.column("text")]
        bounds = np.append(0, np.cumsum([len(own) for own in found]))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))

    return with_made_column(docs, "ids", ArrayType(IntegerType()), lambda batch: slices(batch, "text"), ids)


def decode_tokens(tokens: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for.

    Null ``ids`` give null, no ids give no bytes.  Ids cut from the middle of a
    text may begin or end within a character, so the result is binary.  A
    column that is named ``decoded`` already is replaced; all others are kept.
    """

    def decoded(part: pa.RecordBatch) -> pa.Array:
        decode = rank_encoder(ranks).decode
        return pa.array([None if own is None else decode(own) for own in part.column("ids").to_pylist()], pa.binary())

    return with_made_column(tokens, "decoded", BinaryType(), id_slices, decoded)
