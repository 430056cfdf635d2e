"""Token ids of whole texts, and texts from token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from monthwise.llm import byte_bpe, texts


def load(path: str) -> byte_bpe.BytePairs:
    """Vocabulary from a rank file or a JSON tokenizer file; each Python process reads it once."""
    return byte_bpe.from_json(path) if path.endswith(".json") else byte_bpe.from_ranks(path)


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Arrow binaries that lie one after another in ``data``."""
    held = np.ascontiguousarray(data).view(np.uint8)
    if ends[-1] > np.iinfo(np.int32).max:
        raise ValueError("the texts of one chunk are too long for one Arrow array")
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(held)])


def encode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null or empty text has no ids. Every
    input row gives one row; other columns are left out.
    """
    schema = StructType([docs.schema[id_column], StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(path)
        for rows, data, borders in texts.chunks(batches):
            ids, ends = model.encode(data, borders)
            yield pa.RecordBatch.from_arrays([rows.column(0), binaries(ids.astype("<u4"), 4 * ends)], schema.names)

    return docs.select(id_column, F.col(text_column).alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the ids in ``ids`` stand for."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                held = [x or b"" for x in rows.column(at).to_pylist()]
                borders = np.concatenate([[0], np.cumsum([len(x) // 4 for x in held])]).astype(np.int64)
                data, ends = model.decode(np.frombuffer(b"".join(held), "<u4"), borders)
                yield pa.RecordBatch.from_arrays([*rows.columns, binaries(data, ends)], schema.names)

    return encoded.mapInArrow(run, schema)
