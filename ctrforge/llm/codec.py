"""Encoding and decoding of a text column with a byte-level vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bpe import trie_codec


def encoded_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) and ``decoded``, the text made from them.

    A null text is encoded as an empty one.  Special tokens in a text are read
    as the tokenizer library reads them by default.  Columns with these names
    are replaced; all rows and other columns stay.
    """
    docs = docs.drop("ids", "decoded")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = trie_codec(tokenizer)
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                ids = codec.encode(rows.column(text).to_pylist())
                arrays = [*rows.columns, pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*rows.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, docs.withColumns({"ids": F.lit(None).cast("binary"), "decoded": F.lit("")}).schema)
