"""Encode text columns to token ids and decode them back, without a shuffle."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.batches import (
    list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from tablewright.llm.bpe.tokenizer import ID_TYPE, LazyTokenizer


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    packed: bool = False,
    round_trip: bool = False,
    keep_text: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the output of the ``tokenizers`` library.

    Special tokens are not inserted, but any present in the text are encoded. The ids are an integer
    array or, if ``packed``, binary little-endian uint32 values as expected by trainers. All rows
    are preserved; null and empty text both produce no tokens.

    ``round_trip`` also adds the output of :func:`decode`, avoiding a second Python worker per task.
    """
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        tokenizer = tokenizer_bc.value.loaded
        ids, counts = tokenizer.encode(texts)
        if packed:
            rows = np.split(ids, lengths_to_offsets(counts)[1:-1])
            encoded = pa.array([row.tobytes() for row in rows], pa.binary())
        else:
            encoded = list_array(ids.astype(np.int32), counts)
        return (
            [encoded, counts, tokenizer.decode(ids, counts)]
            if round_trip
            else [encoded, counts]
        )

    added_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    added_ddl += ", decoded string" if round_trip else ""
    return with_computed_columns(
        docs, text_col, encode_batch, added_ddl, consume=not keep_text
    )


def decode(
    df: DataFrame, tokenizer_path: str | Path, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or array token ids into a ``decoded`` column, including special tokens.

    If the tokenizer file has no decoder, tokens are joined with spaces. Unknown and null ids are
    skipped, and a null array decodes to an empty string.
    """
    tokenizer_bc = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(encoded: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy()
            counts = encoded.value_lengths().fill_null(0).to_numpy()
        else:
            rows = encoded.fill_null(b"").to_pylist()
            ids = np.frombuffer(b"".join(rows), ID_TYPE)
            counts = np.array([len(row) // ID_TYPE.itemsize for row in rows])
        return [tokenizer_bc.value.loaded.decode(ids, counts)]

    return with_computed_columns(df, ids_col, decode_batch, "decoded string")


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str | Path
) -> Broadcast[LazyTokenizer]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(LazyTokenizer(tokenizer_json))
