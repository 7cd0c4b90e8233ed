"""SentencePiece encoding and decoding for DataFrames, with offsets into the original text."""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from musterkit.functions.columns import to_column
from musterkit.llm.files import open_file
from musterkit.llm.piece_model import PieceModel
from musterkit.llm.texts import arrays_to_lists, sliced_udf, sanitize_text

MODEL_FILE = "piece_bpe_32k.model"
FIELD_TYPES = {"ids": "array<int>", "offsets": "array<int>", "decoded": "string"}


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes, defaulting to `MODEL_FILE` in ``$TOKENIZER_DIR``.

    The bytes are serialised with the tasks, so executors do not need a copy of the file.
    """
    with open_file(path or f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}") as file:
        return file.read()


def encode_pieces(
    df: DataFrame,
    model_proto: bytes,
    text_col: str = "text",
    output: str = "pieces",
    fields: Sequence[str] = ("ids", "offsets"),
) -> DataFrame:
    """Tokenise ``text_col``, adding or replacing ``output`` with a struct of the given ``fields``.

    ``ids`` match those of the sentencepiece package, without BOS and EOS. Piece i covers the UTF-8
    byte range from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive) of the text before
    normalisation. If one character produces several pieces, the last gets its span and the others
    get empty spans. ``decoded`` is the result of applying `decode_pieces` to the ids.

    Null or empty text produces no ids, and long text is never truncated. Rows are encoded
    independently and none are dropped.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokeniser = PieceModel(model_proto)
        for batch in batches:
            ids, offsets = zip(
                *map(tokeniser.encode, batch.cast(pa.binary()).to_pylist())
            )
            arrays = {"ids": arrays_to_lists(ids), "offsets": arrays_to_lists(offsets)}
            if "decoded" in fields:
                arrays["decoded"] = pa.array(map(tokeniser.decode, ids), pa.string())
            yield pa.StructArray.from_arrays(
                [arrays[name] for name in fields], list(fields)
            )

    encode_udf = sliced_udf(
        encode_batches, ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
    )
    return df.withColumn(output, encode_udf(sanitize_text(text_col)))


def decode_pieces(
    df: DataFrame, model_proto: bytes, ids_col: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode ``ids_col`` as the sentencepiece package does, adding or replacing ``output``.

    A null or empty array decodes to an empty string. A null or out-of-range id raises an error.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokeniser = PieceModel(model_proto)
        for batch in batches:
            row_ends = np.cumsum(batch.value_lengths().to_numpy())
            rows = np.split(batch.flatten().fill_null(-1).to_numpy(), row_ends[:-1])
            yield pa.array([tokeniser.decode(ids) for ids in rows], pa.string())

    ids = coalesce(to_column(ids_col), array()).cast("array<int>")
    return df.withColumn(output, sliced_udf(decode_batches, "string")(ids))
