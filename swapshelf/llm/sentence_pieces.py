"""SentencePiece encoding with offset tracking, and decoding.

No shuffle is required. The model file is read on the driver and broadcast.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, size, substring, transform

from swapshelf.llm.batches import share, with_computed_columns
from swapshelf.llm.frames import ColumnScope
from swapshelf.llm.piece_model import PieceModel


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    round_trip: bool = False,
    characters: bool = False,
) -> DataFrame:
    """Tokenize each `text`, adding `ids` that match the `sentencepiece` library, and `offsets`.

    Piece i covers the UTF-8 bytes of the original text from `offsets[i]` up to `offsets[i + 1]`.
    When several pieces come from one character or one normalization replacement, the last piece
    covers it and the others are empty. No BOS or EOS id is added. With `round_trip`, a `decoded`
    column is added, avoiding a second pass through `decode_pieces`. With `characters`,
    `char_offsets` holds the same offsets in code points, the unit other operators use for spans.

    Returns one row per input row, so empty input gives empty output, and equal texts get equal
    results. Null or empty text yields no ids and a single offset of 0. Task memory is proportional
    to the task's longest text. Other columns pass through unless an added column has the same name.
    """
    scope = ColumnScope(documents, "text")
    model = share(documents.sparkSession, PieceModel(Path(model_file).read_bytes()))

    def encode(texts: list[str]) -> list:
        ids, offsets = model().encode(texts)
        columns = [_to_list_array(ids), _to_list_array(offsets)]
        if round_trip:
            columns.append(list(map(model().decode, ids)))
        if characters:
            columns.append(
                _to_list_array(list(map(_to_code_point_offsets, texts, offsets)))
            )
        return columns

    output_fields = {"ids": "array<int>", "offsets": "array<int>"}
    if round_trip:
        output_fields["decoded"] = "string"
    if characters:
        output_fields["char_offsets"] = "array<int>"
    schema = ", ".join(map(" ".join, output_fields.items()))
    return scope.result(
        with_computed_columns(scope.rows, encode, schema, "text"), *output_fields
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, matching the `sentencepiece` library.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id. Rows and
    other columns are handled as in `encode_pieces`.
    """
    scope = ColumnScope(encoded, "ids")
    model = share(encoded.sparkSession, PieceModel(Path(model_file).read_bytes()))

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            (
                model().decode(ids.values.fill_null(-1).to_numpy())
                if ids.is_valid
                else None
            )
            for ids in id_lists
        )
        return pa.array(texts, pa.string())

    decoded = arrow_udf(decode, "string")("ids")
    return scope.result(scope.rows.withColumn("decoded", decoded), "decoded")


def piece_substrings() -> Column:
    """Return the substring of `text` covered by each piece in the output of `encode_pieces`."""

    def split_at_offsets(data: Column) -> Column:
        starts = F.slice("offsets", 1, size("ids"))
        offsets = col("offsets")
        return transform(
            starts,
            lambda pos, i: substring(data, pos + 1, offsets[i + 1] - pos).cast(
                "string"
            ),
        )

    # Binding the text to a lambda argument casts it to binary once instead of once per piece.
    return transform(array(col("text").cast("binary")), split_at_offsets)[0]


def _to_code_point_offsets(text: str, offsets: np.ndarray) -> np.ndarray:
    continuation_positions = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 == 0x80
    )
    return offsets - np.searchsorted(continuation_positions, offsets).astype(np.int32)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays)
    )
