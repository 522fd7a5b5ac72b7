"""Piece tables as Spark columns.

A *piece* references a byte range by the id of an immutable buffer, a `start` and a `length`. A
table is an array of pieces and represents the concatenation of their bytes. Splitting and
reordering only touch this metadata, so their cost is independent of the text length. Bytes are
copied only when a table is rendered; hashing streams them directly from the buffers.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

# Buffer ids: the row's own text, and the constants shared by all rows.
TEXT, CONSTANTS = 0, 1


def piece(buffer: Column | int, start: Column | int, length: Column | int) -> Column:
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def whole_text_piece(text: Column) -> Column:
    """Return a piece that covers the entire text."""
    return piece(TEXT, 0, octet_length(text))


def split(parent: Column, *offsets: Column) -> list[Column]:
    """Split a piece at ascending byte offsets into `len(offsets) + 1` pieces."""
    bounds = [lit(0), *offsets, parent["length"]]
    return [
        piece(parent["buffer"], parent["start"] + a, b - a) for a, b in pairwise(bounds)
    ]


def permute_pieces(table: Column, order: Sequence[int]) -> Column:
    """Reorder a table so that output piece i is input piece `order[i]`."""
    return array(*(table[index] for index in order))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation `order`."""
    return sorted(range(len(order)), key=order.__getitem__)


def render_table(table: Column, text: Column, constants: bytes = b"") -> Column:
    """Concatenate a table's pieces into a string."""

    def render_piece(entry: Column) -> Column:
        buffer = when(entry["buffer"] == TEXT, text.cast("binary")).otherwise(
            lit(constants)
        )
        return substring(buffer, entry["start"] + 1, entry["length"]).cast("string")

    return array_join(transform(table, render_piece), "")


def streamed_sha256(table: Column, text: Column, constants: bytes = b"") -> Column:
    """Return the hex SHA-256 of a table's content without rendering it (null for a null table)."""

    def hash_tables(tables: pa.Array, texts: pa.Array) -> pa.Array:
        digests = []
        for pieces, content in zip(tables.to_pylist(), texts):
            buffers = (memoryview(content.as_buffer() or b""), constants)
            hasher = sha256()
            for p in pieces or ():
                hasher.update(
                    buffers[p["buffer"]][p["start"] : p["start"] + p["length"]]
                )
            digests.append(None if pieces is None else hasher.hexdigest())
        return pa.array(digests, pa.string())

    return arrow_udf(hash_tables, "string")(table, text)
