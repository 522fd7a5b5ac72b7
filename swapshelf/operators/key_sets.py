"""Key sets encoded as bitmaps, for filtering a large table without shuffling it.

When there are too many keys to broadcast, a join shuffles the whole table even if few rows match.
A bitmap of the keys is still small enough to broadcast. Results do not depend on key distribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from swapshelf.operators.frames import aggregate, look_up
from swapshelf.sources.scratch import materialize

# Bitmap filter size, which bounds the broadcast. A prime reduces collisions for evenly spaced ids.
SIEVE_BITS = 2**26 - 5
# Below this key count a bitmap filter is not worthwhile, since Spark broadcasts the keys directly.
MANY_KEYS = 100_000


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, count: int | None = None
) -> DataFrame:
    """Return all `rows` that match `keys`, including null keys, plus some false positives.

    Join afterwards for an exact result. Rows with the same key are kept or dropped together.
    Pass the number of keys as `count` if it is known.
    """
    if count is not None and count < MANY_KEYS:
        return rows
    return _filter_by_key_hash(rows, keys).where("_likely").drop("_likely")


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, count: int | None = None
) -> DataFrame:
    """Run an exact anti join that scans `rows` twice but shuffles only the prefilter's matches.

    If the keys are a single bigint column, `count` is given and their exact bitmap is no larger
    than the filter, that bitmap is broadcast instead. `rows` is then scanned once with no shuffle.
    """
    if count is not None and count < MANY_KEYS:
        return rows.join(keys, keys.columns, "anti").select(rows.columns)
    if count is not None and _is_single_bigint_key(keys):
        bit_index = f"bigint({keys.columns[0]})"
        max_words = SIEVE_BITS // 64
        packed = _packed(keys, bit_index)
        if count <= max_words or packed.count() <= max_words:
            flagged = _probe_bitmap(rows, bit_index, broadcast(packed), "_matches")
            return flagged.where("NOT _matches").drop("_matches")
    probed = _filter_by_key_hash(rows, keys)
    false_positives = probed.where("_likely").join(keys, keys.columns, "anti")
    return probed.where("NOT _likely").unionByName(false_positives).select(rows.columns)


def mark_ids(rows: DataFrame, ids: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean `flag_column` marking the rows whose id is in `ids`, a single integer column.

    The result is exact. Up to 64 adjacent ids are packed into each bitmap row, and the bitmap is
    materialized so that Spark knows its actual size.
    """
    (id_column,) = ids.columns
    bit_index = f"bigint({id_column})"
    return _probe_bitmap(
        rows, bit_index, materialize(_packed(ids, bit_index)), flag_column
    )


def _is_single_bigint_key(keys: DataFrame) -> bool:
    return [sql_type for _, sql_type in keys.dtypes] == ["bigint"]


def _filter_by_key_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Flag possible matches as `_likely`.

    Keys are cast to strings for hashing, since equal numbers of different types hash differently.
    """
    if _is_single_bigint_key(keys):
        key_hash = keys.columns[0]
    else:
        key_hash = f"xxhash64({', '.join(f'string({name})' for name in keys.columns)})"
    # Null keys map to bit 0. A non-nullable index stops Spark adding a filter to the keys' plan.
    bit_index = f"coalesce(pmod({key_hash}, {SIEVE_BITS}), 0L)"
    return _probe_bitmap(
        rows, bit_index, broadcast(_packed(keys, bit_index)), "_likely"
    )


def _packed(rows: DataFrame, bit_index: str) -> DataFrame:
    return aggregate(
        rows, [expr(_word(bit_index))], _bits=f"bit_or({_bit_mask_sql(bit_index)})"
    )


def _probe_bitmap(
    rows: DataFrame, bit_index: str, packed: DataFrame, flag_column: str
) -> DataFrame:
    joined = look_up(rows.selectExpr("*", _word(bit_index)), packed, "_word", "left")
    return joined.selectExpr(
        *rows.columns,
        f"coalesce(_bits & {_bit_mask_sql(bit_index)}, 0) <> 0 AS {flag_column}",
    )


def _word(bit_index: str) -> str:
    return f"shiftright({bit_index}, 6) AS _word"


def _bit_mask_sql(bit_index: str) -> str:
    return f"shiftleft(1L, int({bit_index} & 63))"
