"""Running aggregates and consecutive numbers over groups of any size.

A plain window sorts each group in one task. Here a bounded sample of rows reveals the large groups
and cuts each into slices of about equal size. Every slice is windowed on its own, and a table with
one row per slice carries the totals across the cuts. Small groups stay whole and pay almost
nothing. The sample only balances the work; every row is processed and the result is exact.

The input is scanned up to three times and shuffled once. Materialize it first if it is costly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from swapshelf.operators.frames import aggregate, get_shuffle_partitions

SLICES_PER_TASK = 16
MIN_SLICE_ROWS = 2_048
# Bounds the two tables that are broadcast, the cuts and the carried totals.
MAX_BOUNDARIES = 2**16 - 1

# A group up to this size is no burden for one task.
SMALL_GROUP_ROWS = 20_000

_COMBINE_SQL = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """The 'sum', 'min' or 'max' of a SQL expression up to a row, or just `before` it.

    A sum of nothing is 0, and a minimum or maximum of nothing is null.
    """

    function: str
    value: str
    before: bool = False

    def over(self, partition: str, order: str) -> str:
        end = "1 PRECEDING" if self.before else "CURRENT ROW"
        return (
            f"{self.function}({self.value}) OVER (PARTITION BY {partition} ORDER BY {order}"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
        )

    def combine(self, one: str, other: str) -> str:
        return _COMBINE_SQL[self.function].format(one, other)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    largest_group: int | None = None,
    **totals: RunningAggregate,
) -> DataFrame:
    """Add one column per entry of `totals`, computed within `keys` along `order`.

    `order` holds SQL expressions, sorted ascending with nulls first, and should leave no ties.
    A caller that has measured its `largest_group` may pass it: small groups need no slices.
    """
    ordering = ", ".join(order)
    if keys and largest_group is not None and largest_group <= SMALL_GROUP_ROWS:
        whole = (
            f"{total.combine(total.over(', '.join(keys), ordering), 'NULL')} AS {name}"
            for name, total in totals.items()
        )
        return rows.selectExpr("*", *whole)

    # Without keys all rows form one group. A literal key would be folded into a nested-loop join.
    group = _struct_sql(keys or [f"hash({order[-1]}) & 0"])
    placed = rows.selectExpr(
        "*", f"{group} AS _group", f"{_struct_sql(order)} AS _position"
    )
    cut_count = min(SLICES_PER_TASK * get_shuffle_partitions(rows) - 1, MAX_BOUNDARIES)
    cuts = broadcast(_sample_boundaries(placed, cut_count))

    partition = ", ".join([*keys, "_slice"])
    windowed = with_slice(
        placed.join(cuts, "_group", "left"), "_position", cut_count
    ).selectExpr(
        *rows.columns,
        "_slice",
        *(
            f"{total.over(partition, ordering)} AS _local_{name}"
            for name, total in totals.items()
        ),
    )
    carried = _slice_prefix_totals(
        with_slice(placed.join(cuts, "_group"), "_position", cut_count), totals
    )
    continues = expr(f"_group = {group} AND _slice = _next_slice")
    return windowed.join(broadcast(carried), continues, "left").selectExpr(
        *rows.columns,
        *(
            f"{total.combine(f'_local_{name}', f'_carried_{name}')} AS {name}"
            for name, total in totals.items()
        ),
    )


def with_new_ids(
    rows: DataFrame,
    order: str,
    after: Column,
    where: str = "true",
    keys: Sequence[str] = (),
    name: str = "id",
) -> DataFrame:
    """Number the rows that satisfy `where` consecutively from `after` + 1; others get null.

    The numbers depend on the data alone, so a repeated run or a retried task gives the same ones.
    """
    counted = with_running_aggregates(
        rows, keys, [order], _number=RunningAggregate("sum", f"IF({where}, 1, 0)")
    )
    return counted.withColumn(name, expr(f"IF({where}, _number, NULL)") + after).drop(
        "_number"
    )


def with_slice(rows: DataFrame, position: str, most_cuts: int) -> DataFrame:
    """Add `_slice`: how many entries of the sorted array `_cuts` lie below `position`.

    This is a binary search, unrolled so that it stays in generated code.
    """
    steps, low = [], "0"
    for bit in reversed(range(most_cuts.bit_length())):
        passed = f"get(_cuts, {low} + {2**bit - 1}) < {position}"
        steps.append(f"{low} + IF({passed}, {2**bit}, 0) AS _low{bit}")
        low = f"_low{bit}"
    return rows.selectExpr("*", *steps, f"{low} AS _slice")


def _struct_sql(values: Sequence[str]) -> str:
    fields = ", ".join(f"'f{place}', {value}" for place, value in enumerate(values))
    return f"named_struct({fields})"


def _sample_boundaries(placed: DataFrame, cut_count: int) -> DataFrame:
    """Sample up to `cut_count` rows, and list those of each group that was hit more than once.

    Drawing by hash makes every evaluation agree on the cuts. Thinning the draws first keeps the
    task that picks the lowest ones no busier than a task that holds one slice.
    """
    threshold = 2**64 // max(cut_count, MIN_SLICE_ROWS) - 2**63
    drawn = (
        placed.selectExpr("xxhash64(_group, _position) AS _draw", "_group", "_position")
        .where(f"_draw < {threshold}")
        .orderBy("_draw", "_group", "_position")
        .limit(cut_count)
    )
    cuts = aggregate(drawn, ["_group"], _cuts="sort_array(collect_set(_position))")
    return cuts.where("size(_cuts) > 1")


def _slice_prefix_totals(
    sliced: DataFrame, totals: dict[str, RunningAggregate]
) -> DataFrame:
    """What each large group has accumulated when its `_next_slice` begins."""
    measures = {
        f"_{name}": f"{total.function}({total.value})" for name, total in totals.items()
    }
    return aggregate(sliced, ["_group", "_slice"], **measures).selectExpr(
        "_group",
        "_slice + 1 AS _next_slice",
        *(
            f"{RunningAggregate(total.function, f'_{name}').over('_group', '_slice')} AS _carried_{name}"
            for name, total in totals.items()
        ),
    )
