"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), built as piece tables.

Each text starts as a single piece and is split into prefix, middle and suffix. Each part gets a
sentinel from a shared buffer, and a form is a permutation of those six pieces that puts the middle
last. Restoration locates the six pieces in an example and applies the inverse permutation. No
shuffle is needed, and everything except the digests uses built-in SQL functions.
"""

from itertools import accumulate, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    conv,
    expr,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    substring_index,
    when,
)

from swapshelf.llm import piece_table
from swapshelf.llm.frames import ColumnScope
from swapshelf.llm.piece_table import (
    CONSTANTS,
    invert_permutation,
    permute_pieces,
    piece,
    split,
    whole_text_piece,
)

# In document order, pieces 1, 3 and 5 are the prefix, middle and suffix, each after its sentinel.
FIM_PERMUTATIONS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}
_TEXT_PART_INDICES = (1, 3, 5)


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the prefix, middle and suffix."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    @property
    def buffer(self) -> bytes:
        return "".join(self).encode()

    @property
    def sizes(self) -> list[int]:
        return [len(sentinel.encode()) for sentinel in self]

    def pieces(self) -> list[Column]:
        return [
            piece(CONSTANTS, a, b - a)
            for a, b in pairwise(accumulate(self.sizes, initial=0))
        ]

    def check(self) -> None:
        """Reject sentinels that can overlap, as they could falsely match at a part boundary."""
        for (i, sentinel), (j, other) in product(enumerate(self), repeat=2):
            overlaps = any(
                other.startswith(sentinel[pos:]) for pos in range(1, len(sentinel))
            )
            if overlaps or i != j and sentinel in other:
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} can overlap"
                )


def plan_infilling(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    boundary: str | None = None,
) -> DataFrame:
    """Sample split points and a form for each `text` from the SHA-256 of `seed` and `doc_id`.

    `percent` is the percentage of texts to transform. Of those, `spm_percent` put the suffix first
    and the rest put the prefix first. Splits fall between code points, or only where the zero-width
    pattern `boundary` matches, such as `(?<=\\n)` for whole lines. Adds these columns:

    - `n_units`: the number of code points, or of segments between boundaries;
    - `form`: 'psm', 'spm' or 'plain';
    - `prefix_chars` and `middle_chars`: lengths in code points, null if plain;
    - `pieces`: the example, as a piece table over `text` and the sentinel buffer.

    Returns one row per input row, so empty input gives empty output. Duplicate rows get the same
    result. Equal split points give an empty middle. A row stays plain if its id is null, or if its
    text is null, empty or contains a sentinel. Texts are never truncated. Other columns pass
    through unless replaced by an added column of the same name.
    """
    sentinels.check()
    scope = ColumnScope(documents, "doc_id", "text")
    text = coalesce("text", lit(""))
    digest = sha2(concat(lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    random_ints = [
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    hashed_df = scope.rows.withColumn("digest", digest)
    if boundary:
        units = F.filter(F.split(text, boundary), lambda unit: unit != "")
        hashed_df = hashed_df.withColumn("units", units)
    n_units = size("units") if boundary else length(text)
    hashed_df = hashed_df.withColumn("n_units", n_units.cast("long"))

    def to_char_offset(unit_offset: Column) -> Column:
        leading_units = F.slice("units", 1, unit_offset.cast("int"))
        return (
            length(array_join(leading_units, "")).cast("long")
            if boundary
            else unit_offset
        )

    split_points = [value % (F.col("n_units") + 1) for value in random_ints[:2]]
    prefix_end = to_char_offset(least(*split_points))
    middle_end = to_char_offset(greatest(*split_points))
    has_sentinel = greatest(*(text.contains(sentinel) for sentinel in sentinels))
    use_fim = (random_ints[2] % 100 < percent) & (F.col("n_units") > 0) & ~has_sentinel
    form = when(
        use_fim, when(random_ints[3] % 100 < spm_percent, "spm").otherwise("psm")
    )
    planned_df = hashed_df.withColumn("form", form.otherwise("plain")).withColumns(
        {
            "prefix_chars": when(F.col("form") != "plain", prefix_end),
            "middle_chars": when(F.col("form") != "plain", middle_end - prefix_end),
        }
    )
    added_cols = ("n_units", "form", "prefix_chars", "middle_chars", "pieces")
    return scope.result(_with_pieces(planned_df, text, sentinels), *added_cols)


def fill_in_middle(
    documents: DataFrame, sentinels: Sentinels = Sentinels(), **options
) -> DataFrame:
    """Replace each row's `text` with its example from `plan_infilling`, and add its `form`.

    A null text stays null. Memory use per task is proportional to its longest text.
    """
    scope = ColumnScope(documents, "doc_id", "text")
    planned_df = plan_infilling(scope.rows, sentinels=sentinels, **options)
    return scope.result(planned_df.withColumn("text", render_pieces(sentinels)), "form")


def plan_restoration(
    examples: DataFrame, sentinels: Sentinels = Sentinels()
) -> DataFrame:
    """Add `pieces`, a piece table that restores the original from `text` and `form` alone.

    It is null if the form is null or unknown, or if the sentinels are missing or out of order.
    Rows and other columns are handled as in `plan_infilling`.
    """
    sentinels.check()
    scope = ColumnScope(examples, "text", "form")
    text = coalesce("text", lit(""))
    sentinel_offsets = F.col("found")
    offset_exprs = (
        octet_length(substring_index(text, sentinel, 1)) for sentinel in sentinels
    )
    offsets_df = scope.rows.withColumn("found", array(*offset_exprs))

    original = when(F.col("form") == "plain", array(whole_text_piece(text)))
    for form, order in FIM_PERMUTATIONS.items():
        sentinel_order = [piece_index // 2 for piece_index in order[::2]]
        bounds = [
            sentinel_offsets[i] + step
            for i in sentinel_order
            for step in (0, sentinels.sizes[i])
        ]
        is_well_formed = least(
            *(a <= b for a, b in pairwise([*bounds, octet_length(text)]))
        )
        ordered_pieces = permute_pieces(
            array(*split(whole_text_piece(text), *bounds[1:])),
            invert_permutation(order),
        )
        matches_form = (F.col("form") == form) & (bounds[0] == 0) & is_well_formed
        original = original.when(
            matches_form, permute_pieces(ordered_pieces, _TEXT_PART_INDICES)
        )
    return scope.result(offsets_df.withColumn("pieces", original), "pieces")


def restore_texts(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Undo `fill_in_middle`. A `text` that does not match its `form` becomes null."""
    scope = ColumnScope(examples, "text", "form")
    planned_df = plan_restoration(scope.rows, sentinels)
    return scope.result(planned_df.withColumn("text", render_pieces(sentinels))).drop(
        "form"
    )


def hash_pieces(sentinels: Sentinels = Sentinels()) -> Column:
    """Return the hex SHA-256 of the text described by a row's `pieces`."""
    return piece_table.streamed_sha256(F.col("pieces"), F.col("text"), sentinels.buffer)


def render_pieces(sentinels: Sentinels = Sentinels()) -> Column:
    """Render a row's `pieces` as a string, or null if its `text` is null."""
    content = piece_table.render_table(F.col("pieces"), F.col("text"), sentinels.buffer)
    return when(isnotnull("text"), content)


def _with_pieces(
    planned_df: DataFrame, text: Column, sentinels: Sentinels
) -> DataFrame:
    ends = (expr("int(prefix_chars)"), expr("int(prefix_chars + middle_chars)"))
    offsets_df = planned_df.withColumn(
        "cuts", array(*(octet_length(left(text, n)) for n in ends))
    )
    parts = split(whole_text_piece(text), offsets_df["cuts"][0], offsets_df["cuts"][1])
    ordered_pieces = array(
        *(col for pair in zip(sentinels.pieces(), parts) for col in pair)
    )
    pieces = when(F.col("form") == "plain", array(whole_text_piece(text)))
    for form, order in FIM_PERMUTATIONS.items():
        pieces = pieces.when(
            F.col("form") == form, permute_pieces(F.col("table"), order)
        )
    return offsets_df.withColumn("table", ordered_pieces).withColumn("pieces", pieces)
