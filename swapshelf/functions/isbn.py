"""ISBN validation and normalization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, translate

_WEIGHTS_13 = (1, 3) * 6 + (1,)
_WEIGHTS_10 = range(10, 1, -1)


def normalize_isbn(isbn: Column | str) -> Column:
    """Strip hyphens and spaces from an ISBN, returning null if the result is empty."""
    return nullif(translate(isbn, "- ", ""), lit(""))


def _weighted_sum_sql(digits: str, weights: Iterable[int]) -> str:
    terms = (
        f"{weight} * (ascii(substr({digits}, {position}, 1)) - 48)"
        for position, weight in enumerate(weights, 1)
    )
    return f"({' + '.join(terms)})"


def isbn_status(isbn_col: str) -> Column:
    """Classify normalized ISBNs as 'missing', 'malformed', 'bad_check' or 'valid'."""
    check_digit = f"least(ascii(substr({isbn_col}, 10)) - 48, 10)"
    return expr(rf"""CASE
            WHEN {isbn_col} IS NULL THEN 'missing'
            WHEN {isbn_col} RLIKE r'\A[0-9]{{13}}\z'
                THEN IF({_weighted_sum_sql(isbn_col, _WEIGHTS_13)} % 10 = 0, 'valid', 'bad_check')
            WHEN {isbn_col} RLIKE r'\A[0-9]{{9}}[0-9Xx]\z'
                THEN IF(({_weighted_sum_sql(isbn_col, _WEIGHTS_10)} + {check_digit}) % 11 = 0,
                        'valid', 'bad_check')
            ELSE 'malformed'
        END""")


def to_isbn13(isbn_col: str) -> Column:
    """Convert valid, normalized ISBNs to ISBN-13."""
    prefix = f"concat('978', left({isbn_col}, 9))"
    check_digit = f"pmod(-{_weighted_sum_sql(prefix, _WEIGHTS_13[:12])}, 10)"
    return expr(
        f"IF(length({isbn_col}) = 13, {isbn_col}, concat({prefix}, {check_digit}))"
    )
