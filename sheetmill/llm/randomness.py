"""Statistical randomness tests for tokens, implemented as column expressions.

Secret keys are encoded random bytes, while words, names and paths are not. A token's encoding is inferred from its
characters, and the token is then compared with the expected distribution of a random string in that encoding.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    coalesce,
    instr,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    signum,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from sheetmill.llm.arrays import let, total

# Splits a token into chunks overlapping by one character, so a long token is never materialized as one character array.
_CHUNK_PATTERN = "(?s)(?=(.{2,1025})).{1,1024}"


class Encoding(NamedTuple):
    """An alphabet of even size, grouped by character class."""

    digits: str = ""
    upper: str = ""
    lower: str = ""
    signs: str = ""

    @property
    def pattern(self) -> str:
        """Regex for tokens in this alphabet. Requires a digit if the alphabet has digits but no special characters."""
        digit_lookahead = "(?=.*[0-9])" if self.digits and not self.signs else ""
        return f"^{digit_lookahead}[{''.join(self)}]++$"


# Ordered from most to least restrictive, because the first matching encoding is used.
ENCODINGS = {
    "hex": Encoding(digits, lower="abcdef"),
    "upper hex": Encoding(digits, "ABCDEF"),
    "base32": Encoding("234567", ascii_uppercase),
    "lower base32": Encoding("234567", lower=ascii_lowercase),
    "base36": Encoding(digits, ascii_uppercase),
    "lower base36": Encoding(digits, lower=ascii_lowercase),
    "letters": Encoding("", ascii_uppercase, ascii_lowercase),
    "base62": Encoding(digits, ascii_uppercase, ascii_lowercase),
    "base64": Encoding(digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": Encoding(digits, ascii_uppercase, ascii_lowercase, "_-"),
}


def infer_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null if none matches."""
    return coalesce(
        *(
            when(token.rlike(encoding.pattern), name)
            for name, encoding in ENCODINGS.items()
        )
    )


def _lookup_by_encoding(name: Column, values: list) -> Column:
    return map_from_arrays(lit(list(ENCODINGS)), lit(values))[name]


def _uniformity_statistic(token: Column, alphabet: Column) -> Column:
    """Compute chi-squared over character counts, converted to a squared z-score by the Wilson-Hilferty transform."""
    n, k = length(token), length(alphabet)
    sum_squares = total(
        transform(
            split(alphabet, ""), lambda char: (n - length(replace(token, char))) ** 2
        )
    )
    variance = 2 / (9 * (k - 1))
    return (cbrt((sum_squares * k / n - n) / (k - 1)) - 1 + variance) ** 2 / variance


def _kinds(token: Column, class_sizes: Column, k: Column) -> Column:
    """Compute chi-squared over character classes: digits, uppercase, lowercase and special characters.

    This test retains statistical power when per-character counts are too small.
    """
    strip_patterns = ("[^0-9]+", "[^A-Z]+", "[^a-z]+", "[0-9A-Za-z]+")
    counts = array(
        *(length(regexp_replace(token, pattern, "")) for pattern in strip_patterns)
    )
    expected = transform(class_sizes, lambda size: size / k * length(token))
    return total(
        zip_with(
            counts,
            expected,
            lambda obs, exp: when(exp > 0, (obs - exp) ** 2 / exp).otherwise(0),
        )
    )


def _order_test_statistics(token: Column, alphabet: Column) -> Column:
    """Compute squared z-scores for `runs` above and below the alphabet's midpoint and for `serial` correlation."""
    k = length(alphabet)
    num_pairs = length(token) - 1

    def multiply_adjacent(values: Column) -> Column:
        count = F.size(values) - 1
        return zip_with(
            F.slice(values, 1, count),
            F.slice(values, 2, count),
            lambda left, right: left * right,
        )

    def compute_chunk_sums(chunk: Column) -> Column:
        centred = transform(
            split(chunk, ""), lambda char: instr(alphabet, char) - (k + 1) / 2
        )
        return let(
            let(centred, multiply_adjacent),
            lambda products: struct(
                total(transform(products, signum)).alias("signs"),
                total(products).alias("products"),
            ),
        )

    return let(
        transform(
            regexp_extract_all(token, lit(_CHUNK_PATTERN), 1), compute_chunk_sums
        ),
        lambda chunk_sums: struct(
            (total(chunk_sums.signs) ** 2 / num_pairs).alias("runs"),
            ((total(chunk_sums.products) * 12 / (k * k - 1)) ** 2 / num_pairs).alias(
                "serial"
            ),
        ),
    )


def randomness_statistics(token: Column, encoding: Column) -> Column:
    """Return a struct of `uniformity`, `kinds`, `runs` and `serial` statistics for a token of two or more characters.

    Each is about 1 to 3 for a random token of any length, and grows with length for a non-random token.
    """

    def compute_statistics(alphabet: Column) -> Column:
        k = length(alphabet)
        class_sizes = _lookup_by_encoding(
            encoding, [list(map(len, enc)) for enc in ENCODINGS.values()]
        )
        return let(
            _order_test_statistics(token, alphabet),
            lambda order_tests: struct(
                _uniformity_statistic(token, alphabet).alias("uniformity"),
                _kinds(token, class_sizes, k).alias("kinds"),
                order_tests.runs.alias("runs"),
                order_tests.serial.alias("serial"),
            ),
        )

    return let(
        _lookup_by_encoding(encoding, ["".join(enc) for enc in ENCODINGS.values()]),
        compute_statistics,
    )


def structure_deviate(
    token: Column, encoding: Column, min_effect_size: float
) -> Column:
    """Return a z-score whose lower tail is the probability that ordinary text would look as random as this token.

    Passing a randomness test is weak evidence, since short words pass too. The null hypothesis is therefore that the
    token is ordinary text, where each character adds at least `min_effect_size` to the sum of the statistics. That sum
    is then noncentral chi-squared, and the lower tail of `sqrt(sum) - sqrt(noncentrality)` is bounded by that of a
    standard normal distribution.
    """
    combined = let(
        randomness_statistics(token, encoding),
        lambda stats: stats.uniformity + stats.kinds + stats.runs + stats.serial,
    )
    return sqrt(combined) - sqrt(length(token) * min_effect_size)
