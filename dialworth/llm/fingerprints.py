"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

The 256 bits of a paragraph's SHA-256 are mapped to a vector of +1 and -1, and a document's
fingerprint is the sum of its paragraph vectors modulo 2**16. It is therefore independent of
paragraph order and can be updated incrementally from just the inserted or deleted paragraphs.
Distinct paragraphs have nearly orthogonal vectors, so fingerprints also estimate paragraph overlap.

A paragraph is a non-empty line. Sums wrap around, so 32,768 copies of one paragraph collide with
32,768 copies of any other. The fingerprint detects accidental changes, not deliberate tampering.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col

LANES = 256
LANE_BITS = 16

_WORD_BITS = 32
_HALF = 2 ** (LANE_BITS - 1)


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint of ``LANES`` signed integers. Null or empty text yields all zeros."""
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\r\n]+"), 0
    )
    return _let(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256)), _sum_vectors
    )


def update_fingerprint(base: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return F.zip_with(base, fingerprint(text), lambda a, b: _wrap_lane(a + b))


def delete(base: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text``."""
    return F.zip_with(base, fingerprint(text), lambda a, b: _wrap_lane(a - b))


def dice_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts have in common, from 0 to 1.

    This is the Dice coefficient of the vectors: 1 only for equal fingerprints, and within about
    1/16 of 0 for texts with no paragraph in common.
    """

    def sum_terms(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    squared_distance = sum_terms(lambda a, b: (a - b) * (a - b))
    scale = F.greatest(sum_terms(lambda a, b: a * a + b * b), F.lit(1.0))
    return _let(
        1 - squared_distance / scale, lambda dice: F.when(dice < 0, 0.0).otherwise(dice)
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a string with four lowercase hex digits per lane."""
    n_digits = F.lit(LANE_BITS // 4)
    digits = F.transform(lanes, lambda lane: F.right(F.hex(lane + 4 * _HALF), n_digits))
    return F.lower(F.array_join(digits, ""))


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add each row's :func:`fingerprint` as ``output_col``, replacing that column if it exists.

    Requires no shuffle. All rows are preserved regardless of their other columns. Duplicate rows
    get equal fingerprints, texts are never truncated, and empty input returns no rows.
    """
    return docs.withColumn(output_col, fingerprint(col(text_col)))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _wrap_lane(lane: Column) -> Column:
    return F.pmod(lane + _HALF, F.lit(2 * _HALF)) - _HALF


def _sum_vectors(digests: Column) -> Column:
    """Return the number of ones minus the number of zeros at each bit position of the digests."""
    n_digits = _WORD_BITS // 4

    def sum_lanes(words: Column) -> Column:
        def sum_lane(bit: Column) -> Column:
            n_set = F.aggregate(
                words, F.lit(0), lambda acc, word: acc + F.bit_get(word, bit)
            )
            return _wrap_lane(2 * n_set - F.size(words))

        return F.transform(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)), sum_lane)

    def sum_lanes_at(start: Column) -> Column:
        def extract_word(digest: Column) -> Column:
            return F.conv(F.substring(digest, start, n_digits), 16, 10).cast("bigint")

        return _let(F.transform(digests, extract_word), sum_lanes)

    starts = F.sequence(F.lit(1), F.lit(LANES // 4), F.lit(n_digits))
    return F.flatten(F.transform(starts, sum_lanes_at))
