"""Rounding, seeded hash draws and safe arithmetic as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves to even (0.25 to 0.2,
    0.35 to 0.4), by scaling and ``rint`` as array libraries do."""
    scale = float(10 ** digits)
    x = _col(c)
    return F.rint(x * F.lit(scale)) / F.lit(scale) if digits else F.rint(x)


def whole_count(c, floor_at_zero: bool = False) -> Column:
    """A prediction as a whole count: half-to-even rounding, optionally
    clipping negatives to 0, as BIGINT."""
    rounded = F.rint(_col(c))
    if floor_at_zero:
        rounded = F.greatest(rounded, F.lit(0.0))
    return rounded.cast("long")


def hash_uniform(*parts) -> Column:
    """A reproducible draw in [0, 1) from the text ``p1|p2|...``.

    The first eight hex digits of the MD5 digest are read as an unsigned 32-bit
    integer and divided by 2^32. Unlike ``rand(seed)``, the value depends only
    on the row's own key, never on partitioning or task order.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
