"""Text-to-feature column expressions used by the laptop track.

All are native Spark expressions (regular expressions, string and math functions),
so a feature table is one projection with no shuffle and no Python UDF. No match
gives NULL unless a function says otherwise.

Each text is matched once and long expressions are not repeated: Java never compiles the
code that Spark generates for a projection if it is longer than 8000 bytes, and then every
row takes twice the time. An extract without a match is empty text, which casts to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.numbers import is_decimal_text, parse_decimal


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grab_number(c: Column | str, pattern: str, to: str) -> Column:
    """The digits that ``pattern`` captures at its first match, as a number; NULL when nothing matches."""
    return F.regexp_extract(_col(c), pattern, 1).try_cast(to)


def keyword_category(c: Column | str, words: list[str], fallback: str = "other") -> Column:
    """The leftmost of ``words`` found in the lower-cased text, else ``fallback``."""
    alternation = "|".join(words)
    return F.coalesce(F.regexp_substr(F.lower(_col(c)), F.lit(alternation)), F.lit(fallback))


def truncated_number(c: Column | str) -> Column:
    """A decimal text read as a number and truncated toward zero, as bigint (15.6 gives 15)."""
    number = F.trim(_col(c))
    return F.when(is_decimal_text(number), F.substring_index(number, ".", 1).try_cast("bigint"))


def total_pixels(c: Column | str) -> Column:
    """Width times height of the first ``<digits>x<digits>`` in a resolution text."""
    size = F.regexp_extract(_col(c), "[0-9]+x[0-9]+", 0)
    return F.try_multiply(F.substring_index(size, "x", 1).try_cast("bigint"), F.substring_index(size, "x", -1).try_cast("bigint"))


def quantity_before(c: Column | str, unit: str) -> Column:
    """The digits directly before the first ``unit`` (``16GB`` gives 16, ``16 GB`` NULL)."""
    x = _col(c)
    return F.when(F.instr(x, unit) > 0, grab_number(F.substring_index(x, unit, 1), r"([0-9]+)$", "bigint"))


def strip_unit_number(c: Column | str, unit: str) -> Column:
    """Remove every ``unit`` and read the rest as a number (``1.37kg`` gives 1.37)."""
    return parse_decimal(F.replace(_col(c), F.lit(unit), F.lit("")), "double")


def _normalised_memory(c: Column | str) -> Column:
    # Flash storage counts as solid state.
    return F.replace(_col(c), F.lit("Flash Storage"), F.lit("SSD"))


def memory_type(c: Column | str) -> Column:
    """``hybrid`` when the text says Hybrid, else the first of ssd or hdd in any case."""
    m = _normalised_memory(c)
    return F.when(m.contains("Hybrid"), F.lit("hybrid")).otherwise(
        F.regexp_substr(F.lower(m), F.lit("ssd|hdd"))
    )


def memory_size(c: Column | str) -> Column:
    """Size of the first drive in the text, in GB, with two historic quirks kept.

    With x the first number (digits and an optional point and digits), the size is
    a + b where a = x and b = x's fraction part, each multiplied by 1024 when below
    10 (read as TB). So ``128GB SSD + 1TB HDD`` gives 128 (only the first number
    counts), ``1.0TB`` 1024, ``1.5TB`` 1536 + 512 = 2048, and ``8GB`` 8192. Text with
    no number gives 0.
    """
    m = _normalised_memory(c)
    pattern = r"([0-9]+(\.[0-9]+)?)"
    first = F.regexp_extract(m, pattern, 1)
    fraction = F.regexp_extract(m, pattern, 2)
    a = first.try_cast("double")
    b = F.concat(F.lit("0"), fraction).try_cast("double")

    def tb(v: Column) -> Column:
        return F.when(v < 10, v * 1024).otherwise(v)

    return F.coalesce(tb(a) + tb(b), F.when(_col(c).isNotNull(), 0.0))


def clock_speed(c: Column | str) -> Column:
    """Clock in GHz: the decimal before ``ghz``, else the integer before it, any case."""
    low = F.lower(_col(c))
    return F.coalesce(
        grab_number(low, r"([0-9]+\.[0-9]+)ghz", "double"),
        grab_number(low, r"([0-9]+)ghz", "double"),
    )
