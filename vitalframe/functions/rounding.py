"""Decimal rounding that matches printing a double with a fixed number of decimals.

``round``/``bround`` first turn the double into its shortest decimal text, so the
stored binary value 24.949999... (printed 24.95) rounds up to 25.0.  Formatting
with ``java.text.DecimalFormat`` rounds the exact binary value half to even,
which is what a report printed with one decimal shows: 24.9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 1) -> Column:
    """Round the exact binary value of ``col`` half to even, as a double (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0" if digits == 0 else "0." + "0" * digits
    text = F.call_function("format_number", c.cast("double"), F.lit(pattern))
    return F.when(c.isNull() | F.isnan(c.cast("double")), F.lit(None).cast("double")).otherwise(
        text.cast("double"))


def round_to_int(col: Column | str) -> Column:
    """Round half to even to a whole number, as an integer."""
    return round_half_even(col, 0).cast("int")
