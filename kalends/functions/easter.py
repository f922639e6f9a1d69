"""Western (Gregorian) Easter Sunday as a column expression.

Easter is the first Sunday after the ecclesiastical full moon, which falls
``h`` days after 21 March. ``h`` follows the published anonymous Gregorian
algorithm (Meeus/Jones/Butcher), with its correction of the two latest moons.
It is exact for every Gregorian year, so no year range is special. The
expression is repeated in every calendar tag, so it is kept small: the JVM
does not compile methods that grow too long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kalends.functions.dates import idiv


def easter_sunday(year: Column) -> Column:
    """Date of Easter Sunday of ``year`` (an integer column); null for null."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = idiv(y, 100)
    h = F.pmod(19 * a + b - idiv(y, 400) - idiv(8 * b + 13, 25) + 15, F.lit(30))
    # A moon of h = 29 comes a day earlier, and so does h = 28 when a > 10; this leaves all others as they are.
    moon = idiv(28 * h + F.when(a > 10, F.lit(27)).otherwise(F.lit(28)), 29)
    return F.next_day(F.date_add(F.make_date(y, F.lit(3), F.lit(21)), moon), "Sunday")
