"""kalends: a calendar dimension and calendar analytics on Spark.

The library generates a date dimension for any run of years, marks Italian and
US holidays (fixed, floating and Easter-based), keeps a year, half, quarter,
month, week and day hierarchy with stable surrogate keys and integrity checks,
and uses the calendar to tag, enrich and roll up large fact tables.

Everything is expressed with DataFrame operations and built-in column
functions, so Catalyst plans it and whole-stage code generation runs it.
"""

__version__ = "0.1.0"
