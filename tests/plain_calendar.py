"""A plain-Python calendar used as an independent check of the Spark code.

It follows the holiday rules literally, day by day, with ``datetime`` and
``dateutil.easter``; it is slow and only meant for tests.
"""

from __future__ import annotations

import datetime as dt

from dateutil.easter import EASTER_WESTERN, easter

ONE = dt.timedelta(days=1)


def weekday(d: dt.date) -> int:
    """1 = Sunday ... 7 = Saturday."""
    return d.isoweekday() % 7 + 1


def nth_weekday(year: int, month: int, wd: int, nth: int) -> dt.date | None:
    days = [dt.date(year, month, 1) + dt.timedelta(days=i) for i in range(31)]
    days = [d for d in days if d.month == month and weekday(d) == wd]
    if nth == -1:
        return days[-1]
    return days[nth - 1] if nth <= len(days) else None


def holidays(country: str, year: int) -> dict[dt.date, tuple[str, bool]]:
    """Winning (name, is_holiday) per date of one year."""
    out: dict[dt.date, tuple[str, bool]] = {}
    if country == "ITA":
        fixed = [(1, 1, "New Year Day"), (1, 6, "Epiphany"), (4, 25, "Liberation Day"), (5, 1, "Labour Day"),
                 (6, 2, "Republic Day"), (8, 15, "Assumption of the Virgin Mary Day"), (11, 1, "All Saints Day"),
                 (12, 8, "Immaculate Conception Day"), (12, 25, "Christmas Day"), (12, 26, "Saint Stephen Day")]
        for m, d, name in fixed:
            out[dt.date(year, m, d)] = (name, True)
    else:
        for m, d, name in [(1, 1, "New Year Day"), (7, 4, "Independence Day"), (11, 11, "Veterans Day"),
                           (12, 25, "Christmas Day")]:
            out[dt.date(year, m, d)] = (name, True)
        for m, wd, n, name in [(1, 2, 3, "Martin Luther King Day"), (2, 2, 3, "President Day"),
                               (5, 2, -1, "Memorial Day"), (9, 2, 1, "Labour Day"), (10, 2, 2, "Columbus Day"),
                               (11, 5, 4, "Thanksgiving Day")]:
            out[nth_weekday(year, m, wd, n)] = (name, True)
    e = easter(year, EASTER_WESTERN)
    out[e] = ("Easter Sunday", True)
    out[e - 2 * ONE] = ("Good Friday", True)
    out[e + ONE] = ("Easter Monday", True)
    if country == "USA":
        out[nth_weekday(year, 11, 5, 4) + ONE] = ("Black Friday", False)
    return out


_cache: dict[tuple[str, int], dict] = {}


def holiday_of(country: str, d: dt.date) -> tuple[str, bool] | None:
    key = (country, d.year)
    if key not in _cache:
        _cache[key] = holidays(country, d.year)
    return _cache[key].get(d)


def is_working(country: str, d: dt.date) -> bool:
    h = holiday_of(country, d)
    return weekday(d) in (2, 3, 4, 5, 6) and not (h is not None and h[1])


def day_type(country: str, d: dt.date) -> str:
    h = holiday_of(country, d)
    if h is not None and h[1]:
        return "holiday"
    return "weekend" if weekday(d) in (1, 7) else "working"


def working_days_between(country: str, a: dt.date, b: dt.date) -> int:
    """Working days d with a < d <= b, negated when b < a."""
    if a == b:
        return 0
    lo, hi, sign = (a, b, 1) if a < b else (b, a, -1)
    n, d = 0, lo + ONE
    while d <= hi:
        n += is_working(country, d)
        d += ONE
    return sign * n


def next_working(country: str, d: dt.date) -> dt.date:
    while not is_working(country, d):
        d += ONE
    return d


def add_working(country: str, d: dt.date, n: int) -> dt.date:
    while n:
        d += ONE
        n -= is_working(country, d)
    return d


def week_of_year(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    return (d.timetuple().tm_yday + weekday(jan1) - 2) // 7 + 1
