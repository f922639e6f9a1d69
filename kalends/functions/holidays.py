"""Holiday rules as data, compiled into Spark column expressions.

A rule is one of four kinds:

* ``fixed``: a month and day every year;
* ``floating``: the nth (or, with ``nth = -1``, the last) given weekday of a month;
* ``easter``: Western Easter Sunday plus ``offset_days``;
* ``offset``: ``offset_days`` after the date of another rule (``anchor``) of the
  same country and year.

Each rule carries a ``priority`` (its pass). When several rules fall on one
date, the highest priority wins and supplies the name and the holiday flag;
among equal priorities the rule listed first wins.

Two compilations exist and always agree:

* :func:`rule_date` gives the date a rule falls on in a given year, for holiday
  tables (one row per country, year and rule);
* :func:`rule_hits` tells whether a rule falls on a given date, which tags a
  fact row with a pure projection: no join, no shuffle, no table to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kalends.functions.dates import idiv
from kalends.functions.easter import easter_sunday


@dataclass(frozen=True)
class HolidayRule:
    country: str
    holiday_text: str
    kind: str
    month: int | None = None
    day: int | None = None
    weekday: int | None = None
    nth: int | None = None
    anchor: str | None = None
    offset_days: int | None = None
    is_holiday: bool = True
    priority: int = 1


MON, THU = 2, 5

# The built-in Italian and US holiday rules. Names are data and must keep this
# exact spelling. Pass 1 holds fixed and floating rules, pass 2 the three
# Easter days for both countries, pass 3 the US Black Friday (a named working day).
BUILTIN_RULES: tuple[HolidayRule, ...] = (
    HolidayRule("ITA", "New Year Day", "fixed", month=1, day=1),
    HolidayRule("ITA", "Epiphany", "fixed", month=1, day=6),
    HolidayRule("ITA", "Liberation Day", "fixed", month=4, day=25),
    HolidayRule("ITA", "Labour Day", "fixed", month=5, day=1),
    HolidayRule("ITA", "Republic Day", "fixed", month=6, day=2),
    HolidayRule("ITA", "Assumption of the Virgin Mary Day", "fixed", month=8, day=15),
    HolidayRule("ITA", "All Saints Day", "fixed", month=11, day=1),
    HolidayRule("ITA", "Immaculate Conception Day", "fixed", month=12, day=8),
    HolidayRule("ITA", "Christmas Day", "fixed", month=12, day=25),
    HolidayRule("ITA", "Saint Stephen Day", "fixed", month=12, day=26),
    HolidayRule("USA", "New Year Day", "fixed", month=1, day=1),
    HolidayRule("USA", "Martin Luther King Day", "floating", month=1, weekday=MON, nth=3),
    HolidayRule("USA", "President Day", "floating", month=2, weekday=MON, nth=3),
    HolidayRule("USA", "Memorial Day", "floating", month=5, weekday=MON, nth=-1),
    HolidayRule("USA", "Independence Day", "fixed", month=7, day=4),
    HolidayRule("USA", "Labour Day", "floating", month=9, weekday=MON, nth=1),
    HolidayRule("USA", "Columbus Day", "floating", month=10, weekday=MON, nth=2),
    HolidayRule("USA", "Veterans Day", "fixed", month=11, day=11),
    HolidayRule("USA", "Thanksgiving Day", "floating", month=11, weekday=THU, nth=4),
    HolidayRule("USA", "Christmas Day", "fixed", month=12, day=25),
    HolidayRule("ITA", "Easter Sunday", "easter", offset_days=0, priority=2),
    HolidayRule("ITA", "Good Friday", "easter", offset_days=-2, priority=2),
    HolidayRule("ITA", "Easter Monday", "easter", offset_days=1, priority=2),
    HolidayRule("USA", "Easter Sunday", "easter", offset_days=0, priority=2),
    HolidayRule("USA", "Good Friday", "easter", offset_days=-2, priority=2),
    HolidayRule("USA", "Easter Monday", "easter", offset_days=1, priority=2),
    HolidayRule("USA", "Black Friday", "offset", anchor="Thanksgiving Day", offset_days=1,
                is_holiday=False, priority=3),
)

COUNTRIES = ("ITA", "USA")


def rules_for(country: str, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> tuple[HolidayRule, ...]:
    return tuple(r for r in rules if r.country == country)


def normalise_country(value: str | None) -> str:
    """Trim and upper-case a country code; raise ValueError unless built in."""
    code = (value or "").strip().upper()
    if code not in COUNTRIES:
        raise ValueError(f"unknown holiday country {value!r}; expected one of {COUNTRIES}")
    return code


def _anchor_of(rule: HolidayRule, rules: tuple[HolidayRule, ...]) -> HolidayRule | None:
    for r in rules:
        if r.country == rule.country and r.holiday_text == rule.anchor and r.kind != "offset":
            return r
    return None


# ---------------------------------------------------------------- dates of a year

def fixed_date(year: Column, month: Column, day: Column) -> Column:
    """``year-month-day``, or null when the day does not exist that year."""
    first = F.make_date(year, month, F.lit(1))
    return F.when(day <= F.dayofmonth(F.last_day(first)), F.make_date(year, month, day))


def nth_weekday_date(year: Column, month: Column, weekday: Column, nth: Column) -> Column:
    """The nth ``weekday`` of a month (``nth = -1`` for the last); null if absent."""
    first = F.make_date(year, month, F.lit(1))
    first_hit = F.date_add(first, F.pmod(weekday - F.dayofweek(first), F.lit(7)).cast("int"))
    nth_hit = F.date_add(first_hit, ((nth - 1) * 7).cast("int"))
    last = F.last_day(first)
    last_hit = F.date_sub(last, F.pmod(F.dayofweek(last) - weekday, F.lit(7)).cast("int"))
    return (F.when(nth == -1, last_hit)
            .when((nth >= 1) & (F.month(nth_hit) == month), nth_hit))


def easter_offset_date(year: Column, offset_days: Column) -> Column:
    return F.date_add(easter_sunday(year), offset_days.cast("int"))


def rule_date(rule: HolidayRule, year: Column,
              rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """The date ``rule`` gives in ``year`` (null when it gives none)."""
    if rule.kind == "fixed":
        return fixed_date(year, F.lit(rule.month), F.lit(rule.day))
    if rule.kind == "floating":
        return nth_weekday_date(year, F.lit(rule.month), F.lit(rule.weekday), F.lit(rule.nth))
    if rule.kind == "easter":
        return easter_offset_date(year, F.lit(rule.offset_days))
    if rule.kind == "offset":
        anchor = _anchor_of(rule, rules)
        if anchor is None:
            return F.lit(None).cast("date")
        return F.date_add(rule_date(anchor, year, rules), rule.offset_days)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


# ---------------------------------------------------------------- hits on a date

def rule_hits(rule: HolidayRule, d: Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
              bounds: tuple[Column, Column] | None = None) -> Column:
    """Whether ``rule`` falls on date ``d``.

    With ``bounds = (lo, hi)`` the nth or last weekday is counted among the
    dates of ``[lo, hi]`` only, and an offset rule needs its anchor inside the
    range: the values a dense calendar of that range gives when it is built
    with window functions over its own rows.
    """
    if rule.kind == "fixed":
        return (F.month(d) == rule.month) & (F.dayofmonth(d) == rule.day)
    if rule.kind == "floating":
        same = (F.month(d) == rule.month) & (F.dayofweek(d) == rule.weekday)
        if rule.nth == -1:
            end = F.last_day(d) if bounds is None else F.least(F.last_day(d), bounds[1])
            return same & (F.datediff(end, d) < 7)
        start = F.trunc(d, "month") if bounds is None else F.greatest(F.trunc(d, "month"), bounds[0])
        return same & (idiv(F.datediff(d, start), 7) + 1 == rule.nth)
    if rule.kind == "easter":
        shifted = F.date_sub(d, rule.offset_days)
        return shifted == easter_sunday(F.year(shifted))
    if rule.kind == "offset":
        anchor = _anchor_of(rule, rules)
        if anchor is None:
            return F.lit(False)
        shifted = F.date_sub(d, rule.offset_days)
        hit = rule_hits(anchor, shifted, rules, bounds)
        if bounds is not None:
            hit = hit & (shifted >= bounds[0]) & (shifted <= bounds[1])
        return hit
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def easter_offset(d: Column) -> Column:
    """Days from Easter Sunday of the date's own year to the date."""
    return F.datediff(d, easter_sunday(F.year(d)))


def _pass_parts(code: str, prio: int, rules: tuple[HolidayRule, ...]):
    """Fixed-rule map, Easter-rule map and other rules of one country and pass."""
    position = {r: i + 1 for i, r in enumerate(rules)}
    fixed_map: dict[int, int] = {}
    easter_map: dict[int, int] = {}
    singles = []
    for r in rules_for(code, rules):
        if r.priority != prio:
            continue
        if r.kind == "fixed":
            fixed_map.setdefault(r.month * 100 + r.day, position[r])
        elif r.kind == "easter" and abs(r.offset_days) < 60:
            easter_map.setdefault(r.offset_days, position[r])
        else:
            singles.append(r)
    return fixed_map, easter_map, singles


def _lit_map(values: dict[int, int]) -> Column:
    return F.create_map(*[F.lit(x) for kv in values.items() for x in kv])


def holiday_index(d: Column, country: str | Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                  bounds: tuple[Column, Column] | None = None, ediff: Column | None = None) -> Column:
    """1-based position in ``rules`` of the rule that wins on ``d``, or null.

    ``country`` is a code or a column of codes; an unknown or null code gives
    null. Passes are tried from the highest priority down; within a pass,
    fixed rules (one map lookup on month and day), Easter rules (one map
    lookup on the day's offset from Easter) and then the other rules in list
    order. With a country column the per-country maps are chosen by a CASE but
    looked up with one key, so the Easter computation appears once in the
    expression. ``ediff`` may pass a precomputed :func:`easter_offset` of ``d``.
    """
    position = {r: i + 1 for i, r in enumerate(rules)}
    codes = [country] if isinstance(country, str) else sorted({r.country for r in rules})
    passes = sorted({r.priority for r in rules if r.country in codes}, reverse=True)
    md = F.month(d) * 100 + F.dayofmonth(d)
    if ediff is None and any(_pass_parts(c, p, rules)[1] for c in codes for p in passes):
        ediff = easter_offset(d)

    def choose(maps: dict[str, dict[int, int]]) -> Column | None:
        present = {c: m for c, m in maps.items() if m}
        if not present:
            return None
        if isinstance(country, str):
            return _lit_map(present[country])
        expr = None
        for c, m in present.items():
            expr = F.when(country == c, _lit_map(m)) if expr is None else expr.when(country == c, _lit_map(m))
        return expr

    terms = []
    for prio in passes:
        parts = {c: _pass_parts(c, prio, rules) for c in codes}
        fixed = choose({c: p[0] for c, p in parts.items()})
        if fixed is not None:
            terms.append(F.try_element_at(fixed, md))
        easter = choose({c: p[1] for c, p in parts.items()})
        if easter is not None:
            terms.append(F.try_element_at(easter, ediff))
        for c, p in parts.items():
            singles = [F.when(rule_hits(r, d, rules, bounds), F.lit(position[r])) for r in p[2]]
            if singles and not isinstance(country, str):
                singles = [F.when(country == c, F.coalesce(*singles))]
            terms += singles
    if not terms:
        return F.lit(None).cast("int")
    return F.coalesce(*terms) if len(terms) > 1 else terms[0]


def _pick(values: list, index: Column) -> Column:
    table = F.create_map(*[F.lit(x) for i, v in enumerate(values, start=1) for x in (i, v)])
    return F.try_element_at(table, index)


def text_of(index: Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """Holiday name of a rule position given by :func:`holiday_index`."""
    return _pick([r.holiday_text for r in rules], index)


def flag_of(index: Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """``is_holiday`` of a rule position given by :func:`holiday_index`."""
    return _pick([r.is_holiday for r in rules], index)


def priority_of(index: Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """Priority (pass) of a rule position given by :func:`holiday_index`."""
    return _pick([r.priority for r in rules], index)


def holiday_text(d: Column, country: str | Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                 bounds: tuple[Column, Column] | None = None) -> Column:
    """Name of the winning rule on ``d`` for ``country``, null on ordinary days."""
    return text_of(holiday_index(d, country, rules, bounds), rules)


def holiday_flag(d: Column, country: str | Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                 bounds: tuple[Column, Column] | None = None) -> Column:
    """``is_holiday`` of the winning rule on ``d``; null when no rule falls on ``d``."""
    return flag_of(holiday_index(d, country, rules, bounds), rules)


def is_holiday(d: Column, country: str | Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
               bounds: tuple[Column, Column] | None = None) -> Column:
    """True on a holiday of ``country``; false on other days (null for a null date)."""
    flag = holiday_flag(d, country, rules, bounds)
    return F.when(d.isNotNull(), F.coalesce(flag, F.lit(False)))


def day_type(d: Column, holiday: Column) -> Column:
    """``holiday`` when ``holiday`` is true, else ``weekend`` or ``working``."""
    return (F.when(d.isNull() | holiday.isNull(), F.lit(None).cast("string"))
            .when(holiday, F.lit("holiday"))
            .when(F.dayofweek(d).isin(1, 7), F.lit("weekend"))
            .otherwise(F.lit("working")))


def is_working_day(d: Column, country: str | Column,
                   rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """Monday to Friday and not a holiday of ``country``."""
    return F.dayofweek(d).between(2, 6) & ~is_holiday(d, country, rules)
