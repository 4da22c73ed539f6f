"""Column expressions for the feed's integer dates and times.

Ticks carry the trading day as ``yyyyMMdd`` and the time of day as
``HHmmss`` integers.  Everything here is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstar.functions.codes import FIRST_DATE, LAST_DATE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key_to_date(key: Column | str) -> Column:
    """``yyyyMMdd`` integer -> DATE, NULL unless it is a real calendar date.

    Worked out by arithmetic, which takes a fraction of the time of reading
    the key as text; most reports do this for every tick.
    """
    k = _col(key)
    year, month, day = (k / 10000).cast("int"), F.pmod((k / 100).cast("int"), F.lit(100)), F.pmod(k, F.lit(100)).cast("int")
    leap = (F.pmod(year, F.lit(4)) == 0) & ((F.pmod(year, F.lit(100)) != 0) | (F.pmod(year, F.lit(400)) == 0))
    last = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    real = k.between(10000101, 99991231) & month.between(1, 12) & day.between(1, last)
    return F.when(real, F.make_date(year, month, day))


def date_to_key(d: Column | str) -> Column:
    """DATE -> ``yyyyMMdd`` integer (2024-01-02 gives 20240102)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_in_calendar(
    key: Column | str, first: str = FIRST_DATE, last: str = LAST_DATE
) -> Column:
    """The key itself when it is a real date inside the calendar, else NULL."""
    k = _col(key)
    lo = int(first.replace("-", ""))
    hi = int(last.replace("-", ""))
    return F.when(k.between(lo, hi) & date_key_to_date(k).isNotNull(), k)


def is_clock_time(key: Column | str) -> Column:
    """True when an ``HHmmss`` integer is a real time of day (00:00:00-23:59:59)."""
    k = _col(key)
    return (
        k.between(0, 235959)
        & (F.pmod(k, F.lit(100)) < 60)
        & (F.pmod(F.floor(k / 100), F.lit(100)) < 60)
    )


def time_key_valid(key: Column | str) -> Column:
    """The key itself when it is a real clock time, else NULL."""
    k = _col(key)
    return F.when(is_clock_time(k), k)


def time_key_seconds(key: Column | str) -> Column:
    """``HHmmss`` integer -> seconds after midnight (no validity check)."""
    k = _col(key)
    hours = (k / 10000).cast("int")
    minutes = F.pmod((k / 100).cast("int"), F.lit(100))
    seconds = F.pmod(k, F.lit(100))
    return (hours * 3600 + minutes * 60 + seconds).cast("int")


def seconds_to_time_key(secs: Column | str) -> Column:
    s = _col(secs)
    return ((s / 3600).cast("int") * 10000 + F.pmod((s / 60).cast("int"), F.lit(60)) * 100
            + F.pmod(s, F.lit(60))).cast("int")


def seconds_to_clock_text(secs: Column | str) -> Column:
    """Seconds after midnight -> zero-padded ``HH:mm:ss`` text."""
    s = _col(secs)
    return F.format_string(
        "%02d:%02d:%02d",
        (s / 3600).cast("int"),
        F.pmod((s / 60).cast("int"), F.lit(60)),
        F.pmod(s, F.lit(60)),
    )


def tick_time(date_key: Column | str, time_key: Column | str) -> Column:
    """Trading day and time of day -> TIMESTAMP_NTZ, NULL unless both are real."""
    midnight = date_key_to_date(date_key).cast("timestamp_ntz")
    return F.when(is_clock_time(time_key), F.timestamp_add("SECOND", time_key_seconds(time_key), midnight))


def listing_date_label(d: Column | str) -> Column:
    """DATE -> the file listing's date text, e.g. ``02 Jan 2024``."""
    return F.date_format(_col(d), "dd MMM yyyy")


def parse_listing_date(text: Column | str) -> Column:
    """The file listing's ``dd MMM yyyy`` text -> DATE, NULL when it does not parse."""
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{2} [A-Z][a-z]{2} [0-9]{4}$"),
        F.try_to_date(t, "dd MMM yyyy"),
    )


def _archive_digits(name: Column | str) -> Column:
    return F.regexp_extract(_col(name), r"_([0-9]{8})(?:[_.]|$)", 1)


def archive_file_date_key(name: Column | str) -> Column:
    """The ``yyyyMMdd`` of a day file's name (``tkx_20240102_a00.csv``) as an integer."""
    digits = _archive_digits(name)
    return F.when(digits != "", digits.cast("int"))


def archive_file_date(name: Column | str) -> Column:
    """The day in a day file's name, NULL unless it is a real calendar date."""
    digits = _archive_digits(name)
    return F.when(digits >= "10000101", F.try_to_date(digits, "yyyyMMdd"))


def file_base_name(path: Column | str) -> Column:
    """Path -> file name without folders."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def batch_of_archive_path(path: Column | str) -> Column:
    """Landed archive path -> its batch: file name without folder, ``.zip`` and a
    trailing revision suffix ``_r<digits>``."""
    return F.regexp_replace(file_base_name(path), r"(?i)(_r[0-9]+)?\.zip$", "")


def batch_of_day_file(name: Column | str) -> Column:
    """Day file name -> its batch: the name without its extension."""
    return F.regexp_replace(_col(name), r"\.[^./]*$", "")
