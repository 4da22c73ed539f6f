"""Staged CSV lines -> typed ticks, bound by header name.

Every staged file has a header on line 0 whose column order can differ from
file to file, so binding by position would silently swap columns.  The
header of each file is parsed once (one row per file), and each data line is
split and bound to the ten tick columns through that file's header positions.
All of it is Spark SQL expressions: lines with a double quote are taken apart
by a regular expression, all others are split at their commas, and numbers are
validated with regular expressions and ``try_cast`` before they are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.schemas import TICK_COLUMNS, TICK_TYPES

_BOM = "\ufeff"
# The next field after a comma.  Only a quote at its start encloses it; it then ends
# at a single quote before a comma or the end of the line.
_FIELD = r'\G,("(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'
_INT = r"^[+-]?[0-9]+\z"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def header_array(line: F.Column) -> F.Column:
    """Header line -> array of names (leading BOM and trailing CR removed, no trimming)."""
    cleaned = F.regexp_replace(F.regexp_replace(line, "^" + _BOM, ""), r"\r\z", "")
    return F.split(cleaned, ",", -1)


def _expected() -> F.Column:
    return F.array(*[F.lit(c) for c in TICK_COLUMNS])


def names_tick_columns(header: F.Column) -> F.Column:
    """True for exactly the ten tick names in any order; false for a missing header."""
    return F.coalesce(
        (F.size(header) == len(TICK_COLUMNS)) & (F.array_sort(header) == F.array_sort(_expected())), F.lit(False))


def split_fields(text: F.Column) -> F.Column:
    """Fields of a CSV line, quotes included; NULL where a field's opening quote is never closed."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return F.when(~text.contains('"'), F.split(text, ",", -1)).when(F.array_join(quoted, ",") == text, quoted)


def headers(raw_lines: DataFrame) -> DataFrame:
    """One row per distinct archive: header array (NULL without a line 0),
    header_ok (exactly the ten tick names, any order) and reordered."""
    first = raw_lines.where(F.col("line_no") == 0).groupBy("archive").agg(
        F.min("line").alias("header_line")
    )
    archives = raw_lines.select("archive").distinct()
    h = header_array(F.col("header_line"))
    ok = names_tick_columns(h)
    return archives.join(first, "archive", "left").select(
        "archive",
        h.alias("header"),
        ok.alias("header_ok"),
        (ok & (h != _expected())).alias("reordered"),
    )


def bind_fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``lines``, the ten typed tick columns and the ``reason`` why a line is bad.

    ``lines`` has the text to split in ``__text``, ``header_ok``, and in
    ``__pos_<column>`` the place of every tick column, counted from 1.
    ``reason`` is NULL for a good line; ``keep`` includes ``header_ok``.
    """
    with_fields = lines.withColumn("__fields", split_fields(F.col("__text")))

    raw = {c: F.try_element_at(F.col("__fields"), F.col(f"__pos_{c}")) for c in TICK_COLUMNS}
    staged = with_fields.select(
        *keep,
        F.when(F.col("__fields").isNotNull(), F.size("__fields")).alias("__n"),
        *[raw[c].alias(f"__raw_{c}") for c in TICK_COLUMNS],
    )
    unquoted = staged.select(
        *keep,
        "__n",
        *[
            _unquote_named(f"__raw_{c}").alias(f"__s_{c}")
            for c in TICK_COLUMNS
        ],
    )

    problems = []
    typed = {}
    for c in TICK_COLUMNS:
        s = F.col(f"__s_{c}")
        dtype = TICK_TYPES[c]
        empty = s.isNull() | (s == "")
        if dtype.typeName() == "string":
            typed[c] = F.when(~empty, s)
            continue
        if dtype.typeName() == "integer":
            good = s.rlike(_INT) & F.expr(f"try_cast(`__s_{c}` AS INT)").isNotNull()
            value = F.expr(f"try_cast(`__s_{c}` AS INT)")
        else:
            good = s.rlike(_DEC)
            value = F.expr(f"try_cast(`__s_{c}` AS DOUBLE)")
        typed[c] = F.when(~empty, value)
        problems.append(F.when(~empty & ~good, F.lit(f"bad number in {c}")))
    reason = F.coalesce(
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("file header")),
        F.when(F.col("__n").isNull(), F.lit("unclosed quote")),
        F.when(F.col("__n") != len(TICK_COLUMNS), F.concat(F.lit("expected 10 fields, got "), F.col("__n").cast("string"))),
        *problems,
    )
    return unquoted.select(
        *keep, reason.alias("reason"), *[typed[c].cast(TICK_TYPES[c]).alias(c) for c in TICK_COLUMNS]
    )


def parse_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse staged lines into ticks.

    Returns ``(ticks, quarantine)``.  ``ticks`` has archive, line_no and the
    ten typed tick columns.  ``quarantine`` has archive, line_no, line and
    reason for every rejected line, and one row (line_no 0) for every file
    whose header is wrong.
    """
    distinct = raw_lines.select("archive", "line_no", "line").dropDuplicates()
    heads = headers(distinct)
    positions = heads.select(
        "archive",
        "header_ok",
        *[F.array_position(F.col("header"), c).cast("int").alias(f"__pos_{c}") for c in TICK_COLUMNS],
    )
    data = distinct.where(F.col("line_no") >= 1).withColumn(
        "__text", F.regexp_replace("line", r"\r\z", "")
    ).where(F.col("__text") != "")
    joined = data.join(positions, "archive", "left")
    checked = bind_fields(joined, ["archive", "line_no", "line", "header_ok"])
    ticks = checked.where(F.col("reason").isNull()).select("archive", "line_no", *TICK_COLUMNS)
    bad_lines = checked.where(
        F.col("reason").isNotNull() & F.coalesce(F.col("header_ok"), F.lit(False))
    ).select("archive", "line_no", "line", "reason")
    bad_files = heads.where(~F.col("header_ok")).join(
        distinct.where(F.col("line_no") == 0).groupBy("archive").agg(F.min("line").alias("line")),
        "archive",
        "left",
    ).select(
        "archive",
        F.lit(0).cast("long").alias("line_no"),
        "line",
        F.when(F.col("header").isNull(), "no header line").otherwise("file header").alias("reason"),
    )
    return ticks, bad_lines.unionByName(bad_files)


def _unquote_named(name: str) -> F.Column:
    """A field in double quotes loses them, and doubled quotes inside collapse."""
    field = F.col(name)
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.expr(f"substring(`{name}`, 2, length(`{name}`) - 2)"), '""', '"')
    return F.when(quoted, inner).otherwise(field)
