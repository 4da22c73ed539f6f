"""Deterministic 64-bit transaction ids.

An id packs the day file's number, the line number and a variant number into
one non-negative BIGINT using integer arithmetic only:

    bits 35..62  number of the file (< 2^28)
    bits  5..34  line number in the file (< 2^30)
    bits  0..4   variant: 0 for the first distinct row on that line, 1 for a
                 second, different row on the same line, ... (< 2^5)

The exchange's own files, ``tkx_<yyyyMMdd>[_<group>].csv`` (group = one letter
and two digits), are numbered by their day and feed group.  All other names
share the numbers that no feed group uses, by a hash of the name.  So a number
follows from the name alone; only where two names hash alike does the one that
came later take another (see ``tickstar.operators.file_numbers``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstar.functions.calendar import archive_file_date

DAY_BITS = 16
GROUP_BITS = 12
LINE_BITS = 30
VARIANT_BITS = 5

_FEED_FILE = r"^tkx_[0-9]{8}(?:_([a-z])([0-9]{2}))?\.csv\z"
UNGROUPED = 2600  # follows the 26 * 100 feed groups


def feed_file_number(name: Column) -> Column:
    """Days since 1970 and feed group of one of the exchange's own files; NULL for any other name."""
    day = F.when(name.rlike(_FEED_FILE), F.unix_date(archive_file_date(name)))
    letter = F.regexp_extract(name, _FEED_FILE, 1)
    number = F.regexp_extract(name, _FEED_FILE, 2)
    group = F.when(letter == "", UNGROUPED).otherwise((F.ascii(letter) - ord("a")) * 100 + F.nullif(number, F.lit("")).cast("int"))
    return F.when(day.between(0, (1 << DAY_BITS) - 1), F.shiftleft(day.cast("long"), GROUP_BITS) + group)


def file_number(name: Column, attempt: int = 0) -> Column:
    """The number a file name asks for; ``attempt`` counts the numbers it found taken."""
    place = F.xxhash64(name, F.lit(attempt))
    day = F.pmod(place, F.lit(1 << DAY_BITS))
    group = UNGROUPED + 1 + F.pmod(F.shiftright(place, DAY_BITS), F.lit((1 << GROUP_BITS) - UNGROUPED - 1))
    other = F.shiftleft(day, GROUP_BITS) + group
    return other if attempt else F.coalesce(feed_file_number(name), other)


def transaction_id(number: Column, archive: Column, line_no: Column, variant: Column) -> Column:
    """Pack file number, line and variant (counted from 1); fail when one is missing or out of its range."""
    line = line_no.cast("long")
    var = (variant - 1).cast("long")
    ok = (
        number.isNotNull()
        & line.between(0, (1 << LINE_BITS) - 1)
        & var.between(0, (1 << VARIANT_BITS) - 1)
    )
    packed = F.shiftleft(number, LINE_BITS + VARIANT_BITS) + F.shiftleft(line, VARIANT_BITS) + var
    return F.when(ok, packed).otherwise(
        F.raise_error(
            F.concat(
                F.lit("cannot number tick: file "),
                F.coalesce(archive, F.lit("NULL")),
                F.lit(" line "),
                F.coalesce(line.cast("string"), F.lit("NULL")),
            )
        )
    )
