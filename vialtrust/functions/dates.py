"""Lenient business-date parsing over an explicit list of layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vialtrust.functions.text import col_of, strip_ws

# Accepted layouts: yyyy-M-d with an optional ' HH:mm:ss' or 'THH:mm:ss' time, yyyy/M/d and
# M/d/yyyy; month and day of one or two digits, year of four.
ACCEPTED_LAYOUTS = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
    r"|^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
    r"|^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
)

# The usual layout. Spark's cast reads it several times faster than the pattern parsers do, and
# just as strictly.
ISO_DATE = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def parse_date(raw: Column | str) -> Column:
    """Calendar date of a raw date string, or null.

    The value is trimmed of Unicode white space and must match one of the accepted layouts
    (one regular expression) and name a real calendar date: Spark's strict date parsers
    reject '2025-02-30', month 13 and hour 25. A time part is checked, then dropped.
    """
    raw = col_of(raw)
    t = strip_ws(raw)
    with_time = F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit("yyyy-M-d HH:mm:ss")).cast("date")
    parsed = (
        F.when(F.substring(t, 5, 1) == "-", F.when(F.length(t) > 10, with_time).otherwise(F.try_to_date(t, "yyyy-M-d")))
        .when(F.instr(t, "/") == 5, F.try_to_date(t, "yyyy/M/d"))
        .otherwise(F.try_to_date(t, "M/d/yyyy"))
    )
    return F.when(raw.rlike(ISO_DATE), raw.try_cast("date")).when(t.rlike(ACCEPTED_LAYOUTS), parsed)
