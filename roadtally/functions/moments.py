"""The date and time of day of an accident, as delivered in four text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions.codes import month_number

DAY_MINUTES = 1440


def accident_minute() -> Column:
    """Minutes from 1970 to the time in ``an``, ``mois``, ``jour`` and ``hrmn``.

    NULL unless they give a real date (with a four-digit year) and a time HH:MM.
    """
    year, clock = F.trim("an"), F.trim("hrmn")
    hour, minute = (F.substring(clock, at, 2).try_cast("int") for at in (1, 4))
    at = F.try_make_timestamp_ntz(year.try_cast("int"), month_number(F.col("mois")),
                                  month_number(F.col("jour")), hour, minute, F.lit(0))
    real = year.rlike("^[0-9]{4}$") & clock.rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$")
    return F.when(real, F.unix_date(at.cast("date")).cast("long") * DAY_MINUTES + hour * 60 + minute)


def minute_text(minute: Column) -> Column:
    """A minute from :func:`accident_minute` as 'YYYY-MM-DD HH:MM'."""
    day = F.date_format(F.date_from_unix_date(F.floor(minute / DAY_MINUTES).cast("int")), "yyyy-MM-dd")
    rest = F.pmod(minute, F.lit(DAY_MINUTES))
    return F.format_string("%s %02d:%02d", day, F.floor(rest / 60), rest % 60)
