"""Transaction date and time expressions in UTC. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    floor,
    sequence,
    transform,
    trunc,
    unix_date,
    unix_seconds,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# H:mm or HH:mm, with or without :ss.
_VALID_TIME = r"`time` RLIKE r'^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z'"


def transaction_date() -> Column:
    """Build a date from `year`, `month` and `day`; the year must have four digits."""
    return expr("""
        make_date(`year`, `month`, CASE
            WHEN `year` BETWEEN 1000 AND 9999 AND `month` BETWEEN 1 AND 12 AND `day` >= 1
             AND `day` <= CASE
                 WHEN `month` IN (4, 6, 9, 11) THEN 30
                 WHEN `month` <> 2 THEN 31
                 WHEN `year` % 4 = 0 AND (`year` % 100 <> 0 OR `year` % 400 = 0) THEN 29
                 ELSE 28 END
            THEN `day` END)
    """)


def padded_time() -> Column:
    """Append ':00' to a five-character `time` to match the format stored in the clean folder."""
    return expr("CASE WHEN length(`time`) = 5 THEN `time` || ':00' ELSE `time` END")


def hour_of_day() -> Column:
    """Extract the hour (0 to 23) from a valid `time`."""
    return expr(
        f"CASE WHEN {_VALID_TIME} THEN int(substring_index(`time`, ':', 1)) END"
    )


def moment() -> Column:
    """Return Unix epoch seconds for rows with a valid `transaction_date` and `time`."""
    return expr(f"""
        CASE WHEN {_VALID_TIME} THEN
            unix_date(transaction_date) * {DAY}L
            + int(substring_index(`time`, ':', 1)) * {HOUR}
            + int(substring(`time`, instr(`time`, ':') + 1, 2)) * {MINUTE}
            + CASE WHEN length(`time`) > 5 THEN int(substring(`time`, -2)) ELSE 0 END
        END
    """)


def day_of_week() -> Column:
    """Return the English weekday name of `transaction_date`."""
    names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return expr(f"elt(weekday(transaction_date) + 1, {names})")


def month_start(date_col: str = "transaction_date") -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_col, "month")


def slot(time_col: str, width: int) -> Column:
    """Return the bucket index of an integer timestamp, using buckets of `width` units."""
    return expr(f"(`{time_col}` - pmod(`{time_col}`, {width}L)) div {width}L")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date in the inclusive range, or no rows if either bound is null."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return explode(transform(epoch_days, date_from_unix_date))
