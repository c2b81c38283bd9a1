"""Trip outcome flags and predicates over silver columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from doorstep.functions.text import empty_to_null, title_text
from doorstep.functions.times import date_key
from doorstep.sheets import COMPLETED, FAILED


def on_time_flag(delay_days: Column) -> Column:
    """Return 1 if the delay is at most 0, regardless of status. A null delay counts as late."""
    return when(delay_days <= 0, 1).otherwise(0)


def undelivered_flag(status: Column, completed_status: str = COMPLETED) -> Column:
    """Return 1 unless the trip is completed. A null status counts as undelivered."""
    return (~status.eqNullSafe(completed_status)).cast("int")


def is_completed() -> Column:
    """Return true if the parcel was delivered."""
    return col("status") == COMPLETED


def is_failed() -> Column:
    """Return true if delivery was attempted and failed."""
    return col("status") == FAILED


def is_attempt() -> Column:
    """Return true if delivery was attempted, whether or not it succeeded."""
    return col("status").isin(COMPLETED, FAILED)


def stated_cause() -> Column:
    """Return the trimmed, title-cased failure reason, or null if it is blank."""
    return empty_to_null(title_text(col("failure_reason")))


def route_day() -> Column:
    """Return the date on which the trip's route left the hub."""
    return date_key(col("route_started_at"))


def stop_number() -> Column:
    """Parse the planned route position as an integer if it contains only digits, so "07" is stop 7."""
    position = col("route_position")
    return when(position.rlike(r"\A\d{1,9}\z"), position.try_cast("int"))
