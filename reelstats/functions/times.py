"""Rating times."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """The instant ``epoch_s`` seconds after 1970-01-01 00:00:00 UTC.

    No range check: 0 is the epoch itself and a value given in milliseconds
    lands far in the future, as written.
    """
    return F.timestamp_seconds(epoch_s)


# The last second of the year 9999.
_LAST_SECOND = 253402300799


def event_seconds(epoch: Column) -> Column:
    """Seconds since 1970 of a rating's time, given in seconds or by mistake in
    milliseconds; null for 0 and for what lies outside 1970 to 9999 either way."""
    thousandth = F.floor(epoch / 1000)
    return (F.when(epoch == 0, None).when(epoch.between(1, _LAST_SECOND), epoch)
            .when((epoch > 0) & (thousandth <= _LAST_SECOND), thousandth).cast("bigint"))


def event_time(epoch: Column) -> Column:
    """The instant of a rating's time, read as ``event_seconds`` reads it, with its milliseconds if given."""
    return F.when(event_seconds(epoch).isNotNull(),
                  F.timestamp_millis(F.when(epoch > _LAST_SECOND, epoch).otherwise(epoch * 1000)))
