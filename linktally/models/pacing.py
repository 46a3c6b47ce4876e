"""Request timing features, computed from aggregates to avoid sorting each client's requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Requests are periodic if their mean timestamp is this close to the midpoint, as a fraction of their time span.
_PERIODICITY_TOLERANCE = 0.02
# Interval assumed when there is only one request, roughly that of a human reader.
_DEFAULT_INTERVAL_SECONDS = 300


def timing_aggregates() -> list[Column]:
    """Return partial aggregates over resolutions, which this module's other functions roll up with the count `n`."""
    epoch_seconds = F.unix_seconds("event_time")
    total = F.sum(epoch_seconds.cast("double"))
    return [
        F.min(epoch_seconds).alias("earliest"),
        F.max(epoch_seconds).alias("latest"),
        total.alias("seconds"),
    ]


def span_seconds() -> Column:
    """Return the number of seconds between the first and last request."""
    return F.max("latest") - F.min("earliest")


def log_mean_interval() -> Column:
    """Return log1p of the mean interval between requests, in seconds."""
    return F.log1p(
        F.coalesce(
            F.try_divide(span_seconds(), F.sum("n") - 1),
            F.lit(_DEFAULT_INTERVAL_SECONDS),
        )
    )


def is_periodic() -> Column:
    """Check whether the mean timestamp is near the midpoint of the time span, as it is for evenly spaced requests."""
    midpoint_offset = F.abs(
        F.sum("seconds") / F.sum("n") - F.min("earliest") - span_seconds() / 2
    )
    return (F.sum("n") > 2) & (
        midpoint_offset < _PERIODICITY_TOLERANCE * (span_seconds() + 1)
    )
