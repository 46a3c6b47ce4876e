"""Classify requests by their logged status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "200"
NOT_FOUND = "400"


def status_class(status: str = "status") -> Column:
    """Return the lowercase status before the first slash as status_class. For example, 200/OK becomes 200."""
    return F.lower(F.substring_index(status, "/", 1)).alias("status_class")


def is_found(status: str = "status") -> Column:
    """Check whether the DOI was resolved."""
    return status_class(status) == FOUND


def is_not_found(status: str = "status") -> Column:
    """Check whether the request was for a DOI that does not exist."""
    return status_class(status) == NOT_FOUND
