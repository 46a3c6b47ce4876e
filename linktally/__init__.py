"""Referral analytics for the access logs of a DOI resolver, built on PySpark.

Terminology used throughout the package:

* a *line* is one raw row of a log file;
* a *resolution* is a successfully parsed line dated within a run's month range;
* a *referral* is a resolution whose referrer has been split into site columns.
"""

from linktally.months import MonthRange
from linktally.session import build_session

__all__ = ["MonthRange", "build_session"]
