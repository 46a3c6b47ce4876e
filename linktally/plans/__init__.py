"""Named queries. Each takes a SparkSession and an archive directory and returns a DataFrame.

All other arguments have defaults. Queries that write output use `output_dir`, which defaults to a new
directory under the session's checkpoint directory. The `sql` package provides SQL implementations of
the exact (non-approximate) queries.

In every result, n is the resolution count including duplicate lines, and period_start is the first day of
the month unless another period is requested. A *site* is a domain with web referrals; queries that
report domains also include placeholders such as "no-reffer.".
"""

from linktally.months import MonthRange

REPORTING_RANGE = MonthRange.parse("2012-10", "2015-04")
