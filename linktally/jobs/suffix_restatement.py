"""Restate the monthly domain counts using a newer suffix list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.functions.periods import period_start
from linktally.operators.counts import count_by, sum_by
from linktally.operators.parsing import with_hosts
from linktally.operators.suffixes import SuffixList, count_domain_changes
from linktally.sinks.scratch import checkpoint_dataframe, materialize_to_parquet


class TotalsChangedError(Exception):
    """Raised when a restatement changes referral totals instead of only reassigning referrals between domains."""


def restate(
    resolutions: DataFrame,
    old_suffixes: SuffixList,
    new_suffixes: SuffixList,
    table_path: str,
) -> DataFrame:
    """Write the counts under the new suffix list to `table_path` and return counts of referrals that change domain.

    The logs are parsed once and aggregated by host; both suffix lists are applied to that aggregate.
    """
    host_counts = checkpoint_dataframe(
        count_by(with_hosts(resolutions), period_start(), "host", "ref_class")
    )
    restated_counts = materialize_to_parquet(
        sum_by(new_suffixes.split(host_counts), "domain", "period_start"), table_path
    )
    check_equal_totals(host_counts, restated_counts)
    return count_domain_changes(host_counts, old_suffixes, new_suffixes, "period_start")


def check_equal_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise `TotalsChangedError` if the totals differ for any period_start."""
    signed_counts = after.select("period_start", "n").union(
        before.select("period_start", -F.col("n"))
    )
    mismatch = (
        sum_by(signed_counts, "period_start")
        .filter(F.col("n") != 0)
        .orderBy("period_start")
        .first()
    )
    if mismatch is not None:
        raise TotalsChangedError(
            f"the total of the month from {mismatch.period_start} changed by {mismatch.n}"
        )
