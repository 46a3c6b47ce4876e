"""The edges of the referral graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.functions.referrers import is_web
from linktally.operators.counts import count_by, sum_by
from linktally.sinks.scratch import materialized


@dataclass(frozen=True)
class ReferralGraph:
    """Distinct edges from web domains to DOIs (`links`) and referral counts per domain (`totals`)."""

    links: DataFrame
    totals: DataFrame

    @classmethod
    def of(cls, referrals: DataFrame) -> "ReferralGraph":
        """Build the graph in a single pass and materialize it for reuse."""
        counts = materialized(
            count_by(referrals, "domain", F.when(is_web(), F.col("doi")).alias("doi"))
        )
        return cls(
            counts.filter(F.isnotnull("doi")).drop("n"), sum_by(counts, "domain")
        )
