"""Report definitions: the aggregation, output folder name and JSON line format of each report.

Every report is computed from a *summary*: a DataFrame with a count n, a period_start and at least the report's
grouping keys. All reports in a run share one summary, so the logs are parsed only once.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions.json_lines import (
    COUNT_PATTERN,
    STRING_PATTERN,
    array_pattern,
    json_array,
    json_strings,
    list_pattern,
)
from linktally.functions.periods import (
    PERIODS,
    validate_period,
    period_label,
    period_start,
    start_of_label,
)
from linktally.functions.statuses import status_class
from linktally.operators.counts import count_by, sum_by
from linktally.operators.ranking import TOP_LIMIT, TOP_THRESHOLD, top_domain_lists
from linktally.operators.suffixes import SITE_COLUMNS, SuffixList

# Task and folder names are part of the public interface: downstream consumers depend on them.
LIST_TASK = "domainList"
COUNT_KEYS = {
    "status": ("status_class",),
    "fullDomain": ("full_domain",),
    "domain": ("domain",),
    "domainName": ("domain_name",),
    "doi": ("doi",),
    "doiDomain": ("doi", "domain"),
}
TOP_TASK = "topDomains"
LIST_KEYS = {
    "domainList": ("domain_name",),
    "domainNameList": ("domain", "domain_name"),
    "fullDomainList": ("full_domain", "domain_name"),
}

TASKS = (LIST_TASK, *COUNT_KEYS, TOP_TASK)
PERIOD_TASKS = (*COUNT_KEYS, TOP_TASK)


class Report(ABC):
    """Base class for a report written to one output folder. `period` is None for full-range reports."""

    task: str
    period: str | None

    @property
    @abstractmethod
    def folder(self) -> str:
        """The output folder name."""

    @property
    @abstractmethod
    def keys(self) -> tuple[str, ...]:
        """The grouping keys that the summary must include."""

    @property
    @abstractmethod
    def shape(self) -> str:
        """The regex that every output line matches."""

    @abstractmethod
    def compute(self, summary: DataFrame) -> DataFrame:
        """Compute the report's typed rows from the summary."""

    @abstractmethod
    def to_lines(self, df: DataFrame) -> DataFrame:
        """Serialize the rows to a single column of JSON strings."""

    @abstractmethod
    def from_lines(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        """Parse the `line` column into the report's columns, followed by `extra_cols`."""


def _decode_members(
    lines: DataFrame, names: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Parse each line's JSON array into string columns. Non-string elements remain JSON-encoded."""
    parsed_df = lines.withColumn("members", F.from_json("line", "ARRAY<STRING>"))
    return parsed_df.select(
        *(F.get("members", index).alias(name) for index, name in enumerate(names)),
        *extra_cols,
    )


def _decode_count(text: Column) -> Column:
    return text.try_cast("bigint").alias("n")


@dataclass(frozen=True)
class PeriodCounts(Report):
    """Resolution counts per key and period: ``["example.org","2013-1",7]``."""

    task: str
    period: str

    @property
    def folder(self) -> str:
        return f"{self.task}-{self.period}"

    @property
    def keys(self) -> tuple[str, ...]:
        return COUNT_KEYS[self.task]

    @property
    def shape(self) -> str:
        return array_pattern(*[STRING_PATTERN] * (len(self.keys) + 1), COUNT_PATTERN)

    def compute(self, summary: DataFrame) -> DataFrame:
        counts = sum_by(summary, *self.keys, "period_start")
        return counts.select(*self.keys, period_label(self.period), "period_start", "n")

    def to_lines(self, df: DataFrame) -> DataFrame:
        return df.select(
            json_array(json_strings(*self.keys, "period"), F.col("n").cast("string"))
        )

    def from_lines(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        df = _decode_members(lines, [*self.keys, "period", "n"], extra_cols)
        return df.select(
            *self.keys,
            "period",
            start_of_label(self.period),
            _decode_count(F.col("n")),
            *extra_cols,
        )


@dataclass(frozen=True)
class RangeTotals(Report):
    """Resolution counts per key over a run's full date range: ``["example.org",7]``."""

    task: str

    period = None

    @property
    def folder(self) -> str:
        return f"{self.task}Count"

    @property
    def keys(self) -> tuple[str, ...]:
        return COUNT_KEYS[self.task]

    @property
    def shape(self) -> str:
        return array_pattern(*[STRING_PATTERN] * len(self.keys), COUNT_PATTERN)

    def compute(self, summary: DataFrame) -> DataFrame:
        return sum_by(summary, *self.keys)

    def to_lines(self, df: DataFrame) -> DataFrame:
        return df.select(
            json_array(json_strings(*self.keys), F.col("n").cast("string"))
        )

    def from_lines(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        return _decode_members(lines, [*self.keys, "n"], extra_cols).withColumn(
            "n", _decode_count(F.col("n"))
        )


@dataclass(frozen=True)
class TopDomains(Report):
    """Top domains per period with counts above a threshold: ``["2013-1",[["example.org",107]]]``."""

    period: str
    threshold: int = TOP_THRESHOLD
    limit: int = TOP_LIMIT

    task = TOP_TASK
    keys = ("domain",)
    shape = array_pattern(
        STRING_PATTERN, list_pattern(array_pattern(STRING_PATTERN, COUNT_PATTERN))
    )

    @property
    def folder(self) -> str:
        return f"{self.task}-{self.period}"

    def compute(self, summary: DataFrame) -> DataFrame:
        top_domains = top_domain_lists(
            sum_by(summary, "domain", "period_start"), self.threshold, self.limit
        )
        return top_domains.select(
            period_label(self.period), "period_start", "top_domains"
        )

    def to_lines(self, df: DataFrame) -> DataFrame:
        entries = F.transform(
            "top_domains",
            lambda x: json_array(json_strings(x.domain), x.n.cast("string")),
        )
        return df.select(json_array(json_strings("period"), json_array(entries)))

    def from_lines(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        entries = F.transform(
            F.from_json("pairs", "ARRAY<ARRAY<STRING>>"),
            lambda pair: F.struct(
                F.get(pair, 0).alias("domain"), _decode_count(F.get(pair, 1))
            ),
        )
        df = _decode_members(lines, ["period", "pairs"], extra_cols)
        return df.select(
            "period",
            start_of_label(self.period),
            entries.alias("top_domains"),
            *extra_cols,
        )


@dataclass(frozen=True)
class LookupList(Report):
    """Distinct referrers over a run's full date range: ``["example.org","example"]``, or just ``"example"``."""

    name: str

    task = LIST_TASK
    period = None

    @property
    def folder(self) -> str:
        return self.name

    @property
    def keys(self) -> tuple[str, ...]:
        return LIST_KEYS[self.name]

    @property
    def shape(self) -> str:
        return (
            STRING_PATTERN
            if len(self.keys) == 1
            else array_pattern(*[STRING_PATTERN] * len(self.keys))
        )

    def compute(self, summary: DataFrame) -> DataFrame:
        return summary.select(*self.keys).distinct()

    def to_lines(self, df: DataFrame) -> DataFrame:
        encoded_keys = json_strings(*self.keys)
        return df.select(
            encoded_keys if len(self.keys) == 1 else json_array(encoded_keys)
        )

    def from_lines(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        array_lines = (
            lines
            if len(self.keys) > 1
            else lines.withColumn("line", json_array(F.col("line")))
        )
        return _decode_members(array_lines, self.keys, extra_cols)


def get_reports_for_tasks(
    tasks: Iterable[str],
    period: str = "month",
    threshold: int = TOP_THRESHOLD,
    limit: int = TOP_LIMIT,
) -> list[Report]:
    """Return the reports for the given tasks, deduplicated and in `TASKS` order."""
    validate_period(period)
    requested = set(tasks)
    unknown = sorted(requested.difference(TASKS))
    if unknown:
        raise ValueError(f"unknown tasks {unknown}; choose from {', '.join(TASKS)}")
    all_reports = [
        *(LookupList(name) for name in LIST_KEYS),
        *(PeriodCounts(task, period) for task in COUNT_KEYS),
        TopDomains(period, threshold, limit),
    ]
    return [report for report in all_reports if report.task in requested]


def requires_suffix_list(reports: Iterable[Report]) -> bool:
    """Return whether any report groups by a referrer column and therefore needs a suffix list."""
    return any(key in SITE_COLUMNS for report in reports for key in report.keys)


def as_summary(resolutions: DataFrame, period: str | None) -> DataFrame:
    """Convert resolutions to an unaggregated summary with n = 1 per row."""
    df = resolutions.select("*", status_class(), F.lit(1).alias("n"))
    return df.select("*", period_start(period)) if period else df


def summarize(
    resolutions: DataFrame,
    reports: Sequence[Report],
    suffixes: SuffixList | None,
    *extra_keys: str,
) -> DataFrame:
    """Build a shared summary at the reports' finest period, keyed by their grouping keys and `extra_keys`.

    Without a DOI key, the summary is pre-aggregated and small. With one, it keeps a row per resolution: most DOIs
    are so rare that aggregating would shuffle every row while barely reducing the row count.
    """
    finest_period = max(
        (report.period for report in reports if report.period),
        key=PERIODS.index,
        default=None,
    )
    df = as_summary(resolutions, finest_period)
    keys = [
        *dict.fromkeys(key for report in reports for key in report.keys),
        *extra_keys,
    ]
    if finest_period:
        keys.append("period_start")

    if "doi" in keys:
        return (
            suffixes.with_sites(df) if requires_suffix_list(reports) else df
        ).select(*keys, "n")
    if requires_suffix_list(reports):
        return suffixes.host_sightings(
            df, *(key for key in keys if key not in SITE_COLUMNS)
        ).select(*keys, "n")
    return count_by(df, *keys)
