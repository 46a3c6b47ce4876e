"""Audit log of the dropped lines and missing months in each report run."""

import json
import logging
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktally.functions.file_names import extract_year_month
from linktally.months import MonthRange
from linktally.operators.counts import sum_by
from linktally.operators.parsing import BAD_DATE, NO_MATCH, is_resolution
from linktally.sinks.filesystem import Folder

# Columns added by `with_outcomes` that a summary must group by to support the audit.
AUDIT_KEYS = ("file_stamp", "outcome", "event_stamp")

_COUNTED = "resolutions"
_OUT_OF_RANGE = "out_of_range"
_OUTCOMES = (NO_MATCH, BAD_DATE, _OUT_OF_RANGE, _COUNTED)
_SCHEMA = (
    "month_start DATE, n_lines BIGINT, n_no_match BIGINT, n_bad_date BIGINT, n_out_of_range BIGINT, "
    "n_resolutions BIGINT, absent BOOLEAN, n_reported BIGINT"
)
_AUDIT_FOLDER = "_audit"

logger = logging.getLogger(__name__)


def with_outcomes(parsed_df: DataFrame, months: MonthRange, strict: bool) -> DataFrame:
    """Add `AUDIT_KEYS` to parsed lines. Non-resolutions are kept for counting, with their payload columns nulled."""
    outcome = F.when(is_resolution(months, strict), _COUNTED).otherwise(
        F.coalesce("reason", F.lit(_OUT_OF_RANGE))
    )
    payload_columns = ("event_date", "doi", "status", "referrer")
    return (
        parsed_df.withColumns(
            {
                "outcome": outcome,
                "file_stamp": extract_year_month(F.col("file_name")).cast("int"),
            }
        )
        .withColumns(
            {
                name: F.when(F.col("outcome") == _COUNTED, F.col(name))
                for name in payload_columns
            }
        )
        .withColumn("event_stamp", F.year("event_date") * 100 + F.month("event_date"))
    )


def filter_counted(summary: DataFrame) -> DataFrame:
    """Filter a summary of `with_outcomes` output to the rows counted in reports."""
    return summary.filter(F.col("outcome") == _COUNTED)


class RunAudit:
    """The audit log in `<output_dir>/_audit`: one JSON Lines file per run, with one record per month read.

    n_lines is the line count of the log files named for the month, broken down into n_no_match, n_bad_date,
    n_out_of_range and n_resolutions. A month with no lines is flagged as absent. n_reported is the month's total
    in the reports, regardless of source file.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{output_dir}/{_AUDIT_FOLDER}")

    def write(self, summary: DataFrame, months: MonthRange) -> None:
        """Write a run's audit records and log warnings for rejected lines and missing months."""
        line_counts = Counter()
        reported_counts = Counter()
        # Safe to collect: the row count scales only with the number of (file month, event month) pairs.
        for file_stamp, outcome, event_stamp, n in sum_by(
            summary, *AUDIT_KEYS
        ).collect():
            line_counts[file_stamp, outcome] += n
            reported_counts[event_stamp] += n
        records = [
            _build_month_record(int(stamp), line_counts, reported_counts)
            for stamp in months.with_margin().stamps()
        ]
        content = "".join(f"{json.dumps(record)}\n" for record in records)
        self._folder.create_file(
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}.jsonl", content.encode()
        )

        n_no_match, n_bad_date = (
            sum(record[f"n_{reason}"] for record in records)
            for reason in (NO_MATCH, BAD_DATE)
        )
        if n_no_match or n_bad_date:
            logger.warning(
                "rejected %d lines without nine fields and %d with an unreadable date",
                n_no_match,
                n_bad_date,
            )
        if missing_months := [
            record["month_start"].removesuffix("-01")
            for record in records
            if record["absent"]
        ]:
            logger.warning("there are no log lines for %s", ", ".join(missing_months))

    def latest(self) -> DataFrame:
        """Read the audit records of the latest run."""
        file_names = self._folder.names()
        if not file_names:
            raise FileNotFoundError(
                f"no run has left a record in {self._folder.path('')}"
            )
        return self._spark.read.schema(_SCHEMA).json(self._folder.path(file_names[-1]))


def _build_month_record(
    stamp: int, line_counts: Counter, reported_counts: Counter
) -> dict[str, object]:
    outcome_counts = {
        f"n_{outcome}": line_counts[stamp, outcome] for outcome in _OUTCOMES
    }
    return {
        "month_start": f"{stamp // 100:04d}-{stamp % 100:02d}-01",
        "n_lines": sum(outcome_counts.values()),
        **outcome_counts,
        "absent": not any(outcome_counts.values()),
        "n_reported": reported_counts[stamp],
    }
