"""Validate report run requests before spending cluster time on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions.file_names import file_month
from linktally.functions.periods import PERIODS, explode_month_range
from linktally.months import MONTH_PATTERN
from linktally.operators.counts import count_by
from linktally.reports import TASKS


def _parse_month(col_name: str) -> Column:
    pattern = rf"^{MONTH_PATTERN}\z"
    year, month = (
        F.regexp_extract(col_name, pattern, group).try_cast("int") for group in (1, 2)
    )
    return F.make_date(year, month, F.lit(1))


def _null_to_empty(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(""))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's first validation error or, if it is valid, its options with defaults applied.

    Unknown task names are not errors; they are reported in ignored_tasks.
    """
    first_month = _parse_month("start_month")
    last_month = _parse_month("end_month")
    validation_error = (
        F.when(_null_to_empty("input_dir") == "", "input_dir")
        .when(_null_to_empty("output_dir") == "", "output_dir")
        .when(first_month.isNull(), "start_month")
        .when(last_month.isNull(), "end_month")
        .when(first_month > last_month, "range")
        .when(~F.col("period_unit").isin(*PERIODS), "period_unit")
    )
    requested_tasks = F.array_remove(F.split(_null_to_empty("tasks"), ","), "")
    known_tasks = F.lit(list(TASKS))
    resolved_options = {
        "first_month": first_month,
        "last_month": last_month,
        "period_unit": F.coalesce("period_unit", F.lit("month")),
        "run_tasks": F.filter(
            known_tasks, lambda task: F.array_contains(requested_tasks, task)
        ),
        "ignored_tasks": F.sort_array(F.array_except(requested_tasks, known_tasks)),
    }
    return requests.withColumn("problem", validation_error).select(
        "run_id",
        "problem",
        *(
            F.when(F.isnull("problem"), value).alias(name)
            for name, value in resolved_options.items()
        ),
    )


def check_month_coverage(
    validated_requests: DataFrame, listing: DataFrame, lines: DataFrame
) -> DataFrame:
    """Classify log file coverage as missing, blank or ok for each month that a valid request reads."""
    monthly_file_stats = (
        listing.join(count_by(lines, "file_name"), "file_name", "left")
        .groupBy(file_month())
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.isnull("n")).alias("n_blank_files"),
            F.sum("n").alias("n_lines"),
        )
    )
    input_months = explode_month_range(
        F.add_months("first_month", -1), F.add_months("last_month", 1)
    )
    coverage = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_lines") == 0, "blank")
        .otherwise("ok")
    )
    return (
        validated_requests.filter(F.isnull("problem"))
        .select("run_id", input_months.alias("file_month"))
        .join(monthly_file_stats, "file_month", "left")
        .fillna(0)
        .select(
            "run_id",
            "file_month",
            "n_files",
            "n_blank_files",
            "n_lines",
            coverage.alias("coverage"),
        )
    )
