"""Streaming jobs: out-of-order arrival and recovery from mid-batch failures."""

import os
import random
import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linktally.operators import joins
from linktally.operators.suffixes import SuffixList
from linktally.plans import REPORTING_RANGE
from linktally.plans.sql import build_standalone_query, get_statement
from linktally.session import settings
from linktally.sinks import snapshot_table
from linktally.sinks.snapshot_table import SnapshotTable
from linktally.sources.archive import LINE_SCHEMA, Archive
from linktally.sources.arrivals import arriving_lines, arriving_log_files
from linktally.streaming.daily_close import DailyCloseStream
from linktally.streaming.line_feeds import (
    DistinctRequestStream,
    NewHostStream,
    ResolutionStream,
)
from linktally.streaming.robot_alerts import RobotAlerts
from linktally.streaming.running_counts import (
    DailyStatusCounts,
    MonthlyDoiDomainCounts,
    MonthlyTopDomains,
)
from tests.support import (
    assert_matches_sql,
    log_line,
    assign_line_ids,
    get_query_plan,
    plans_of_writes,
    power_cut_before_commit,
    rows,
    make_rules_df,
    run_sql,
    table,
    write_parquet,
    write_text_files,
)


class StreamHarness:
    """Feeds input files to a streaming job, restarting it from its persisted state for each run."""

    def __init__(self, spark, base_dir, job_class, **job_kwargs):
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.new_job = lambda: job_class(
            spark, str(base_dir / "job"), REPORTING_RANGE, **job_kwargs
        )
        self.deliveries = 0

    def put(self, records):
        self.deliveries += 1
        write_parquet(self.inbox / f"{self.deliveries}.parquet", records, LINE_SCHEMA)

    def drain(self, job=None):
        job = job or self.new_job()
        job.drain(arriving_lines(self.spark, str(self.inbox), files_per_batch=1))
        return job

    def deliver(self, *lines):
        self.put(
            assign_line_ids(
                {"access_log_201303_n1": list(lines)}, first_id=100 * self.deliveries
            )
        )
        return self.drain()

    def stop_after_storing(self):
        """Fail after a batch is written but before Spark commits it to the checkpoint, forcing a replay."""
        job = self.new_job()
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("stopped after storing")

        job.store = store_then_fail
        with pytest.raises(Exception, match="stopped after storing"):
            self.drain(job)


@pytest.fixture
def rough_ride(spark, odd_archive, tmp_path):
    """Stream the edge-case archive in random order, injecting failures during batch two and after batch three."""

    def run_with_failures(job_class, fail_at_commit=1, **job_kwargs):
        records = run_sql(
            odd_archive, "SELECT * FROM access_log ORDER BY line_id"
        ).fetchall()
        random.Random(8).shuffle(records)
        harness = StreamHarness(spark, tmp_path, job_class, **job_kwargs)
        harness.put(records[0::3])
        harness.drain()
        harness.put(records[1::3])
        with power_cut_before_commit(fail_at_commit):
            harness.drain()
        harness.drain()
        harness.put(records[2::3])
        harness.stop_after_storing()
        harness.put([])
        return harness.drain()

    return run_with_failures


@pytest.fixture(scope="module")
def odd_suffixes(spark, odd_archive):
    return Archive(spark, odd_archive).suffixes()


def test_resolutions_and_rejects_are_stored_exactly_once(
    rough_ride, odd_archive, odd_suffixes
):
    job = rough_ride(ResolutionStream, fail_at_commit=2, suffixes=odd_suffixes)
    assert_matches_sql(
        job.resolutions.read(), odd_archive, get_statement("resolution_table")
    )
    assert_matches_sql(
        job.quarantine.read(), odd_archive, get_statement("quarantine_bad_lines")
    )


def test_daily_status_counts(rough_ride, odd_archive):
    expected = (
        "SELECT event_date, status_class, count(*) AS n FROM referrals GROUP BY ALL"
    )
    assert_matches_sql(
        rough_ride(DailyStatusCounts).result(),
        odd_archive,
        build_standalone_query(expected),
    )


def test_small_state_store_uses_few_partitions_regardless_of_session_config(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        StreamHarness(spark, tmp_path, DailyStatusCounts).deliver(log_line())
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == 4


def test_monthly_doi_domain_counts(rough_ride, odd_archive, odd_suffixes):
    expected = """SELECT doi, domain, period_start, count(*) AS n, max(event_time) AS last_seen
                  FROM referrals GROUP BY ALL"""
    job = rough_ride(MonthlyDoiDomainCounts, suffixes=odd_suffixes)
    assert_matches_sql(job.result(), odd_archive, build_standalone_query(expected))


def test_monthly_top_domains(rough_ride, odd_archive, odd_suffixes):
    expected = """SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY n DESC, domain) AS place,
                         domain, n
                  FROM domain_by_month WHERE n > 3 QUALIFY place <= 4"""
    job = rough_ride(
        MonthlyTopDomains, fail_at_commit=2, suffixes=odd_suffixes, threshold=3, limit=4
    )
    assert_matches_sql(job.result(), odd_archive, build_standalone_query(expected))


def test_duplicate_lines_count_as_one_request(rough_ride, odd_archive):
    expected = """SELECT event_date, count(DISTINCT raw_line) AS n_requests, count(DISTINCT doi) AS n_dois
                  FROM referrals GROUP BY ALL"""
    assert_matches_sql(
        rough_ride(DistinctRequestStream).result(),
        odd_archive,
        build_standalone_query(expected),
    )


def test_writing_requests_uses_single_shuffle(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, DistinctRequestStream)
    original_write = DataFrameWriter.parquet
    shuffle_counts = []
    harness.deliver(log_line(doi="10.1/a"))

    def spy_write(writer, *args, **kwargs):
        shuffle_counts.append(
            len(re.findall(r"\bExchange ", get_query_plan(writer._df)))
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    job = harness.deliver(
        *(log_line(doi=f"10.1/{doi_suffix}") for doi_suffix in "abbc")
    )
    assert (rows(job.result()), shuffle_counts) == ([(date(2013, 3, 5), 3, 3)], [1])


def test_batch_reads_each_stored_request_once(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, DistinctRequestStream)
    original_scan = SnapshotTable._scan
    rows_read = spark.sparkContext.accumulator(0)
    harness.deliver(log_line(doi="10.1/a"), log_line(doi="10.1/b"))

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        SnapshotTable,
        "_scan",
        lambda *args: original_scan(*args).filter(count_row("doi")),
    )
    harness.deliver(log_line(doi="10.1/b"), log_line(doi="10.1/c"))
    assert rows_read.value == 2


def test_requests_are_deduplicated_by_raw_line_regardless_of_line_id(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DistinctRequestStream)
    for lines in (
        [None, ""],
        [log_line(), None, log_line()],
        [],
        [log_line(), log_line(referrer=""), ""],
    ):
        harness.put([(7, "access_log_201303", line) for line in lines])
    assert rows(harness.drain().result()) == [(date(2013, 3, 5), 2, 1)]


def test_requests_with_hot_keys_are_deduplicated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
    harness = StreamHarness(spark, tmp_path, DistinctRequestStream)
    for doi_suffixes in ("aaaaab", "aaaaabcccccdd"):
        job = harness.deliver(
            *(log_line(doi=f"10.1/{doi_suffix}") for doi_suffix in doi_suffixes)
        )
    assert rows(job.result()) == [(date(2013, 3, 5), 4, 4)]


def test_each_host_is_emitted_once(rough_ride, odd_archive, odd_suffixes):
    expected = "SELECT DISTINCT full_domain, domain, domain_name FROM web_referrals"
    job = rough_ride(NewHostStream, suffixes=odd_suffixes)
    assert_matches_sql(
        job.result().drop("line_id"), odd_archive, build_standalone_query(expected)
    )


def test_host_is_emitted_with_line_id_from_its_first_batch(spark, suffixes, tmp_path):
    harness = StreamHarness(spark, tmp_path, NewHostStream, suffixes=suffixes)
    harness.put([(9, "access_log_201303", log_line())])
    harness.drain()
    harness.put([(1, "access_log_201303", log_line(referrer="HTTP://WWW.SITE.TEST"))])
    assert rows(harness.drain().result()) == [("www.site.test", "site.test", "site", 9)]


def test_alert_windows_span_hour_and_year_boundaries(rough_ride, odd_archive):
    expected = """SELECT client, date_trunc('minute', event_time) - to_minutes(back) AS window_start, count(*) AS n,
                         count(*) FILTER (status_class = '400') AS n_not_found
                  FROM (SELECT *, unnest(range(5)) AS back FROM referrals) GROUP BY ALL HAVING n > 1"""
    job = rough_ride(RobotAlerts, fail_at_commit=2, threshold=1)
    assert_matches_sql(job.result(), odd_archive, build_standalone_query(expected))


def test_alerts_do_not_reread_counts_written_by_current_batch(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, RobotAlerts, threshold=1)
    original_scan = SnapshotTable._scan
    scanned_folders = []

    def spy_scan(self, folders):
        scanned_folders.extend(folders)
        return original_scan(self, folders)

    monkeypatch.setattr(SnapshotTable, "_scan", spy_scan)
    harness.deliver(log_line())
    assert scanned_folders == []
    job = harness.deliver(log_line())
    assert len(scanned_folders) == 1
    assert rows(job.result(), "n") == [(2,)] * 5


def test_alerts_ignore_null_clients_and_replayed_or_empty_batches(spark, tmp_path):
    job = RobotAlerts(
        spark, str(tmp_path), REPORTING_RANGE, window_minutes=2, threshold=2
    )
    first_batch = [(None, 60, False)] * 3 + [("", 60, None)] * 2
    second_batch = [(None, 60, False), ("", 59, True), ("", None, True)]
    for batch_id, records in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (2, []),
    ]:
        job.store(
            table(spark, records, "client STRING, minute BIGINT, missing BOOLEAN"),
            batch_id,
        )
    assert rows(job.result()) == [("", datetime(1970, 1, 1, 0, 59), 3, 1)]


def test_published_and_late_counts_sum_to_daily_totals(rough_ride, odd_archive):
    job = rough_ride(DailyCloseStream, fail_at_commit=2)
    job.close_all()
    expected = "SELECT event_date, count(*) AS n FROM referrals GROUP BY ALL"
    assert_matches_sql(
        job.result().select("event_date", "n"),
        odd_archive,
        build_standalone_query(expected),
    )


def test_day_closes_after_31_days_and_published_count_is_immutable(spark, tmp_path):
    def make_line(month, day):
        return log_line(f"2013-{month}-{day} 12:00:00")

    harness = StreamHarness(spark, tmp_path, DailyCloseStream)
    assert (
        rows(
            harness.deliver(
                make_line(3, 1), make_line(3, 2), make_line(4, 1)
            ).published.read()
        )
        == []
    )

    with power_cut_before_commit(2):
        harness.deliver(make_line(3, 1), make_line(4, 2))
    assert rows(harness.drain().published.read()) == [(date(2013, 3, 1), 2)]

    harness.deliver(make_line(2, 1), make_line(3, 1), make_line(3, 2)).close_all()
    job = harness.deliver(make_line(4, 2))
    job.close_all()
    assert rows(job.result()) == [
        (date(2013, 2, 1), 0, 1, 1),
        (date(2013, 3, 1), 2, 1, 3),
        (date(2013, 3, 2), 2, 0, 2),
        (date(2013, 4, 1), 1, 0, 1),
        (date(2013, 4, 2), 1, 1, 2),
    ]


@pytest.mark.parametrize(
    "job_class", [partial(MonthlyTopDomains, threshold=0), MonthlyDoiDomainCounts]
)
def test_batch_recomputed_after_cache_loss_is_counted_once(
    spark, suffixes, tmp_path, monkeypatch, job_class
):
    monkeypatch.setattr(type(suffixes.rules), "persist", lambda df: df)
    harness = StreamHarness(spark, tmp_path, job_class, suffixes=suffixes)
    harness.deliver(log_line())
    harness.deliver(log_line(), log_line())
    assert rows(harness.deliver(log_line()).result(), "domain", "n") == [
        ("site.test", 4)
    ]


def test_running_stream_compacts_its_output(spark, suffixes, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshot_table, "MERGED_AT_ONCE", 3)
    harness = StreamHarness(spark, tmp_path, MonthlyDoiDomainCounts, suffixes=suffixes)
    for line_id in range(6):
        harness.put([(line_id, "access_log_201303", log_line())])
    counts_df = harness.drain().result()
    assert (rows(counts_df, "n"), len(counts_df.inputFiles())) == ([(6,)], 2)


@pytest.mark.parametrize(
    ("job_class", "stored_rows"), [(DistinctRequestStream, 1), (RobotAlerts, 2)]
)
def test_small_late_batch_shuffles_only_stored_rows_with_matching_keys(
    spark, tmp_path, monkeypatch, job_class, stored_rows
):
    lines = [
        log_line("2013-03-05 10:30:00", client=f"240.0.0.{client}")
        for client in range(200)
    ]
    harness = StreamHarness(spark, tmp_path, job_class)
    original_read_around = SnapshotTable.read_around
    read_stats = []
    harness.deliver(*lines)

    def spy_read_around(*args):
        stored_df = original_read_around(*args)
        plan_above_scan = get_query_plan(stored_df).partition("FileScan")[0]
        read_stats.append((stored_df.count(), "Exchange" in plan_above_scan))
        return stored_df

    monkeypatch.setattr(SnapshotTable, "read_around", spy_read_around)
    harness.deliver(lines[7])
    assert read_stats == [(stored_rows, False)]


def test_stream_rejects_restart_with_changed_settings(spark, suffixes, tmp_path):
    make_top_domains_job = partial(
        MonthlyTopDomains, spark, f"{tmp_path}/top", REPORTING_RANGE, suffixes=suffixes
    )
    make_alerts_job = partial(RobotAlerts, spark, f"{tmp_path}/alerts", REPORTING_RANGE)
    make_top_domains_job().counts.note()
    make_alerts_job().minutes.note()
    for make_job, overrides, setting_name in [
        (
            make_top_domains_job,
            {"suffixes": SuffixList.of(make_rules_df(spark, ["site.test"]))},
            "suffix_list",
        ),
        (make_top_domains_job, {"threshold": 5}, "threshold"),
        (make_top_domains_job, {"limit": 5}, "limit"),
        (make_alerts_job, {"window_minutes": 9}, "window_minutes"),
    ]:
        with pytest.raises(ValueError, match=f"built with {setting_name}"):
            make_job(**overrides)


def test_job_with_lost_checkpoint_fails_instead_of_skipping_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DailyCloseStream)
    harness.deliver(log_line())
    job = harness.deliver(log_line())
    job.folder = str(tmp_path / "without progress")
    with pytest.raises(Exception, match="progress has been lost"):
        harness.drain(job)


def test_text_source_includes_old_files_and_files_in_log_folders(spark, tmp_path):
    def run_job():
        job = DailyStatusCounts(spark, str(tmp_path / "job"), REPORTING_RANGE)
        job.drain(arriving_log_files(spark, str(tmp_path / "logs")))
        return rows(job.result())

    write_text_files(
        tmp_path / "logs",
        {"access_log_201303_n1": [log_line()], "notes.txt": [log_line()]},
    )
    assert run_job() == [(date(2013, 3, 5), "200", 1)]
    write_text_files(tmp_path / "logs", {"access_log_201303_n2": [log_line()]})
    os.utime(tmp_path / "logs/access_log_201303_n2", (1_400_000_000, 1_400_000_000))
    assert run_job() == [(date(2013, 3, 5), "200", 2)]
    write_text_files(tmp_path / "logs/access_log_201303_n3", {"a.txt": [log_line()]})
    assert run_job() == [(date(2013, 3, 5), "200", 3)]


def test_files_are_counted_once_when_names_contain_glob_characters(spark, tmp_path):
    log_dir = write_text_files(
        tmp_path / "logs",
        {
            f"access_log_201303{name_suffix}": [log_line()]
            for name_suffix in ("", "[1]", "*")
        },
    )
    job = DailyStatusCounts(spark, str(tmp_path / "job"), REPORTING_RANGE)
    job.drain(arriving_log_files(spark, log_dir))
    assert rows(job.result()) == [(date(2013, 3, 5), "200", 3)]
