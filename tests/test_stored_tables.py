"""Tables updated in place: reruns, idempotency and recovery from failures before a commit."""

from dataclasses import replace
from datetime import date

import pytest

from linktally import MonthRange
from linktally.jobs.host_lookup import HostLookup
from linktally.jobs.incremental_load import IncrementalCounts
from linktally.jobs.line_tables import quarantine, store_resolutions
from linktally.jobs.resent_files import CorrectableCounts, compare_counts
from linktally.jobs.suffix_restatement import (
    TotalsChangedError,
    check_equal_totals,
    restate,
)
from linktally.operators.counts import summarize_occurrences
from linktally.operators.parsing import parse_lines, filter_rejected, resolutions
from linktally.operators.suffixes import HOST_KEY, SuffixList
from linktally.session import settings
from linktally.sinks.filesystem import Folder
from linktally.sinks.snapshot_table import (
    MERGED_AT_ONCE,
    SnapshotTable,
    list_superseded_folders,
)
from tests.support import (
    YEAR_2013,
    get_file_mtimes,
    make_lines_df,
    log_line,
    get_query_plan,
    power_cut_before_commit,
    make_referrals_df,
    make_resolutions_df,
    rows,
    make_rules_df,
)

JANUARY, FEBRUARY, MARCH = (date(2013, month, 1) for month in (1, 2, 3))
COUNT_SCHEMA = "period_start DATE, n BIGINT"


def make_site_log_line(month, site="site"):
    return log_line(f"{month} 10:00:00", referrer=f"http://{site}.test/")


def open_counts_table(spark, path):
    return SnapshotTable(spark, str(path), COUNT_SCHEMA, "period_start")


def counts(spark, *records):
    return spark.createDataFrame(list(records), COUNT_SCHEMA)


def test_upsert_preserves_existing_files_and_reads_one_row_per_key(spark, tmp_path):
    table = open_counts_table(spark, tmp_path)
    assert rows(table.read()) == []
    table.append(counts(spark, (JANUARY, 1), (FEBRUARY, 2)), step=1)
    original_df = table.read()
    original_mtimes = get_file_mtimes(tmp_path)

    table.upsert(counts(spark, (FEBRUARY, 5), (MARCH, 3)), {"n": "sum"}, step=2)

    reopened = open_counts_table(spark, tmp_path)
    assert (rows(reopened.read()), reopened.notes) == (
        [(JANUARY, 1), (FEBRUARY, 7), (MARCH, 3)],
        {"step": 2},
    )
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert rows(original_df) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert list_superseded_folders(spark, str(tmp_path)) == []


def test_single_late_line_writes_single_row(spark, suffixes, tmp_path):
    early_file = "access_log_201301_n1"
    late_file = "access_log_201302_n1"
    lines_df = make_lines_df(
        spark,
        {
            early_file: [make_site_log_line(JANUARY, f"s{n}") for n in range(500)],
            late_file: [make_site_log_line(JANUARY, "s7")],
        },
    )
    job = IncrementalCounts(spark, str(tmp_path), YEAR_2013, suffixes)
    job.load(lines_df, [early_file], 1)
    existing_files = set(tmp_path.rglob("*.parquet"))
    job.load(lines_df, [late_file], 2)
    (new_file,) = set(tmp_path.rglob("*.parquet")) - existing_files
    assert rows(spark.read.parquet(str(new_file)), "domain", "n") == [("s7.test", 1)]
    assert rows(job.table.read().groupBy("n", "first_round", "last_round").count()) == [
        (1, 1, 1, 499),
        (2, 1, 2, 1),
    ]


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    def make_keys_df(count):
        return spark.range(count, numPartitions=1).selectExpr(
            f"DATE '{JANUARY}' day", "md5(string(id)) key", "1 n"
        )

    table = SnapshotTable(spark, str(tmp_path), "day DATE, key STRING, n BIGINT", "day")
    table.upsert(make_keys_df(5_000), {"n": "sum"})
    base_files = table.read().inputFiles()
    for _ in range(MERGED_AT_ONCE):
        table.upsert(make_keys_df(1), {"n": "sum"})
    (compacted_file,) = set(table.read().inputFiles()) - set(base_files)
    assert rows(spark.read.parquet(compacted_file), "n") == [(MERGED_AT_ONCE,)]
    assert rows(table.read().groupBy("n").count()) == [
        (1, 4_999),
        (MERGED_AT_ONCE + 1, 1),
    ]


def test_finds_latest_commit_for_any_history_length(spark, tmp_path):
    for step in range(1, 19):
        open_counts_table(spark, tmp_path).note(step=step)
        assert open_counts_table(spark, tmp_path).notes == {"step": step}


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = open_counts_table(spark, tmp_path)
    stale_writer = open_counts_table(spark, tmp_path)
    writer.append(counts(spark, (JANUARY, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(counts(spark, (JANUARY, 2)))
    assert rows(open_counts_table(spark, tmp_path).read()) == [(JANUARY, 1)]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    open_counts_table(spark, tmp_path).append(counts(spark, (JANUARY, 1)))
    previous_run_mtimes = get_file_mtimes(tmp_path)
    table = SnapshotTable(
        spark, str(tmp_path), COUNT_SCHEMA, "period_start", kept_versions=1
    )
    table.append(counts(spark, (FEBRUARY, 9)))
    for n in (2, 3, 4, 5):
        previous_df = table.read()
        table.replace(["201301"], counts(spark, (JANUARY, n)))

    assert rows(table.read()) == [(JANUARY, 5), (FEBRUARY, 9)]
    assert rows(previous_df) == [(JANUARY, 4), (FEBRUARY, 9)]
    assert rows(
        spark.read.parquet(*list_superseded_folders(spark, str(tmp_path))), "n"
    ) == [(1,), (4,)]
    assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard("_commits")


def test_read_around_prunes_month_partitions_and_filters_sparse_days_by_key(
    spark, tmp_path
):
    table = open_counts_table(spark, tmp_path)
    table.append(
        counts(
            spark,
            *(
                (day, n)
                for day in (JANUARY, date(2013, 1, 2), FEBRUARY)
                for n in (1, 2)
            ),
        )
    )
    pruned_df = table.read_around(counts(spark, (JANUARY, 1), (MARCH, 0)), ["n"])
    assert (rows(pruned_df), pruned_df.inputFiles()) == (
        [(JANUARY, 1)],
        table.read(["201301"]).inputFiles(),
    )
    assert rows(table.read_around(counts(spark), ["n"])) == []

    skewed_batch_df = counts(spark, (JANUARY, 1), *[(FEBRUARY, 1)] * 10)
    pruned_df = table.read_around(skewed_batch_df, ["n"], max_broadcast_bytes=100)
    assert rows(pruned_df) == [(JANUARY, 1), (FEBRUARY, 1), (FEBRUARY, 2)]


def test_month_with_sparse_and_dense_days_is_scanned_once(spark, tmp_path):
    sparse_day, dense_day, unaffected_day = (date(2013, 1, day) for day in (1, 3, 2))
    table = open_counts_table(spark, tmp_path)
    table.append(
        counts(
            spark,
            *(
                (day, n)
                for day in (sparse_day, dense_day, unaffected_day)
                for n in (None, 1, 2)
            ),
        )
    )
    batch_df = counts(
        spark,
        (sparse_day, 1),
        (sparse_day, 1),
        (sparse_day, None),
        *[(dense_day, 2)] * 10,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned_df = table.read_around(batch_df, ["n"], max_broadcast_bytes=200)
        assert (
            get_query_plan(pruned_df).count("FileScan"),
            get_query_plan(pruned_df).count("BroadcastHashJoin"),
        ) == (1, 1)
    assert rows(pruned_df) == [
        (sparse_day, 1),
        (dense_day, None),
        (dense_day, 1),
        (dense_day, 2),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    table = open_counts_table(spark, tmp_path)
    for n in (1, 2, 2):
        table.append(counts(spark, (JANUARY, n)), step=n)
    table.compact()
    assert (rows(table.read()), table.notes) == (
        [(JANUARY, 1), (JANUARY, 2), (JANUARY, 2)],
        {"step": 2},
    )
    assert len(table.read().inputFiles()) == 1


def test_store_resolutions_rerun_overwrites_exactly_the_months_in_range(
    spark, suffixes, tmp_path
):
    first_run_df = make_resolutions_df(
        spark,
        [
            make_site_log_line(JANUARY),
            make_site_log_line(FEBRUARY),
            make_site_log_line(MARCH),
        ],
    )
    store_resolutions(first_run_df, suffixes, YEAR_2013, str(tmp_path))
    rerun_df = make_resolutions_df(spark, [make_site_log_line(FEBRUARY, "other")])
    stored_df = store_resolutions(
        rerun_df, suffixes, MonthRange.parse("2013-02", "2013-03"), str(tmp_path)
    )
    assert rows(stored_df, "event_date", "domain") == [
        (JANUARY, "site.test"),
        (FEBRUARY, "other.test"),
    ]
    with pytest.raises(ValueError, match="built with clip_unknown False"):
        store_resolutions(
            rerun_df, replace(suffixes, clip_unknown=True), YEAR_2013, str(tmp_path)
        )


@pytest.mark.parametrize("job", [IncrementalCounts, CorrectableCounts])
def test_stored_counts_reject_changed_suffix_rules_but_accept_reordered_rules(
    spark, tmp_path, job
):
    def make_job(*rules):
        return job(
            spark, str(tmp_path), YEAR_2013, SuffixList.of(make_rules_df(spark, rules))
        )

    make_job("test", "co.xa").table.note()
    make_job("// newer", "co.xa", "test", "test")
    with pytest.raises(ValueError, match="built with suffix_list"):
        make_job("test", "co.xa", "site.test")


def test_quarantine_stores_each_rejected_line_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [None, "junk", "junk", log_line(), log_line(when="never")]
    path = str(tmp_path / "quarantine")
    quarantine(
        filter_rejected(parse_lines(make_lines_df(spark, {"f": lines[:2]}))), path
    )
    stored_df = quarantine(
        filter_rejected(parse_lines(make_lines_df(spark, {"f": lines}))), path
    )
    assert rows(stored_df, "line_id", "reason", "raw_line") == [
        (1, "no_match", None),
        (2, "no_match", "junk"),
        (3, "no_match", "junk"),
        (5, "bad_date", lines[4]),
    ]


def test_each_file_is_counted_once_despite_reruns_and_failures(
    spark, suffixes, tmp_path
):
    early_file = "access_log_201301_n1"
    late_file = "access_log_201302_n1"
    lines_df = make_lines_df(
        spark,
        {
            early_file: [make_site_log_line(JANUARY)] * 2,
            late_file: [make_site_log_line(JANUARY), make_site_log_line(FEBRUARY)],
        },
    )

    def make_job():
        return IncrementalCounts(spark, str(tmp_path), YEAR_2013, suffixes)

    make_job().load(lines_df, [early_file], 1)
    with power_cut_before_commit(1):
        make_job().load(lines_df, [early_file, late_file], 2)
    assert make_job().loaded_files() == {early_file}
    make_job().load(lines_df, [early_file, late_file], 2)

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    make_job().load(lines_df, [early_file, late_file], 3)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
    assert rows(make_job().table.read().drop("doi", "domain")) == [
        (JANUARY, 3, 1, 2),
        (FEBRUARY, 1, 2, 2),
    ]

    with pytest.raises(
        ValueError, match="months 2013-01 to 2013-12, not 2012-01 to 2013-12"
    ):
        IncrementalCounts(
            spark, str(tmp_path), MonthRange.parse("2012-01", "2013-12"), suffixes
        )


def test_resent_files_replace_their_earlier_versions(spark, suffixes, tmp_path):
    job = CorrectableCounts(spark, str(tmp_path), YEAR_2013, suffixes)
    original_files = {
        "access_log_201301_n1": [
            make_site_log_line(JANUARY),
            make_site_log_line(FEBRUARY),
        ],
        "access_log_201302_n1": [
            make_site_log_line(JANUARY),
            make_site_log_line(FEBRUARY),
        ],
        "access_log_201303_n1": [make_site_log_line(MARCH)],
    }
    resent_files = {
        "access_log_201302_n1": [
            make_site_log_line(JANUARY),
            make_site_log_line(FEBRUARY, "new"),
        ],
        "access_log_201303_n1": [None],
    }
    job.deliver(make_lines_df(spark, original_files))
    original_counts_df = job.counts()
    january_files = job.table.read(["201301"]).inputFiles()
    job.deliver(make_lines_df(spark, resent_files))

    assert rows(compare_counts(original_counts_df, job.counts())) == [
        ("new.test", FEBRUARY, 0, 1, "insert"),
        ("site.test", JANUARY, 2, 2, "keep"),
        ("site.test", FEBRUARY, 2, 1, "update"),
        ("site.test", MARCH, 1, 0, "delete"),
    ]
    assert job.table.read(["201301"]).inputFiles() == january_files

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    job.deliver(make_lines_df(spark, resent_files))
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun

    job.deliver(make_lines_df(spark, original_files))
    assert rows(job.counts()) == rows(original_counts_df)


def test_host_lookup_merge_is_idempotent(spark, suffixes, tmp_path):
    def merge_run(run_name, *lines):
        lookup = HostLookup(spark, str(tmp_path), suffixes)
        lookup.merge(
            summarize_occurrences(make_referrals_df(suffixes, list(lines)), *HOST_KEY),
            run_name,
        )
        return rows(lookup.table.read().drop("full_domain", "domain"))

    merge_run(
        "first",
        make_site_log_line(FEBRUARY, "both"),
        make_site_log_line(FEBRUARY, "old"),
    )
    merged_rows = merge_run(
        "second", make_site_log_line(JANUARY, "both"), make_site_log_line(MARCH, "new")
    )
    assert merged_rows == [
        ("both", JANUARY, FEBRUARY, 2, "update"),
        ("new", MARCH, MARCH, 1, "insert"),
        ("old", FEBRUARY, FEBRUARY, 1, "keep"),
    ]
    assert (
        merge_run(
            "second",
            make_site_log_line(JANUARY, "both"),
            make_site_log_line(MARCH, "new"),
        )
        == merged_rows
    )


def test_restatement_writes_new_counts_and_returns_domain_changes(
    spark, suffixes, tmp_path
):
    lines = [
        make_site_log_line(JANUARY, site)
        for site in ("a.blog", "b.blog", "blog", "site")
    ]
    resolutions_df = resolutions(
        make_lines_df(spark, {"access_log_201301": lines}), YEAR_2013
    )
    new_suffixes = SuffixList.of(make_rules_df(spark, ["blog.test"]))

    changes_df = restate(
        resolutions_df, suffixes, new_suffixes, str(tmp_path / "restated")
    )

    new_domains = ["a.blog.test", "b.blog.test", "malformed."]
    assert rows(changes_df, "old_domain", "new_domain") == [
        ("blog.test", domain) for domain in new_domains
    ]
    restated_df = spark.read.parquet(str(tmp_path / "restated"))
    assert rows(restated_df, "domain", "n") == [
        (domain, 1) for domain in [*new_domains, "site.test"]
    ]
    with pytest.raises(TotalsChangedError, match="changed by -1"):
        check_equal_totals(counts(spark, (JANUARY, 5)), restated_df)
