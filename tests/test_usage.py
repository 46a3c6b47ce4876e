"""Boundary cases for visit sessionization, robot detection and traffic spike detection."""

import random
from datetime import date, datetime, timedelta

import pytest

from linktally.operators import clients, doi_usage
from tests.support import YEAR_2013, log_line, make_referrals_df, rows


@pytest.mark.parametrize("max_sorted_requests", [0, 1, 100])
def test_visit_continues_when_gap_equals_session_timeout(suffixes, max_sorted_requests):
    start = datetime(2013, 1, 31, 23, 29, 59)

    def time_after(seconds):
        return start + timedelta(seconds=seconds)

    lines = [
        log_line(time_after(0), "10.1/a", "http://zebra.test/"),
        log_line(time_after(0), "10.1/b", "http://ant.test/"),
        log_line(time_after(3600), "10.1/a"),
        log_line(time_after(1800), "10.1/a"),
        log_line(time_after(5401), "10.1/a", ""),
        log_line(time_after(4000), "10.1/a", client="240.0.0.2"),
    ]
    assert rows(
        clients.sessionize_visits(
            make_referrals_df(suffixes, lines), max_sorted_requests=max_sorted_requests
        )
    ) == [
        ("240.0.0.1", time_after(0), time_after(3600), 4, 2, "zebra.test"),
        ("240.0.0.1", time_after(5401), time_after(5401), 1, 1, "no-reffer."),
        ("240.0.0.2", time_after(4000), time_after(4000), 1, 1, "site.test"),
    ]


def test_sessionization_with_skewed_clients_matches_sequential_scan(suffixes):
    rng = random.Random(11)
    start = datetime(2013, 3, 1)
    requests = [
        (
            rng.choice(["busy", f"240.0.0.{rng.randrange(20)}"]),
            start
            + timedelta(
                seconds=rng.choice([0, 600 * rng.randrange(900)]) + rng.randrange(2)
            ),
            f"10.1/{rng.randrange(6)}",
            f"s{rng.randrange(9)}.test",
        )
        for _ in range(2_000)
    ]
    visits = []
    for request in sorted(requests, key=lambda request: request[:2]):
        if (
            not visits
            or visits[-1][-1][0] != request[0]
            or request[1] - visits[-1][-1][1] > timedelta(seconds=1800)
        ):
            visits.append([])
        visits[-1].append(request)
    expected = [
        (
            *visit[0][:2],
            visit[-1][1],
            len(visit),
            len({doi for _, _, doi, _ in visit}),
            visit[0][3],
        )
        for visit in visits
    ]

    lines = [
        log_line(event_time, doi, f"http://{site}/", client=client)
        for client, event_time, doi, site in requests
    ]
    assert (
        rows(
            clients.sessionize_visits(
                make_referrals_df(suffixes, lines), max_sorted_requests=500
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_client_is_flagged_as_robot_only_on_days_it_exceeds_rate_threshold(
    suffixes, max_broadcast_bytes
):
    lines = [log_line("2013-03-05 10:00:59", client="robot")] * 21
    lines += [
        log_line("2013-03-05 23:59:59", client="robot"),
        log_line("2013-03-06 00:00:00", client="robot"),
    ]
    lines += [
        log_line("2013-03-05 10:00:59", client="reader"),
        log_line("2013-03-05 10:01:00", client="reader"),
    ] * 20
    referrals_df = make_referrals_df(suffixes, lines)
    robot_days_df = clients.find_robot_days(referrals_df)
    assert rows(robot_days_df) == [("robot", date(2013, 3, 5), 21)]
    assert rows(
        clients.count_with_robot_split(
            referrals_df, robot_days_df, max_broadcast_bytes
        ),
        "n_human",
        "n_robot",
    ) == [(41, 22)]


def test_spike_requires_twenty_requests_ten_times_the_mean_and_full_lookback_window(
    suffixes,
):
    def make_lines(doi, day, count):
        return [log_line(f"2013-{day} 10:00:00", doi)] * count

    lines = (
        make_lines("too-early", "01-28", 50)
        + make_lines("first-day", "01-29", 20)
        + make_lines("too-few", "03-01", 19)
    )
    lines += make_lines("just", "01-31", 19) + make_lines("just", "03-01", 20)
    lines += make_lines("not-quite", "02-01", 1) + make_lines("not-quite", "03-01", 20)
    for doi in ("just", "not-quite"):
        lines += [
            line for day in range(1, 29) for line in make_lines(doi, f"02-{day}", 2)
        ]
    spikes_df = doi_usage.detect_traffic_spikes(
        make_referrals_df(suffixes, lines), YEAR_2013
    )
    assert rows(spikes_df, "doi", "n", "n_before") == [
        ("first-day", 20, 0),
        ("just", 20, 56),
    ]
