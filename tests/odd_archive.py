"""Build a small test archive of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import RULES, log_line, assign_line_ids, write_archive

EDGE_CASE_DOIS = [
    '""',
    '" "',
    "10.1/a",
    "10.1/A",
    "doi:10.1%2Fa",
    '" 10.1/a "',
    "10.1/a.",
    '"10.1/a), "',
    '10.1/x"y',
    "10.1/b\\c",
    '"10.1/t\tb"',
    "10.1/Ö",
    "10.1/ö",
    "10.1/😀",
    "10.1/～",
    "10.1.2/c",
    "10./d",
    "10.1",
    "12345",
    "[1,2]",
    "null",
    "10.2/" + "long" * 400,
]
EDGE_CASE_REFERRERS = [
    "",
    " \t",
    "-",
    "file:///x",
    "FILE:///x",
    "mailto:a@b.test",
    "http://10.0.0.1/",
    "http://[::1]:80/",
    "http://test/",
    "http://./",
    "http://.test/",
    "http://test./",
    "http://a..test/",
    "http://a.test../",
    "http://localhost/",
    "http://a.internal./",
    "HTTP://WWW.SITE.TEST",
    "http://www.site.test/",
    "http://site.co.xa/",
    "http://m.site.co.xa:8/",
    "http://malformed/",
    "http://malformed.test/",
    "http://bücher.test/",
    "http://a.b.qz/",
    "http://www.qz/",
    "http://x.port.xb/",
    "http://x.cloud.test/",
    "http://u:p@a_b.test/" + "x" * 40_000,
    "http://back\\slash.test/",
]
EDGE_CASE_STATUSES = [
    "200/OK",
    "200",
    "400/ERR",
    "400",
    "OK",
    "ok/cached",
    "",
    "/",
    "200 /OK",
]
EDGE_CASE_FILE_NAMES = [
    "access_log_201209_n1",
    "access.log.201210.n1",
    "access-log-201212-n5",
    "access_log_201301_n1",
    "access log 201302 n+1",
    "access_log_201412",
    "access_log_201501_n1",
    "access_log_201503_n1",
    "access_log_201504_n1",
    "access_log_201505_n1",
    "access_log_201208_n1",
    "access_log_201506_n1",
    "access_log_201313_n1",
    "ACCESS_LOG_201301_n1",
    "notes.txt",
]
MALFORMED_LINES = [
    None,
    None,
    "",
    "# log reopened",
    log_line()[:50],
    log_line() + log_line(),
    log_line().replace(" ", "\t"),
    log_line(when="2013-02-30 10:00:00"),
    log_line(when="", zone=""),
    "a b c d e f g h i",
]
_DAYS = [
    "2012-09-30",
    "2012-10-01",
    "2012-10-28",
    "2012-12-31",
    "2013-01-01",
    "2013-03-10",
    "2014-01-02",
    "2014-12-31",
    "2015-01-01",
    "2015-03-28",
    "2015-04-30",
    "2015-05-01",
    "1970-01-01",
    "2037-06-01",
]
_ZONES = [".000Z", ".5-0400", ".123+0530", ".000PDT", ".000cest", ".0Zjunk"]

_REQUESTS = [
    (
        1,
        "logs",
        "out",
        "2012-10",
        "2015-04",
        "day",
        "doiDomain,status,topDomains,domainList",
    ),
    (2, "logs", "out", "2013-1", "2013-01-31", None, "doi,doi, domain,Status,,ö"),
    (-3, "logs", "out", "2014-12", "2015-01", "year", "fullDomain,domainName"),
    (4, "logs", "out", "1999-01", "1999-02", "month", "domain"),
    (5, "logs", "out", "2013-01", "2013-01", "month", None),
    (6, "", None, "x", "y", "week", "status"),
    (7, "logs", "", "2013-01", "2013-02", "day", "status"),
    (8, "logs", "out", "2013-00", "2013-02", "day", "status"),
    (9, "logs", "out", "2013-01", "2013-012", "day", "status"),
    (10, "logs", "out", "2013-02", "2013-01", "day", "status"),
    (11, "logs", "out", "2013-01", "2013-02", "", "status"),
    (12, "logs", "out", "٢٠١٣-01", None, None, None),
    (13, "logs", "out", "1900-01", "2099-12", "year", "status"),
]


def _random_line(rng: random.Random) -> str:
    timestamp = datetime.fromisoformat(rng.choice(_DAYS)) + timedelta(
        seconds=900 * rng.randrange(96)
    )
    return log_line(
        timestamp,
        rng.choice(EDGE_CASE_DOIS),
        rng.choice(EDGE_CASE_REFERRERS),
        rng.choice(EDGE_CASE_STATUSES),
        rng.choice(["240.0.0.1", "240.0.0.2", "2001:db8::1", '""']),
        rng.choice(_ZONES),
    )


def _generate_burst(start: str, n_lines: int, **fields: str) -> list[str]:
    start_time = datetime.fromisoformat(start)
    return [
        log_line(start_time + timedelta(seconds=offset), **fields)
        for offset in range(n_lines)
    ]


def write_edge_case_archive(output_dir: Path) -> str:
    rng = random.Random(7)
    files = {
        name: [_random_line(rng) for _ in range(70)] + rng.sample(MALFORMED_LINES, 4)
        for name in EDGE_CASE_FILE_NAMES
    }
    files["access_log_201301_n1"] += _generate_burst(
        "2012-12-31 23:58:00", 230, client="240.6.6.6"
    )
    files["access_log_201301_n1"] += _generate_burst(
        "2013-01-09 08:00:00", 3, doi="10.1/a);", status="400/ERR"
    )
    files["access_log_201301_n1"] += _generate_burst(
        "2013-01-09 08:00:00", 2, doi="10.9/gone.", status="400"
    )
    files["access_log_201301_n1.bak"] = files["access_log_201301_n1"][:90]
    files["access_log_201501_n1"] += files["access_log_201301_n1"][:5] * 2

    resent_files = {
        "access_log_201301_n1.bak": [None],
        "access_log_201412": files["access_log_201412"][:30]
        + [_random_line(rng) for _ in range(10)],
        "access_log_201308_n1": [log_line("2013-08-08 08:08:08")],
        "readme": [log_line()],
    }
    manifest = [name for name in files if name != "access_log_201503_n1"] + [
        "access_log_201502_blank"
    ]
    return write_archive(
        output_dir,
        access_log=assign_line_ids(files, first_id=-5),
        resent_log=assign_line_ids(resent_files),
        log_files=[
            (name, datetime(2013 + index % 3, 12, 31, 23, 59))
            for index, name in enumerate(manifest)
        ],
        suffix_rules=enumerate(
            [*RULES, "test", "XA", " ", "...", "!", "lab.xd.", ".dot.xa"]
        ),
        suffix_rules_next=enumerate(["test", "site.test", "xa", "internal", "*.*.qz"]),
        run_options=_REQUESTS,
        robot_labels=[
            ("240.6.6.6", True, datetime(2015, 7, 1)),
            ("240.6.6.6", False, datetime(2015, 7, 1)),
            ("240.0.0.1", True, datetime(2015, 7, 1)),
            ("240.0.0.1", False, datetime(2015, 8, 31, 23, 59, 59)),
            ("240.0.0.1", None, datetime(2015, 9, 5)),
            ("240.0.0.2", False, datetime(2015, 9, 1)),
            ("2001:db8::1", True, None),
            (None, True, datetime(2015, 7, 1)),
            ("240.9.9.9", True, datetime(2015, 7, 1)),
        ],
    )
