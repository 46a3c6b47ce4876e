"""Tests for parsing log lines into fields. The malformed lines are synthetic."""

import random
import re
import time

from linktally.operators.parsing import with_fields
from tests.support import generate_corrupted_texts, log_line, rows, table

FIELDS = ("client", "date_text", "doi", "status", "referrer")
NO_FIELDS = (None,) * 5
DATE = "2013-03-05 10:00:00.000Z"


def parse_fields(spark, lines):
    parsed_df = with_fields(
        table(spark, enumerate(lines), "line_id BIGINT, raw_line STRING")
    )
    return [row[1:] for row in rows(parsed_df, "line_id", *FIELDS)]


def reference_parse_fields(line):
    match = re.fullmatch(" ".join(['([^"]{1,2}|[^"][^ ]*[^"]|"[^"]*")'] * 9), line)
    return (
        tuple(match[group].strip('"') for group in (1, 3, 7, 8, 9))
        if match
        else NO_FIELDS
    )


def test_parsing_strips_only_enclosing_quotes(spark):
    cases = {
        log_line(): ("240.0.0.1", DATE, "10.1/a", "200/OK", "http://www.site.test/"),
        log_line(doi='" A b "', status="", referrer=""): (
            "240.0.0.1",
            DATE,
            " A b ",
            "",
            "",
        ),
        log_line(doi='10.1/x"y', referrer=" x y "): (
            "240.0.0.1",
            DATE,
            '10.1/x"y',
            "200/OK",
            " x y ",
        ),
        log_line(doi=" $1\\n", referrer="-"): (
            "240.0.0.1",
            DATE,
            "$1\\n",
            "200/OK",
            "-",
        ),
        log_line(doi="10.1/a ", referrer="-"): (
            "240.0.0.1",
            DATE,
            "10.1/a ",
            "200/OK",
            "-",
        ),
        f'c p "{DATE}" 1 1 5ms 10.1/a 400 ""': ("c", DATE, "10.1/a", "400", ""),
        "a b c d e f g h i": ("a", "c", "g", "h", "i"),
    }
    assert parse_fields(spark, cases) == list(cases.values())


def test_malformed_lines_return_null_fields(spark):
    lines = [
        None,
        "",
        "a b c d e f g h",
        "a b c d e f g h i j",
        log_line(referrer='q"r'),
        log_line() + " ",
    ]
    assert parse_fields(spark, lines) == [NO_FIELDS] * len(lines)


def test_corrupted_lines_match_reference_parser(spark):
    valid_lines = [
        'c pp "d t" 1 1 5ms doi "2 k" "r"',
        'cc p "" 1 22 5ms d 200 "r r"',
        "a b c d e f g h i",
    ]
    lines = generate_corrupted_texts(
        [*valid_lines, '"" "p" dt 1 1 5 "" "" ""'],
        ["", " ", " ", '"', "x", "\t", "😀"],
        30_000,
        seed=1,
    )
    expected = [reference_parse_fields(line) for line in lines]
    assert 2_000 < expected.count(NO_FIELDS) < 18_000
    assert parse_fields(spark, lines) == expected


def test_long_fields_are_not_truncated(spark):
    long_text = "x y" * 200_000
    lines = [log_line(referrer=long_text), log_line(doi='"a b"', referrer=long_text)]
    assert [fields[4] for fields in parse_fields(spark, lines)] == [
        long_text,
        long_text,
    ]


def test_lines_with_many_spaces_and_quotes_match_reference_parser(spark):
    rng = random.Random(2)
    tokens = [
        "",
        "",
        "",
        "a",
        "ab",
        "abcde",
        'a"b',
        'ab"cd"ef',
        '"',
        '""',
        '"abcd',
        'abcd"',
        '"abcd"',
        f'"{" x" * 30}"',
    ]
    lines = [
        " ".join(rng.choices(tokens, range(len(tokens), 0, -1), k=rng.randint(9, 14)))
        for _ in range(50_000)
    ]
    expected = [reference_parse_fields(line) for line in lines]
    assert len(lines) - expected.count(NO_FIELDS) > 3_000
    assert parse_fields(spark, lines) == expected


def test_long_malformed_line_with_leading_spaces_avoids_catastrophic_backtracking(
    spark,
):
    malformed_suffixes = ["x" * 30_000 + '"', 'x"' * 15_000, '"' + "x y" * 10_000]
    parse_fields(spark, malformed_suffixes)
    start_time = time.monotonic()
    assert (
        parse_fields(spark, [" " * 22 + suffix for suffix in malformed_suffixes] * 50)
        == [NO_FIELDS] * 150
    )
    # Backtracking through every possible split of the leading spaces would take seconds per line.
    assert time.monotonic() - start_time < 10
