"""Suffix set construction and host splitting."""

import random

import pytest

from linktally.operators.suffixes import SITE_COLUMNS, SuffixList
from linktally.plans.parsing import suffix_set
from tests.support import RULES, generate_corrupted_texts, rows, make_rules_df, table


def split_hosts(suffix_list, hosts):
    hosts_df = table(
        suffix_list.rules.sparkSession,
        [(host, "url") for host in hosts],
        "host STRING, ref_class STRING",
    )
    return suffix_list.split(hosts_df)


def split(suffix_list, hosts):
    return {
        row[0]: row[1:]
        for row in rows(
            split_hosts(suffix_list, hosts), "host", "subdomain", "domain_name", "etld"
        )
    }


def reference_split_host(host, known_suffixes):
    if set(host) == {"."}:
        return "", "malformed", ""
    labels = host.rstrip(".").split(".")
    if not labels[-1].strip("0123456789"):
        return "", "ip-address", ""
    etld = max(
        known_suffixes.intersection(candidate_suffixes(labels)), key=len, default=""
    )
    prefix = host[: -len(etld) - 1] if etld else host
    if host == etld or set(prefix) == {"."}:
        return "", "malformed", ""
    subdomain, _, domain_name = prefix.rstrip(".").rpartition(".")
    return subdomain, domain_name, etld


def candidate_suffixes(labels):
    return [".".join(labels[start:]) for start in range(len(labels))]


def test_suffix_set_from_text_file_includes_all_parent_suffixes(spark, tmp_path):
    path = tmp_path / "rules.txt"
    path.write_text(
        "// note\n\n!www.qz\n*.qz\na.skól.xb\nxb.\nxb\n...\n QY\n", encoding="utf-8"
    )
    assert rows(suffix_set(spark, str(tmp_path), str(path))) == [
        (" QY", 1, True),
        ("*.qz", 2, True),
        ("a.skól.xb", 3, True),
        ("qz", 1, False),
        ("skól.xb", 2, False),
        ("xb", 1, True),
    ]


def test_hosts_split_at_longest_matching_suffix(suffixes):
    expected = {
        "www.site.test": ("www", "site", "test"),
        "a.b.site.co.xa": ("a.b", "site", "co.xa"),
        "a.qz": ("", "a", "qz"),
        "x.port.xb": ("", "x", "port.xb"),
        "b.files.cloud.test": ("", "b", "files.cloud.test"),
        "localhost": ("", "localhost", ""),
        "a.internal.": ("a", "internal", ""),
        "a.1x": ("a", "1x", ""),
        "[::1]": ("", "[::1]", ""),
        "site.test.": ("", "site", "test"),
        "www..test": ("", "www", "test"),
        **dict.fromkeys(["test.", ".test"], ("", "", "test")),
        **dict.fromkeys(["", "10.1.2.3", "a.123."], ("", "ip-address", "")),
        **dict.fromkeys(
            ["test", "co.xa", "cloud.test", "..test", ".", "..."], ("", "malformed", "")
        ),
    }
    assert split(suffixes, expected) == expected


def test_splitting_corrupted_hosts_matches_reference_implementation(spark):
    rules = ["test", "co.xa", "a.skól.xb", ".xa", "a..xb", "1"]
    known_suffixes = {
        suffix for rule in rules for suffix in candidate_suffixes(rule.split("."))
    }
    base_hosts = [
        "www.a.test",
        "b.co.xa",
        "x.a.skól.xb",
        "c.a..xb",
        "xa",
        "1.2",
        "a",
        "",
    ]
    hosts = set(
        generate_corrupted_texts(
            base_hosts, ["", ".", ".", "..", "1", "٣", "😀", " "], 20_000, seed=14
        )
    )
    actual = split(SuffixList.of(make_rules_df(spark, rules)), hosts)
    assert actual == {
        host: reference_split_host(host, known_suffixes) for host in hosts
    }


def test_domains_always_contain_a_dot(suffixes):
    assert rows(
        split_hosts(suffixes, ["1.2.3.4", "a.internal", "www.site.test"]), *SITE_COLUMNS
    ) == [
        ("ip-address", "", "ip-address", "", "ip-address.", "ip-address."),
        ("web", "a", "internal", "", "internal.", "a.internal."),
        ("web", "www", "site", "test", "site.test", "www.site.test"),
    ]


def test_clip_unknown_reproduces_legacy_truncation(spark):
    legacy_suffixes = SuffixList.of(make_rules_df(spark, RULES), clip_unknown=True)
    expected = {
        "localhost": "localhos",
        "localhost.": "localhost",
        "a": "",
        "site.test": "site",
    }
    assert {
        host: domain_name
        for host, (_, domain_name, _) in split(legacy_suffixes, expected).items()
    } == expected


@pytest.mark.parametrize(
    ("depth", "max_broadcast_bytes"), [(1, 10**6), (4, 10**6), (7, 0), (12, 10**6)]
)
def test_longest_suffix_matches_linear_search_at_any_depth(
    spark, depth, max_broadcast_bytes
):
    rng = random.Random(depth)

    def generate_labels(max_labels):
        return [rng.choice("ab") for _ in range(rng.randint(1, max_labels))]

    rules = [generate_labels(depth) for _ in range(depth * 3)]
    known_suffixes = {suffix for rule in rules for suffix in candidate_suffixes(rule)}
    hosts = [
        ["site", *labels]
        for labels in rules + [generate_labels(depth + 2) for _ in range(300)]
    ]
    suffix_list = SuffixList.of(
        make_rules_df(spark, map(".".join, rules)),
        max_broadcast_bytes=max_broadcast_bytes,
    )

    assert suffix_list.is_small == bool(max_broadcast_bytes)
    actual = {
        host: etld
        for host, (_, _, etld) in split(suffix_list, map(".".join, hosts)).items()
    }
    assert actual == {
        ".".join(host): next(
            (suffix for suffix in candidate_suffixes(host) if suffix in known_suffixes),
            "",
        )
        for host in hosts
    }


def test_strict_domains_honour_wildcards_and_exceptions(spark):
    suffix_list = SuffixList.of(make_rules_df(spark, [*RULES, "gov.*.xc"]))
    expected = {
        "a.b.qz": "a.b.qz",
        "b.qz": None,
        "a.www.qz": "www.qz",
        "x.port.xb": "port.xb",
        "w.a.gov.any.xc": "a.gov.any.xc",
        "a.b.unknown": "b.unknown",
        "localhost": None,
    }
    strict_df = suffix_list.strict_domains(
        split_hosts(suffix_list, [*expected, "a..test", "a.test.", "1.2.3.4"])
    )
    assert dict(rows(strict_df, "host", "strict_domain")) == expected
