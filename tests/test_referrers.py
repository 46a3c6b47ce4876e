"""Tests for referrer classification and host extraction. All usernames and passwords are dummy values."""

import ipaddress
import itertools
import random
import re

from py4j.protocol import Py4JJavaError, get_return_value

from linktally.operators.parsing import with_hosts
from tests.support import generate_corrupted_texts, rows, table

BLANKS = "".join(map(chr, range(0x21)))


def classify(spark, referrers):
    result = with_hosts(
        table(spark, [(referrer,) for referrer in referrers], "referrer STRING")
    )
    return {
        referrer: (ref_class, host)
        for referrer, ref_class, host in rows(result, "referrer", "ref_class", "host")
    }


def reference_classify(referrer):
    if not referrer.strip(BLANKS):
        return "no-reffer", None
    if referrer.startswith("file:"):
        return "local-file", None
    host = reference_parse_host(
        referrer.strip(BLANKS).lower().removeprefix("url:").partition("#")[0]
    )
    return ("malformed", None) if host is None else ("url", host)


def reference_parse_host(url):
    scheme, colon, rest = url.partition(":")
    if (scheme == "mailto" and rest.strip(BLANKS)) or (
        scheme == "jar" and "!/" in rest
    ):
        return ""
    if not colon or scheme not in ("http", "https", "ftp", "file", "jrt"):
        return None
    authority = re.split("[/?]", rest[2:])[0]
    if not rest.startswith("//") or rest.startswith("////") or authority.count("@") > 1:
        return ""
    match = re.fullmatch(
        r"(\[(.*)\]|(?!\[)[^:]*)(:(-1|[0-9]{0,9}))?", authority.rpartition("@")[2]
    )
    return match[1] if match and (match[2] is None or is_ipv6(match[2])) else None


def is_ipv6(text):
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def test_classifies_non_url_referrers(spark):
    classes = {
        "no-reffer": ["", " \t "],
        "local-file": ["file:///x", "file://share.test/x"],
        "malformed": [
            "-",
            "www.a.test",
            "//a.test/x",
            "about:blank",
            "ws://a.test",
            "mailto: #x",
            "jar:x",
            " ",
        ]
        + [
            "http://a.test:abc/",
            "http://a.test:-5/",
            "http://a.test:1234567890/",
            "http://[::1/x",
            "http://[x]/",
        ],
    }
    expected = {
        referrer: (ref_class, None)
        for ref_class, referrers in classes.items()
        for referrer in referrers
    }
    assert classify(spark, expected) == expected


def test_extracts_hosts_from_urls(spark):
    referrers_by_host = {
        "a.test": [
            "http://a.test/",
            "HTTP://A.Test",
            " url:https://a.test?q=1 ",
            "ftp://u:p@a.test:/x",
        ]
        + [
            "http://a.test:-1/a|b c",
            "http://a.test:80 ",
            " file://a.test/x",
            "http://a.test/@b",
            "http://a.test#@b",
        ],
        "a_b.bücher.test": ["http://A_b.BÜCHER.test/"],
        "a.test.": ["http://a.test.:80/"],
        "a b ": ["http://a b /", "http://a b #"],
        "[2001:db8::a]": ["http://[2001:DB8::A]:8080/x"],
        "http": ["http://http://a.test/"],
        "": [
            "http://",
            "http:",
            "http:a.test",
            "http:///x",
            "http://///x",
            "http://a@b@c.test:x/",
            "FILE:///x",
        ]
        + ["mailto:a@b.test", "jar:file:/a.jar!/b"],
    }
    expected = {
        referrer: ("url", host)
        for host, referrers in referrers_by_host.items()
        for referrer in referrers
    }
    assert classify(spark, expected) == expected


def test_corrupted_referrer_classification_matches_reference(spark):
    samples = [
        "http://a.test/",
        "https://u:p@A.test:80/x?y#z",
        "url:ftp://b",
        "mailto:a",
        "jar:a!/",
        "file:/x",
        " ",
    ]
    samples += ["http://[2001:db8::1]:8/", "jrt://m:-1"]
    referrers = set(
        generate_corrupted_texts(
            samples, ["", "//", *"/:@#?[]. \t1Ö😀\x85"], 40_000, seed=13
        )
    )
    assert classify(spark, referrers) == {
        referrer: reference_classify(referrer) for referrer in referrers
    }


def test_very_long_hosts_do_not_cause_stack_overflow(spark):
    host = "a b." * 50_000 + "test"
    assert classify(spark, [f"http://{host}"]) == {f"http://{host}": ("url", host)}


def test_host_extraction_matches_java_net_url(spark, monkeypatch):
    # Bypass PySpark's slow Java exception conversion, since hundreds of exceptions are expected here.
    monkeypatch.setattr("py4j.java_gateway.get_return_value", get_return_value)
    url_class = spark.sparkContext._jvm.java.net.URL

    def get_java_host(referrer):
        try:
            return url_class(referrer).getHost().lower()
        except Py4JJavaError:
            return None

    rng = random.Random(3)
    url_parts = [
        ["http:", "HTTPS:", " ftp:", "url:http:", "jrt:", "File:", "news:", ""],
        ["//", "//", "//", "", "/", "///", "////"],
        ["", "", "u@", "u:p@", "a@b@"],
        ["a.test", "A_b.test.", "", "1.2.3.4", "a b", "[::1]", "[::1", "a]"],
        ["", "", ":", ":80", ":-1", ":-2", ":x", ":8:9"],
        ["", "/", "/a@b:c", "?q:@", "#f/@", " "],
    ]
    referrers = [
        "".join(combination)
        for combination in rng.sample(list(itertools.product(*url_parts)), 700)
    ]
    for n_left, n_right, last_group in itertools.product(
        range(9), range(9), ["f", "1.2.3.4"]
    ):
        groups = ":".join(["a1"] * n_left), ":".join(
            [*["b"] * (n_right - 1), last_group] if n_right else []
        )
        referrers += [f"http://[{'::'.join(groups)}]/", f"http://[{':'.join(groups)}]/"]
    result = {
        referrer: host for referrer, (_, host) in classify(spark, referrers).items()
    }
    assert result == {referrer: get_java_host(referrer) for referrer in referrers}
