"""Extract the host from a referrer.

Browsers send hosts and paths that strict URI parsers reject (underscores, spaces, pipes), so
Spark's `parse_url` would drop real traffic. These patterns follow the lenient rules of
`java.net.URL` instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktally.functions.reuse import built_once

# Referrer kinds. All except WEB also appear verbatim in reports as placeholders for the site name.
WEB = "web"
NO_REFERRER = "no-reffer"
LOCAL_FILE = "local-file"
MALFORMED = "malformed"
IP_ADDRESS = "ip-address"
KINDS = (WEB, NO_REFERRER, LOCAL_FILE, MALFORMED, IP_ADDRESS)

# Initial class of any referrer with a host, before the host itself is classified.
URL = "url"


def _ipv6_pattern() -> str:
    """Build a regex for an RFC 3986 IPv6 address: eight groups, or fewer with a single "::"."""
    group = "[0-9a-f]{1,4}"
    octet = r"(?:25[0-5]|2[0-4]\d|[01]?\d\d?)"
    last_32_bits = rf"(?:{group}:{group}|{octet}(?:\.{octet}){{3}})"
    suffixes = ["", group] + [
        f"(?:{group}:){{{count}}}{last_32_bits}" for count in range(6)
    ]
    compressed_forms = [
        (
            f"(?:(?:{group}:){{0,{6 - n_groups}}}{group})?::{suffix}"
            if n_groups < 7
            else f"::{suffix}"
        )
        for n_groups, suffix in enumerate(suffixes)
    ]
    return "|".join([f"(?:{group}:){{6}}{last_32_bits}", *compressed_forms])


_WHITESPACE = r"[\x00-\x20]*+"
_URL_PREFIX = rf"^{_WHITESPACE}(?i:url:)?"
_SCHEME = "(?i:https?|ftp|file|jrt):"
_USER = "(?:[^/?#@]*+@)?+"
_BRACKETED_HOST = rf"\[(?i:{_ipv6_pattern()})(?:%[^\]/?#@]+)?\]"
# Whitespace is part of the host unless it is at the end of the referrer.
_PLAIN_HOST = r"(?!\[)(?:[^/?#@:\x00-\x20]++|[\x00-\x20]++(?!\z))*+"
_PORT = r"(?::(?:-1|\d{0,9}))?"

_SIMPLE_URL = r"^https?://([^/?#@:\[]+)/"
_URL_WITH_HOST = rf"{_URL_PREFIX}{_SCHEME}//(?!//){_USER}({_PLAIN_HOST}|{_BRACKETED_HOST}){_PORT}(?:[/?#]|{_WHITESPACE}\z)"
_URL_WITHOUT_HOST = rf"{_URL_PREFIX}(?:(?i:mailto:){_WHITESPACE}[^#]|(?i:jar:)[^#]*!/|{_SCHEME}(?:(?!//)|////|//[^/?#@]*+@[^/?#@]*+@))"


def extract_simple_host(referrer: str) -> Column:
    """Extract the host from a simple HTTP(S) URL, the common case. Return an empty string otherwise."""
    return F.regexp_extract(referrer, _SIMPLE_URL, 1)


@built_once
def host(referrer: str, usual: str) -> Column:
    """Return the lowercase host, an empty string for a URL without one, or null for a non-URL.

    `usual` is the column produced by `extract_simple_host`.
    """
    text = F.col(referrer)
    return (
        F.when(F.col(usual) != "", F.lower(usual))
        .when((text == "") | text.startswith("file:"), None)
        .when(
            text.rlike(_URL_WITH_HOST),
            F.lower(F.regexp_extract(text, _URL_WITH_HOST, 1)),
        )
        .when(text.rlike(_URL_WITHOUT_HOST), "")
    )


@built_once
def referrer_class(referrer: str, its_host: str) -> Column:
    """Classify the referrer as a URL, blank, a local file or malformed, given its `host`."""
    text = F.col(referrer)
    return (
        F.when(F.isnotnull(its_host), URL)
        .when((text == "") | text.rlike(rf"^{_WHITESPACE}\z"), NO_REFERRER)
        .when(text.startswith("file:"), LOCAL_FILE)
        .otherwise(MALFORMED)
    )


def is_web(kind: str = "kind") -> Column:
    """Check whether a referral comes from a named site."""
    return F.col(kind) == WEB
