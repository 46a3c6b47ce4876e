"""Host name parsing: www.example.co.uk has subdomain www, domain name example and public suffix (eTLD) co.uk."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktally.functions.referrers import IP_ADDRESS, MALFORMED, WEB, is_web
from linktally.functions.reuse import built_once


def labels(name: Column | str) -> Column:
    """Split a host name into an array of its dot-separated labels."""
    return F.split(name, r"\.")


def last_labels(name: str, count: Column) -> Column:
    """Return the last `count` labels of a host name, or the whole name if it has fewer."""
    return F.call_function("substring_index", F.col(name), F.lit("."), -count)


@built_once
def without_final_dots(name: str) -> Column:
    """Strip trailing dots from a host name."""
    name_col = F.col(name)
    # Trimming by a set of characters is slow, and few names need it.
    return F.when(name_col.endswith("."), F.rtrim(name_col, F.lit("."))).otherwise(
        name_col
    )


@built_once
def before_suffix(host: str, etld: str, clip_unknown: bool) -> Column:
    """Strip the suffix and its leading dot. With `clip_unknown`, an empty suffix still strips one character."""
    strip_length = F.when(F.col(etld) == "", int(clip_unknown)).otherwise(
        F.length(etld) + 1
    )
    return F.left(host, F.length(host) - strip_length)


@built_once
def host_kind(host: str, etld: str, rest: str) -> Column:
    """Classify a host as a named site, an IP address or malformed. `rest` is the `before_suffix` column."""
    host_col = F.col(host)
    last_label = _last_label(host)
    # Digits sort before letters, so the comparison short-circuits the regex for nearly all hosts.
    is_ip_address = (host_col == "") | (
        (last_label < "a") & last_label.rlike(r"^[0-9]+\z")
    )
    is_malformed = (host_col == F.col(etld)) | _is_only_dots(host) | _is_only_dots(rest)
    return (
        F.when(is_ip_address, IP_ADDRESS)
        .when(is_malformed, MALFORMED)
        .when(host_col.isNotNull(), WEB)
    )


@built_once
def domain_name(kind: str, rest: str) -> Column:
    """Return the last label of `before_suffix` for a named site, or the referrer kind otherwise."""
    return F.when(is_web(kind), _last_label(rest)).otherwise(F.col(kind))


@built_once
def subdomain(kind: str, rest: str) -> Column:
    """Return the labels before a named site's `domain_name`, or an empty string if there are none."""
    trimmed = without_final_dots(rest)
    return F.when(
        is_web(kind),
        F.left(trimmed, F.length(trimmed) - F.length(_last_label(rest)) - 1),
    ).otherwise("")


def _last_label(name: str) -> Column:
    return F.substring_index(without_final_dots(name), ".", -1)


def _is_only_dots(name: str) -> Column:
    return F.col(name).startswith(".") & (without_final_dots(name) == "")
