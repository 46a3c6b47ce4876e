"""Split hosts into subdomain, domain name and public suffix."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.functions import host_names
from linktally.functions.host_names import labels, last_labels, without_final_dots
from linktally.functions.referrers import is_web
from linktally.operators.counts import summarize_occurrences, sum_by
from linktally.operators.joins import BYTES_PER_ROW, MAX_BROADCAST_BYTES, join_lookup
from linktally.operators.parsing import with_column_once, with_hosts

SITE_COLUMNS = ("kind", "subdomain", "domain_name", "etld", "domain", "full_domain")
HOST_KEY = ("full_domain", "domain", "domain_name")

# Rule file syntax: comment prefix, exception prefix and wildcard label.
_COMMENT, _EXCEPTION, _WILDCARD = "//", "!", "*"


def _explode_suffixes(df: DataFrame, name_col: str, max_labels: Column) -> DataFrame:
    """Explode the dotted `name_col` into one row per suffix of 1 to `max_labels` labels, adding tail and tail_labels."""
    exploded = df.withColumn("tail_labels", F.explode(F.sequence(F.lit(1), max_labels)))
    return exploded.withColumn("tail", last_labels(name_col, F.col("tail_labels")))


def parse_rules(rule_lines: DataFrame) -> DataFrame:
    """Parse the raw lines of a suffix list into rule, n_labels and is_exception."""
    line = F.col("raw_line")
    rule = F.rtrim(F.regexp_replace(line, f"^{_EXCEPTION}", ""), F.lit("."))
    return rule_lines.filter(~line.startswith(_COMMENT) & (rule != "")).select(
        rule.alias("rule"),
        F.size(labels(rule)).alias("n_labels"),
        line.startswith(_EXCEPTION).alias("is_exception"),
    )


def build_suffix_set(rules: DataFrame) -> DataFrame:
    """Return the distinct suffixes of all non-exception rules, with n_labels and whether each is itself a rule."""
    return (
        _explode_suffixes(
            rules.filter(~F.col("is_exception")), "rule", F.col("n_labels")
        )
        .groupBy("tail", "tail_labels")
        .agg(F.bool_or(F.col("tail_labels") == F.col("n_labels")))
        .toDF("suffix", "n_labels", "is_rule")
    )


@dataclass(frozen=True)
class SuffixList:
    """A suffix list with precomputed statistics that determine lookup depth and whether to broadcast.

    `clip_unknown` reproduces older published reports, in which a host without a known suffix lost
    its last character ("localhos").
    """

    rules: DataFrame
    depth: int
    is_small: bool
    clip_unknown: bool = False

    @classmethod
    def of(
        cls,
        rule_lines: DataFrame,
        clip_unknown: bool = False,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "SuffixList":
        """Build a suffix list from raw lines, computing its maximum depth and estimated size."""
        rules = parse_rules(rule_lines)
        suffix_bytes = F.col("n_labels").cast("bigint") * (
            F.octet_length("rule") + BYTES_PER_ROW
        )
        depth, total_bytes = rules.agg(F.max("n_labels"), F.sum(suffix_bytes)).first()
        is_small = (total_bytes or 0) <= max_broadcast_bytes
        return cls(
            rules.coalesce(1) if is_small else rules, depth or 1, is_small, clip_unknown
        )

    @cached_property
    def identity(self) -> dict[str, object]:
        """Fingerprint of the host-to-domain mapping, for stored tables to pin. Ignores comments, order and duplicates."""
        (digest,) = (
            self.rules.distinct()
            .agg(F.hex(F.bit_xor(F.xxhash64("rule", "is_exception"))))
            .first()
        )
        return {"suffix_list": digest, "clip_unknown": self.clip_unknown}

    def with_sites(self, resolutions: DataFrame) -> DataFrame:
        """Convert resolutions to referrals by adding host, ref_class and the `SITE_COLUMNS`."""
        return self.split(with_hosts(resolutions))

    def host_sightings(self, resolutions: DataFrame, *keys: Column | str) -> DataFrame:
        """Apply `summarize_occurrences` per host and `keys`, then add the `SITE_COLUMNS`.

        Aggregating first means a host is looked up once per key instead of once per line. Prefer this
        to `with_sites` for coarse-grained keys, such as months.
        """
        return self.split(
            summarize_occurrences(with_hosts(resolutions), "host", "ref_class", *keys)
        )

    def split(self, hosts: DataFrame) -> DataFrame:
        """Add the `SITE_COLUMNS` to rows with a host and a ref_class.

        Rows without a usable host use their kind as the domain name. A domain always contains a dot,
        even when its suffix is empty.
        """
        host_parts = {
            "subdomain": host_names.subdomain("kind", "rest"),
            "domain_name": host_names.domain_name("kind", "rest"),
            "etld": F.when(is_web(), F.col("etld")).otherwise(""),
        }
        domain_columns = {
            "domain": F.concat_ws(".", "domain_name", "etld"),
            "full_domain": F.concat_ws(
                ".", F.nullif("subdomain", F.lit("")), "domain_name", "etld"
            ),
        }
        return (
            self._with_longest_suffix(hosts)
            .withColumn(
                "rest", host_names.before_suffix("host", "etld", self.clip_unknown)
            )
            .transform(
                with_column_once,
                "kind",
                F.coalesce(host_names.host_kind("host", "etld", "rest"), "ref_class"),
            )
            .withColumns(host_parts)
            .withColumns(domain_columns)
            .drop("rest", "etld_labels")
        )

    def strict_domains(self, sites: DataFrame) -> DataFrame:
        """Compute strict_domain for distinct, already split hosts, applying wildcard and exception rules.

        Follows the public suffix algorithm, in which a rule's suffixes are not themselves rules. Applies
        only to web hosts without empty labels, and returns null for a host that is itself a suffix.
        """
        has_empty_label = F.concat(F.lit("."), "host", F.lit(".")).contains("..")
        hosts = sites.filter(is_web() & ~has_empty_label).select("host", "domain")
        longest_exception = F.max(F.when(F.col("is_exception"), F.col("tail_labels")))
        longest_rule = F.max(F.when(~F.col("is_exception"), F.col("tail_labels")))
        domain_labels = F.coalesce(longest_exception, longest_rule + 1, F.lit(2))
        strict_domain = F.when(
            F.size(labels("host")) >= domain_labels, last_labels("host", domain_labels)
        )
        return (
            self._with_matching_rules(hosts)
            .groupBy("host", "domain")
            .agg(strict_domain.alias("strict_domain"))
        )

    def _with_matching_rules(self, hosts: DataFrame) -> DataFrame:
        """Explode each host into its suffixes, with is_exception non-null where a rule matches.

        Each suffix is masked once per distinct wildcard pattern in the list, which turns wildcard
        matching into an equi-join.
        """
        wildcard_mask = F.transform(labels("rule"), lambda label: label == _WILDCARD)
        masks = self.rules.select(
            F.col("n_labels").alias("tail_labels"), wildcard_mask.alias("stars")
        ).distinct()
        masked_labels = F.zip_with(
            labels("tail"),
            "stars",
            lambda label, is_wildcard: F.when(is_wildcard, _WILDCARD).otherwise(label),
        )
        return (
            _explode_suffixes(
                hosts, "host", F.least(F.size(labels("host")), F.lit(self.depth))
            )
            .transform(self._look_up, masks, "tail_labels")
            .withColumn("rule", F.array_join(masked_labels, "."))
            .transform(
                self._look_up,
                self.rules.select("rule", "is_exception").distinct(),
                "rule",
            )
        )

    def _with_longest_suffix(self, hosts: DataFrame) -> DataFrame:
        """Add etld, the host's longest match in the suffix set, and etld_labels, its label count.

        The set contains every suffix of its members, so the length can be found by binary search: rules
        of up to seven labels need three joins, with no row fan-out.
        """
        match_updates = {
            "etld": F.when(F.isnotnull("n_labels"), F.col("suffix")).otherwise(
                F.col("etld")
            ),
            "etld_labels": F.coalesce("n_labels", "etld_labels"),
        }
        df = hosts.withColumns(
            {
                "trimmed": without_final_dots("host"),
                "etld": F.lit(""),
                "etld_labels": F.lit(0),
            }
        )
        for power in reversed(range(self.depth.bit_length())):
            candidates = df.withColumn(
                "suffix", last_labels("trimmed", F.col("etld_labels") + 2**power)
            )
            df = (
                self._look_up(candidates, self._suffixes, "suffix")
                .withColumns(match_updates)
                .drop("suffix", "n_labels")
            )
        return df.drop("trimmed")

    @cached_property
    def _suffixes(self) -> DataFrame:
        return build_suffix_set(self.rules).drop("is_rule")

    def _look_up(self, df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        return join_lookup(df, lookup, [join_key], "left", self.is_small)


def count_domain_changes(
    host_counts: DataFrame, old: SuffixList, new: SuffixList, *keys: str
) -> DataFrame:
    """Count referrals whose domain differs between two suffix lists, per `keys`, old_domain and new_domain."""
    old_domains = old.split(host_counts).select(
        *host_counts.columns, F.col("domain").alias("old_domain")
    )
    changed = new.split(old_domains).filter(F.col("old_domain") != F.col("domain"))
    return sum_by(changed, *keys, "old_domain", F.col("domain").alias("new_domain"))
