"""URL parsing and allow/block rule matching, using built-in column expressions."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOGIN_OR_PORT = r"^.*@|\.?(:\d*)?$"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return F.regexp_replace(host, _LOGIN_OR_PORT, "")


def extract_public_suffix(
    hostname: Column, suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Column:
    """Return the longest public suffix of a hostname, or an empty string for an IP address."""
    suffix = F.substring_index(hostname, ".", -1)
    for num_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in suffixes}
    ):
        candidate = F.substring_index(hostname, ".", -num_labels)
        suffix = F.when(candidate.isin(*suffixes), candidate).otherwise(suffix)
    return F.when(hostname.rlike(_IP_ADDRESS), "").otherwise(suffix)


def extract_registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    num_labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", hostname, F.lit("."), -num_labels)
    return F.when(suffix == "", hostname).otherwise(domain)


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null if none matches.

    Block rules take precedence on ties.
    """
    matches = [F.lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matches.append(F.when(is_match, rule_struct))
    return F.coalesce(*matches)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
