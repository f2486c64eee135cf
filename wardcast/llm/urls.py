"""URL allowlists and blocklists. All rules compile to one glob automaton that matches each canonical URL in one pass.

A canonical URL is a dot followed by the lowercase host and the path, e.g. ``.www.example.org/en/1``. The leading dot
lets ``*.example.org/**`` match both a host and its subdomains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract,
    translate,
)

from wardcast.llm.globs import GlobSet, escape
from wardcast.llm.workers import prepare_workers

Verdict = Literal["allow", "block"]

# The automaton uses 64 bytes per pattern byte, so this limit caps it at 16 MB.
MAX_PATTERN_BYTES = 1 << 18

# Whole-word hostname keywords that indicate adult, gambling, pharmacy spam and advertising sites.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on a host or its subdomains with the path prefix ``path``, which must start with a slash."""

    verdict: Verdict
    host: str
    path: str = "/"

    def __post_init__(self):
        if "/" in self.host or not self.path.startswith("/"):
            raise ValueError(
                f"{self.host!r} and {self.path!r} are not a host and a path"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{escape(self.host.encode().lower().decode() + self.path)}**"


@dataclass(frozen=True)
class GlobRule:
    """Matches ``pattern`` against the entire canonical URL."""

    verdict: Verdict
    pattern: str


def build_host_keyword_rules(
    keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS, verdict: Verdict = "block"
) -> list[GlobRule]:
    """Build rules matching hosts that contain a keyword delimited by dots or hyphens, with or without a path."""
    host_patterns = (
        f"*{before}{escape(keyword)}{after}*"
        for keyword in keywords
        for before in ".-"
        for after in ".-"
    )
    return [
        GlobRule(verdict, host + path) for host in host_patterns for path in ("", "/**")
    ]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: everything after the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_url(
    url: Column,
    sites: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = (),
    default: Verdict = "allow",
) -> Column:
    """Return a struct of the ``verdict``, the matched site ``rule`` name and the matched ``pattern``.

    The longest matching site rule takes precedence, with ties going to the earlier rule. Otherwise the first matching
    glob applies, with a null ``rule``; if nothing matches, the verdict is ``default``. A null URL or one without ``://``
    has an empty host and path. Each row is classified independently, with no truncation and no shuffle.
    """
    ordered_rules = [*sorted(sites, key=lambda site: -len(site.name)), *globs]
    if (
        sum(len(rule.pattern.encode()) + 1 for rule in ordered_rules)
        > MAX_PATTERN_BYTES
    ):
        raise ValueError(
            f"the rules exceed {MAX_PATTERN_BYTES} bytes; join long lists of plain hosts as a table"
        )
    outcomes = [(default, None, None)]
    outcomes += [
        (rule.verdict, rule.name if isinstance(rule, SiteRule) else None, rule.pattern)
        for rule in ordered_rules
    ]
    outcome_type = pa.struct(dict.fromkeys(("verdict", "rule", "pattern"), pa.string()))
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_rules = spark.sparkContext.broadcast(
        (
            GlobSet([rule.pattern for rule in ordered_rules]),
            pa.array(outcomes, outcome_type),
        )
    )

    @arrow_udf("verdict string, rule string, pattern string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        automaton, outcome_lookup = broadcast_rules.value
        return outcome_lookup.take(automaton.first_match(canonical_urls) + 1)

    return match_rules(concat(lit("."), url_host(url), url_path(url)))
