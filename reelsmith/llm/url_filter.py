"""Allow or block web pages by URL, using a small set of host rules and then a block list of any size.

A blocked Bloom filter built from the list's canonical URLs prefilters the pages. Only candidate matches are
shuffled for a hash join with the list, which removes the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
)

from reelsmith.llm.batches import unique_column_name, cast_to_string
from reelsmith.llm.bloom import MAX_FILTER_BYTES, bloom_left_join
from reelsmith.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Host prefixes (credentials, "www.") and suffixes (trailing dot, default port) to strip.
_HOST_AFFIXES = r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z"

# Query parameters that track the traffic source and do not identify the page.
_TRACKING_PARAMETER = r"^(utm_\w+|ref|fbclid|gclid)(=|\z)"


@dataclass(frozen=True)
class HostRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, ``www.``, default port, trailing slash, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    host = nullif(regexp_replace(url_host(url), _HOST_AFFIXES, ""), lit(""))
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = concat_ws("&", sort_array(params))
    return rtrim(
        concat(host, rtrim(url_path(url), lit("/")), lit("?"), query), lit("?")
    )


def _best_matching_rule(
    rules: Iterable[HostRule], host: Column, path: Column
) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    matches = (
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[HostRule] = (),
    url_col: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to ``pages``. Both inputs must have ``url_col``.

    The longest matching rule takes precedence; ties go to the longer host, and then to a block rule. If no rule
    matches, ``rule`` is null and the page is blocked if its canonical URL is on the block list. A URL that is null
    or has no ``://`` gets an empty host and path and is allowed. Such URLs are ignored in the block list, as are
    duplicates. URLs may have any length, each page row yields exactly one output row, either input may be empty,
    and existing columns with the same names as the added ones are overwritten.
    """
    url = cast_to_string(url_col)
    match_col = unique_column_name(pages, "found")
    blocked_urls = materialize(
        block_list.select(canonical_url(url).alias("canonical")).dropna().distinct(),
        "block-list",
    )
    joined = bloom_left_join(
        pages,
        blocked_urls,
        {"canonical": canonical_url(url)},
        match_col,
        max_filter_bytes,
    )
    rule = _best_matching_rule(rules, col("host"), col("path"))
    is_listed = col(match_col).isNotNull()
    verdict = coalesce(rule[1], when(is_listed, BLOCK).otherwise(ALLOW))
    parsed = joined.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed.withColumns(
        {"rule": rule[0], "verdict": verdict, "listed": is_listed}
    ).drop(match_col)
