"""Allow or block URLs using a small set of site rules and a blocklist of any size.

The blocklist's canonical URLs are indexed in a blocked Bloom filter (Putze, Sanders and Singler,
Cache-, Hash- and Space-Efficient Bloom Filters, 2007). Every row probes it without a shuffle. Only
candidate matches go on to an exact join with the blocklist, which removes false positives.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import ascii_lower, nest_columns, unnest_columns
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import checkpoint

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches tracking and empty query parameters.
_IGNORED_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref|)(=|$)"
# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @classmethod
    def parse(cls, text: str) -> UrlRule:
        """Parse a rule from a string such as ``block:example.com/en/``."""
        verdict, _, url_prefix = text.partition(":")
        host, _, path = url_prefix.partition("/")
        return cls(verdict, host, f"/{path}")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given lowercase host and path."""
        host_matches = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlBlocklist:
    """Distinct canonical URLs and the non-empty blocks of their Bloom filter."""

    urls: KeyedTable
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, urls_df: DataFrame, bits_per_url: int = 16, max_bytes: int = 2**26
    ) -> UrlBlocklist:
        """Build a blocklist from the ``url`` column, dropping duplicate, null and schemeless URLs.

        The filter is capped at ``max_bytes``, so it can always be broadcast. A list that exceeds
        the cap sends more false positives to the exact join, but the verdicts are the same.
        """
        canonical_df = urls_df.select(
            canonicalize_url(F.col("url")).alias("canonical_url")
        )
        urls = KeyedTable.stage(canonical_df.distinct().dropna(), ["canonical_url"])
        n_bytes = min(urls.n_rows * bits_per_url / 8, max_bytes)
        n_blocks = max(math.floor(n_bytes / _BLOCK_BYTES), 1)
        word_aggs = (
            F.bit_or(_bloom_bit_mask(word)).alias(f"word_{word}")
            for word in range(_BLOCK_WORDS)
        )
        blocks = (
            _with_bloom_hashes(urls.frame, n_blocks).groupBy("block").agg(*word_aggs)
        )
        return cls(urls, checkpoint(blocks), n_blocks)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``suspect``: true for every blocklisted ``canonical_url`` and a few false positives."""
        joined_df = _with_bloom_hashes(df, self.n_blocks).join(
            F.broadcast(self.blocks), "block", "left"
        )
        bit_checks = (
            F.col(f"word_{word}").bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in range(_BLOCK_WORDS)
        )
        is_candidate = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
        return joined_df.select(*df.columns, is_candidate.alias("suspect"))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``listed``: whether ``canonical_url`` is blocklisted. Only filter hits are joined."""
        probed_df = self.probe(df)
        entries = self.urls.select("true AS listed")
        candidates_df = lookup(
            probed_df.where("suspect"), entries, strategy="shuffle_hash"
        )
        negatives_df = probed_df.where("NOT suspect").withColumn("listed", F.lit(False))
        return (
            candidates_df.fillna({"listed": False})
            .unionByName(negatives_df)
            .drop("suspect")
        )


def classify_urls(
    pages: DataFrame, blocklist: UrlBlocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` based on the ``url`` column.

    The longest matching rule applies; ties prefer the longer host, then a blocking rule. If no
    rule matches, a URL is blocked when it is blocklisted. A URL that is null or has no ``://``
    gets an empty host and path and is never listed. All rows, including duplicates, are preserved
    with their other columns; existing columns named like an output column are overwritten.
    """
    url = F.col("url")
    nested_df = nest_columns(
        pages,
        host=url_host(url),
        path=url_path(url),
        canonical_url=canonicalize_url(url),
    )
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in ranked_rules
    ]
    blocklist_decision = F.array(
        F.lit(None), F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    decision = F.coalesce(*rule_decisions, blocklist_decision)
    classified_df = blocklist.mark(nested_df).withColumns(
        {"rule": decision[0], "verdict": decision[1]}
    )
    return unnest_columns(classified_df, "host", "path", "rule", "verdict", "listed")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no ``://``.

    Strips the scheme, user info, leading ``www.``, default port, trailing dot or slash, empty or
    ``.`` path segments, tracking parameters and fragment, and sorts the query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|$)", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_IGNORED_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", F.concat(host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    """Add two independent hashes: one selects the block, the other the bits within it."""
    block = F.pmod(F.xxhash64("canonical_url"), F.lit(n_blocks))
    return df.withColumns(
        {"block": block, "bits": F.xxhash64(F.lit(1), "canonical_url")}
    )


def _bloom_bit_mask(word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * word_index}) & 63))"
    )
