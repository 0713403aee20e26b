"""Filter URLs by hand-written site rules and by association rules mined from labelled URLs.

FP-growth finds the token itemsets associated with blocked URLs. Those with enough support and
confidence become rules, which are matched to URLs through an inverted index on each rule's rarest token.
Everything runs as Spark expressions, joins and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from quietdesk.llm.association_rules import RuleMiner, matches
from quietdesk.llm.columns import ascii_lower, unique_column_name, with_struct_fields
from quietdesk.operators.costly import compute_once
from quietdesk.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, each prefixed with its URL part: host, path or query."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The longest rule takes precedence. Ties prefer the longer host, then block over allow.
    """
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            site_rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            reverse=True,
        )
    ]
    url_parts = struct(
        extract_host(col("url")).alias("host"), extract_path(col("url")).alias("path")
    )
    null_rule = lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        with_struct_fields(pages, url_parts), coalesce(*match_exprs, null_rule)
    )


def mine_rules(labelled_urls: DataFrame, miner: RuleMiner = RuleMiner()) -> DataFrame:
    """Mine blocking rules (``tokens``, ``support``, ``confidence``, ``index_token``) from ``url`` and ``verdict``.

    All tokens of each URL are used. Rows with a null verdict are ignored, duplicate rows are counted separately,
    and an input with no blocked URLs produces no rules.
    """
    urls = labelled_urls.filter(col("verdict").isNotNull())
    return miner.mine(
        urls.select(
            tokenize_url(col("url")).alias("tokens"),
            (col("verdict") == BLOCK).alias("label"),
        )
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` to each row based on its ``url``.

    A matching site rule takes precedence. Otherwise a URL is blocked if it contains all tokens of a mined rule.
    All other URLs are allowed, including those that are null or have no ``://``. ``mined_rule`` lists the tokens
    of the highest-confidence matching rule; ties are broken by support, then by tokens.
    """
    join_key = unique_column_name(pages, "url_key")
    best_rule_col = unique_column_name(pages, "best_rule")
    rule = col("rule")
    rule_matches = matches(
        compute_once(pages.select("url"), "tokens", tokenize_url(col("url"))),
        mined_rules,
    )
    best_rule_tokens = F.max(
        struct(rule["confidence"], rule["support"], rule["tokens"].alias("tokens"))
    )["tokens"]
    matched_urls = materialize(
        rule_matches.groupBy(col("url").alias(join_key)).agg(
            best_rule_tokens.alias(best_rule_col)
        ),
        "matched-urls",
    )

    pages_with_rules = apply_site_rules(
        pages.join(matched_urls, col("url") == col(join_key), "left"), site_rules
    )
    verdict = coalesce("verdict", when(isnull(best_rule_col), ALLOW).otherwise(BLOCK))
    return pages_with_rules.withColumns(
        {"verdict": verdict, "mined_rule": array_join(best_rule_col, " ")}
    ).drop(join_key, best_rule_col)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
