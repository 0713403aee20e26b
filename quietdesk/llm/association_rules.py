"""Mine association rules from tokens to a label, and match them using an inverted index.

FP-growth generates candidate itemsets that are frequent among the positive rows. Each candidate is then
counted over all rows, and becomes a rule if it meets the support and confidence thresholds. The result is
identical to counting every itemset. Three optimisations keep rows with many tokens tractable:

- A token that is already a rule on its own is excluded from larger itemsets.
- Tokens that occur in exactly the same rows are mined as a single item.
- FP-growth enumerates itemsets of every length, 2^n for a basket of n items. Wide baskets therefore use
  PrefixSpan, which is also a pattern-growth algorithm but stops at the maximum rule length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    forall,
    get,
    size,
    sort_array,
    struct,
    xxhash64,
)

from quietdesk.operators.skew import attach
from quietdesk.runtime.scratch import materialize

_COUNT_COLUMNS = ("n_rows", "n_labelled")


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules of up to ``max_rule_tokens`` tokens.

    The positive rows matching a rule must number at least ``min_count``, and make up at least ``min_support``
    of all rows and ``min_confidence`` of the matching rows. Supersets of other rules are dropped. Baskets with
    more than ``narrow_items`` items are treated as wide, which affects only performance.
    """

    min_support: float = 0.005
    min_count: int = 3
    min_confidence: float = 0.95
    max_rule_tokens: int = 3
    narrow_items: int = 12

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_rule_tokens < 1:
            raise ValueError("min_count and max_rule_tokens must be at least 1")

    def mine(self, df: DataFrame) -> DataFrame:
        """Return the rules (``tokens``, ``support``, ``confidence``, ``index_token``) that predict a true ``label``.

        Each row must have distinct ``tokens`` and a ``label``, both non-null. Empty input yields no rules.
        """
        df = materialize(
            df.select("tokens", "label", xxhash64("tokens").alias("digest")),
            "token-rows",
        )
        total = df.count()
        min_frequency = max(self.min_count, math.ceil(self.min_support * total))
        confidence = col("n_labelled") / col("n_rows")
        is_frequent = col("n_labelled") >= min_frequency
        is_confident = confidence >= self.min_confidence

        tokens = materialize(_count_tokens(df).filter(is_frequent), "frequent-tokens")
        singletons = tokens.filter(is_confident).select(
            array("token").alias("tokens"), *_COUNT_COLUMNS
        )
        itemsets = self._counted_combinations(
            df, tokens.filter(~is_confident), min_frequency
        ).filter(is_frequent & is_confident)
        rules = singletons.unionByName(
            self._spelled_out(
                _keep_minimal_rules(materialize(itemsets, "combinations")), tokens
            )
        )
        metrics = {
            "support": col("n_labelled") / max(total, 1),
            "confidence": confidence,
        }
        return _add_index_token(
            rules.withColumns(metrics).drop(*_COUNT_COLUMNS), tokens
        )

    def _counted_combinations(
        self, df: DataFrame, tokens: DataFrame, min_frequency: int
    ) -> DataFrame:
        """Count candidate itemsets over all rows. The candidates include every frequent itemset of ``tokens``."""
        baskets = materialize(_build_baskets(df, tokens), "baskets")
        items = tokens.select(col("item").alias("token"), "n_rows").distinct()
        candidates = _add_index_token(
            self._candidates(baskets.filter("label").select("tokens"), min_frequency),
            items,
        )
        matched = matches(baskets.groupBy("tokens").agg(*_counts()), candidates)
        by_candidate = matched.groupBy(
            col("rule")["tokens"].alias("tokens"), "index_token"
        )
        return by_candidate.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

    def _candidates(self, baskets: DataFrame, min_frequency: int) -> DataFrame:
        """Generate candidate itemsets by mining narrow and wide baskets separately.

        No frequent itemset is missed: one that occurs in ``min_frequency`` baskets must occur in more than
        ``wide_cutoff`` wide baskets or in at least ``min_frequency - wide_cutoff`` narrow ones.
        """
        is_wide = size("tokens") > self.narrow_items
        n_narrow, n_wide = baskets.agg(count_if(~is_wide), count_if(is_wide)).first()
        wide_cutoff = min(n_wide, min_frequency // 2)
        itemsets = baskets.limit(0)
        # Both miners round fractional support up to a count, so offset by 0.5 to avoid rounding errors.
        if n_narrow >= min_frequency - wide_cutoff:
            fp_growth = FPGrowth(
                itemsCol="tokens",
                minSupport=(min_frequency - wide_cutoff - 0.5) / n_narrow,
            )
            itemsets = itemsets.union(
                fp_growth.fit(baskets.filter(~is_wide)).freqItemsets.select("items")
            )
        if n_wide > wide_cutoff:
            prefix_span = PrefixSpan(
                minSupport=(wide_cutoff + 0.5) / n_wide,
                maxPatternLength=self.max_rule_tokens,
            )
            sequences = baskets.filter(is_wide).select(
                array("tokens").alias("sequence")
            )
            itemsets = itemsets.union(
                prefix_span.findFrequentSequentialPatterns(sequences).select(
                    flatten("sequence")
                )
            )
        itemsets = itemsets.filter(size("tokens").between(2, self.max_rule_tokens))
        return itemsets.select(sort_array("tokens").alias("tokens")).distinct()

    def _spelled_out(self, itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
        """Expand each itemset into the Cartesian product of its items' tokens."""
        rules = itemsets.withColumns(
            {"items": col("tokens"), "tokens": array().cast("array<string>")}
        )
        for position in range(self.max_rule_tokens):
            rules = rules.withColumn("item", get("items", position))
            rules = attach(rules, tokens.select("item", "token"), ["item"], "left")
            rules = rules.withColumn(
                "tokens", array_append("tokens", col("token"))
            ).drop("token")
        return rules.select(
            sort_array(array_compact("tokens")).alias("tokens"), *_COUNT_COLUMNS
        )


def matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` contained in its ``tokens``, using the rule's rarest token as the join key."""
    index = rules.select(
        "index_token", struct(*rules.drop("index_token").columns).alias("rule")
    )
    candidates = attach(
        df.withColumn("index_token", explode("tokens")), index, ["index_token"]
    )
    return candidates.filter(
        forall(col("rule")["tokens"], lambda token: array_contains("tokens", token))
    )


def _counts() -> list[Column]:
    return [count("*").alias("n_rows"), count_if("label").alias("n_labelled")]


def _count_tokens(df: DataFrame) -> DataFrame:
    """Return each ``token`` with its counts and its ``item``, a sum of hashes identifying the rows it occurs in."""
    item = F.sum(col("digest").cast("decimal(20, 0)")).cast("string").alias("item")
    return (
        df.select(explode("tokens").alias("token"), "label", "digest")
        .groupBy("token")
        .agg(item, *_counts())
    )


def _build_baskets(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the ``label`` and items (as ``tokens``) of each row that has at least two items."""
    token_sets = df.select("digest", "tokens").distinct()
    matched = attach(
        token_sets.select("digest", explode("tokens").alias("token")), tokens, ["token"]
    )
    items = matched.groupBy("digest").agg(
        sort_array(collect_set("item")).alias("tokens")
    )
    return attach(
        df.select("digest", "label"), items.filter(size("tokens") > 1), ["digest"]
    ).drop("digest")


def _add_index_token(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each rule's rarest token as ``index_token``."""
    with_counts = attach(
        rules.withColumn("token", explode("tokens")),
        tokens.select("token", "n_rows"),
        ["token"],
    )
    rarest_token = F.min(struct("n_rows", "token"))["token"].alias("index_token")
    return materialize(with_counts.groupBy(*rules.columns).agg(rarest_token), "rules")


def _keep_minimal_rules(rules: DataFrame) -> DataFrame:
    supersets = matches(rules.select("tokens"), rules).filter(
        col("rule")["tokens"] != col("tokens")
    )
    return rules.join(supersets, "tokens", "left_anti")
