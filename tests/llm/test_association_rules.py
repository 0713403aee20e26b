"""Test that mined association rules match brute-force results for any number of tokens per row."""

import random
from collections import Counter
from itertools import combinations

import pytest

from quietdesk.llm.association_rules import RuleMiner


def mine_rules(spark, rows, miner):
    rules = miner.mine(
        spark.createDataFrame(rows, "tokens array<string>, label boolean")
    ).collect()
    assert len({tuple(rule.tokens) for rule in rules}) == len(rules)
    return {
        tuple(rule.tokens): (round(rule.support * len(rows)), rule.confidence)
        for rule in rules
    }


def mine_rules_brute_force(rows, miner):
    total_counts = Counter()
    positive_counts = Counter()
    for tokens, label in rows:
        subsets = [
            subset
            for size in (1, 2, 3)
            for subset in combinations(sorted(tokens), size)
        ]
        total_counts.update(subsets)
        positive_counts.update(subsets if label else [])
    frequent_itemsets = {
        tokens: (count, count / total_counts[tokens])
        for tokens, count in positive_counts.items()
        if count >= miner.min_count
    }
    confident_rules = {
        tokens: metrics
        for tokens, metrics in frequent_itemsets.items()
        if metrics[1] >= miner.min_confidence
    }
    return {
        tokens: metrics
        for tokens, metrics in confident_rules.items()
        if not any(
            subset in confident_rules
            for size in range(len(tokens))
            for subset in combinations(tokens, size)
        )
    }


@pytest.mark.parametrize("narrow_items", [0, 12])
def test_rules_match_brute_force_for_narrow_and_wide_rows(spark, narrow_items):
    rng = random.Random(2)
    vocabulary = [f"t{i}" for i in range(30)]
    baskets = [rng.sample(vocabulary, rng.randrange(22)) for _ in range(400)]
    rows = [
        (tokens, "t0" in tokens or {"t1", "t2"} <= set(tokens) or rng.random() < 0.2)
        for tokens in baskets
    ]
    miner = RuleMiner(min_count=25, min_confidence=0.85, narrow_items=narrow_items)
    expected = mine_rules_brute_force(rows, miner)
    assert mine_rules(spark, rows, miner) == expected and {
        len(tokens) for tokens in expected
    } == {1, 2, 3}


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    cooccurring_tokens = [f"t{i}" for i in range(2000)]
    rows = [
        ([*cooccurring_tokens, "x"], True),
        (cooccurring_tokens, False),
        (["x"], False),
        ([], True),
    ] * 5
    assert mine_rules(spark, rows, RuleMiner()) == {
        (token, "x"): (5, 1.0) for token in cooccurring_tokens
    }
