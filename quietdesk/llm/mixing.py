"""Mix sources to target weights by systematic sampling.

Each source gets a target word count, which determines the expected number of copies per document. A
random offset is added to the per-source cumulative sum of expected copies, and a document is emitted
once for each integer in its interval of that sum. Documents are sorted by size, so a source's sampling
error is smaller than its largest document; independent sampling would have a much larger error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quietdesk.llm.columns import document_key, select_rows_by_key, word_count
from quietdesk.operators.skew import attach, running_totals_by_ranges
from quietdesk.runtime.scratch import materialize

# Decimal sums are exact, so the sample does not depend on partitioning.
_DECIMAL_TYPE = "decimal(20, 14)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a weighted mixture of sources.

    ``weights`` has columns ``source`` and ``weight``. Null is a valid source, and weights for duplicate
    sources are summed. Sources with no positive weight or no words are excluded.
    The total word budget is ``total_share`` times the corpus word count. Each source is capped at
    ``max_copies`` times its own word count; the excess is redistributed to the others by weight.
    """

    weights: DataFrame
    total_share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_copies < 1:
            raise ValueError(
                "total_share must be at least 0, and max_copies at least 1"
            )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``copies`` per row of ``docs``, with ``size``, ``source_size`` and ``target`` in words.

        A null text has size 0. Duplicate rows are sampled individually. Ties in size are broken by a
        hash of the document and the seed, so results are deterministic.
        """
        sampled = self._draw(docs)
        return sampled.select(
            "key.document.doc_id",
            "source.source",
            "size",
            "source_size",
            "target",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, each repeated by its sampled number of copies.

        Rows with the same ``doc_id``, ``source`` and ``text`` are emitted as copies of one of them.
        """
        sampled_keys = self._draw(docs).select(
            explode(array_repeat("key", col("copies").cast("int")))
        )
        return select_rows_by_key(docs, _row_key(), sampled_keys)

    def _draw(self, docs: DataFrame) -> DataFrame:
        doc_sizes = docs.select(
            _row_key().alias("key"),
            _source_key(),
            word_count(col("text")).alias("size"),
        )
        doc_sizes = materialize(doc_sizes, "document-sizes")
        with_targets = attach(doc_sizes, self._targets(doc_sizes), ["source"])
        sort_keys = ["size", xxhash64("key", lit(self.seed)), "key"]
        running_totals = running_totals_by_ranges(
            with_targets, ["source"], sort_keys, expected_so_far=col("expected")
        )

        offset_steps = pmod(xxhash64("source", lit(self.seed)), lit(_OFFSET_STEPS))
        interval_end = col("expected_so_far") + (offset_steps / _OFFSET_STEPS).cast(
            _DECIMAL_TYPE
        )
        return running_totals.withColumn(
            "copies",
            (floor(interval_end) - floor(interval_end - col("expected"))).cast("long"),
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        weights = self.weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "source", "left")
        )
        weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
        limit = when(weight > 0, col("source_size") * self.max_copies).otherwise(0)
        sources = materialize(
            sources.withColumns({"weight": weight, "limit": limit}), "sources"
        )

        target = least(col("weight") * self._words_per_weight(sources), col("limit"))
        expected_copies = coalesce(try_divide(target, "source_size"), lit(0)).cast(
            _DECIMAL_TYPE
        )
        return sources.select(
            "source",
            "source_size",
            target.alias("target"),
            expected_copies.alias("expected"),
        )

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Compute words per unit of weight by water-filling, iterating until no more sources reach their limit."""
        words_per_weight, prev_n_capped = 0.0, None
        while True:
            is_capped = col("weight") * words_per_weight >= col("limit")
            n_capped, total_words, capped_words, uncapped_weight = sources.agg(
                count_if(is_capped),
                F.sum("source_size"),
                F.sum(when(is_capped, col("limit")).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            if n_capped == prev_n_capped or uncapped_weight is None:
                return words_per_weight
            words_per_weight = max(
                words_per_weight,
                (total_words * self.total_share - capped_words) / uncapped_weight,
            )
            prev_n_capped = n_capped


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source")


def _row_key() -> Column:
    return struct(document_key().alias("document"), "source")
