"""I-Match document fingerprints with lexicon randomisation.

A fingerprint hashes the sorted, distinct terms of a document that lie within a range of inverse document
frequency, so word order, stop words and one-off typos don't change it (Chowdhury et al., "Collection
Statistics for Fast Duplicate Document Detection", 2002). Additional hashes cover random subsets of that
lexicon, and an edit changes only those whose subset it affects (Kołcz et al., "Improved Robustness of
Signature-Based Near-Replica Detection via Lexicon Randomization", 2004). The subsets range from dense
to sparse, so the fraction of matching hashes falls gradually as edits accumulate. Only Spark expressions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from quietdesk.llm.columns import let, unique_column_name
from quietdesk.operators.costly import compute_once
from quietdesk.operators.skew import attach, collect_ordered_list
from quietdesk.runtime.scratch import materialize

_TERMS_PER_BUCKET = 4


@dataclass(frozen=True)
class IMatch:
    """A ``lexicon`` of ``size`` hashed terms, and the parameters for sampling its subsets.

    There are ``families`` random chains of ``depth`` nested subsets, each sampling one in ``thinning``
    terms from the previous subset. A text with fewer than ``min_terms`` lexicon terms falls back to all its
    terms, so that short texts don't all collide. A lexicon of up to ``max_shipped_terms`` terms is sent to
    every task; a larger one is joined, with the same result.
    """

    lexicon: DataFrame
    size: int
    families: int = 7
    depth: int = 6
    thinning: int = 3
    min_terms: int = 5
    max_shipped_terms: int = 2_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.families <= 10 or self.depth < 1 or self.thinning <= 1:
            raise ValueError(
                "there must be 1 to 10 families, each of subsets that get thinner"
            )

    @classmethod
    def fit(
        cls, docs: DataFrame, min_idf: float = 1.5, max_idf: float = 9.0, **params: int
    ) -> IMatch:
        """Build a lexicon of the terms that occur in at least two rows and have an IDF in ``[min_idf, max_idf]``.

        Terms are lower-cased runs of letters and digits. IDF is ``ln(rows / rows with the term)``, counting
        every row, including null texts and duplicates. Regardless of corpus size, the lexicon holds at most
        ``exp(max_idf)`` times the average number of terms per text.
        """
        idf = log(lit(docs.count()) / col("rows"))
        terms = docs.select(explode(_hash_terms(col("text"))).alias("term"))
        doc_frequencies = terms.groupBy("term").agg(count("*").alias("rows"))
        in_range = (col("rows") > 1) & idf.between(min_idf, max_idf)
        lexicon = materialize(
            doc_frequencies.filter(in_range).select("term"), "lexicon"
        )
        return cls(lexicon, lexicon.count(), **params)

    def with_fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of ``text_col`` as ``output_col``.

        The fingerprint is a hyphen-separated string of hex hashes, starting with the hash for the full lexicon.
        A subset containing none of the text's terms yields an empty field. Identical texts share a fingerprint,
        as do all texts without terms, including nulls.
        """
        add_fingerprint = (
            self._by_table if self.size <= self.max_shipped_terms else self._by_join
        )
        return add_fingerprint(docs, col(text_col), output_col)

    def _by_table(self, docs: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add fingerprints by looking up terms in a hash table of nested arrays, which avoids shuffling them."""
        table_col = unique_column_name(docs, "lexicon")

        def in_lexicon(term: Column) -> Column:
            return array_contains(
                get(table_col, pmod(term, lit(self._buckets)).cast("int")), term
            )

        fingerprint = let(
            _hash_terms(text),
            lambda terms: self._fingerprint(terms, F.filter(terms, in_lexicon)),
        )
        df = (
            docs.withColumn(table_col, self._table.scalar())
            .withColumn(output_col, fingerprint)
            .drop(table_col)
        )
        return compute_once(df, output_col, col(output_col))

    def _by_join(self, docs: DataFrame, text: Column, output_col: str) -> DataFrame:
        key_col = unique_column_name(docs, "key")
        matched_col = unique_column_name(docs, "known")
        digest = unhex(sha2(text, 256))
        texts = docs.select(digest.alias(key_col), _hash_terms(text).alias("terms"))
        terms = texts.select(key_col, explode("terms").alias("term"))
        matched = (
            attach(terms, self.lexicon, ["term"])
            .groupBy(key_col)
            .agg(collect_set("term").alias(matched_col))
        )
        joined = docs.join(
            materialize(matched, "known-terms"), digest == col(key_col), "left"
        )
        fingerprint = self._fingerprint(
            _hash_terms(text), coalesce(matched_col, array())
        )
        return compute_once(joined, output_col, fingerprint).drop(key_col, matched_col)

    @property
    def _buckets(self) -> int:
        return self.size // _TERMS_PER_BUCKET + 1

    @cached_property
    def _table(self) -> DataFrame:
        """The lexicon as a single-row hash table, with one array of terms per bucket."""
        bucket = pmod("term", lit(self._buckets)).alias("id")
        bucket_terms = self.lexicon.groupBy(bucket).agg(
            collect_list("term").alias("terms")
        )
        all_buckets = self.lexicon.sparkSession.range(self._buckets).join(
            bucket_terms, "id", "left"
        )
        return materialize(
            all_buckets.agg(collect_ordered_list("id", "terms").alias("table")),
            "lexicon-table",
        )

    def _fingerprint(self, terms: Column, lexicon_terms: Column) -> Column:
        def concat_hashes(sorted_terms: Column) -> Column:
            chains = [
                self._chain(sorted_terms, family, 0) for family in range(self.families)
            ]
            return concat_ws("-", F.hex(xxhash64(sorted_terms)), *chains)

        selected = let(
            lexicon_terms,
            lambda matched: when(F.size(matched) >= self.min_terms, matched).otherwise(
                terms
            ),
        )
        return lower(let(sort_array(selected), concat_hashes))

    def _chain(self, terms: Column, family: int, level: int) -> Column:
        """Hash a family's nested subsets from ``level`` onwards, sampling each from the previous subset.

        Term hashes are pseudorandom, and each family samples on its own range of their bits. Subsets after
        the first have few terms, so they use shorter, 32-bit hashes.
        """

        def hash_subsets(subset: Column) -> Column:
            digest = (
                xxhash64(subset)
                if level == 0
                else shiftrightunsigned(xxhash64(subset), 32)
            )
            hex_hash = when(F.size(subset) > 0, F.hex(digest)).otherwise("")
            return (
                hex_hash
                if level + 1 == self.depth
                else concat_ws("-", hex_hash, self._chain(subset, family, level + 1))
            )

        n_bits = 63 // self.families
        mask = (2**n_bits - 1) << family * n_bits
        threshold = (
            math.ceil(2**n_bits / self.thinning ** (level + 1)) << family * n_bits
        )
        return let(
            F.filter(terms, lambda term: term.bitwiseAND(mask) < threshold),
            hash_subsets,
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes (0 to 1), ignoring fields empty in both; null if either input is null."""
    matches = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when(concat(a, b) != "", a == b),
    )
    return let(
        array_compact(matches),
        lambda flags: F.size(array_remove(flags, False)) / F.size(flags),
    )


def _hash_terms(text: Column) -> Column:
    words = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0
    )
    return array_distinct(transform(words, lambda word: xxhash64(word)))
