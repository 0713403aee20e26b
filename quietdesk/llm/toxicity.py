"""Score documents for toxicity with a subsequence string-kernel support vector machine.

The SVM is fitted on a bounded sample of labelled texts and has a fixed size. Scoring reads every
sentence of every document and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, octet_length, xxhash64

from quietdesk.llm.columns import make_text_udf
from quietdesk.llm.sentence_svm import SentenceSvm
from quietdesk.runtime.memory import release_unused_memory
from quietdesk.runtime.scratch import materialize

THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    svm: SentenceSvm

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows_per_label: int = 2500,
        max_chars_per_label: int = 6_000_000,
        landmarks: int = 512,
    ) -> ToxicityModel:
        """Train on the texts in ``docs`` (sentences or documents) that have a row in ``labels`` (``doc_id``, ``toxic``).

        Whole texts are sampled in hash order, up to ``max_rows_per_label`` ids and
        ``max_chars_per_label`` characters per label. Null ids, labels and texts are ignored,
        texts are deduplicated, and an id with conflicting labels is treated as toxic. If either class is
        missing, the model returns a constant score: 0.99 if all samples were toxic, otherwise 0.01.
        """
        if landmarks < 2:
            raise ValueError("at least two landmarks are needed")
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
        doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        toxic_ids, non_toxic_ids = (
            doc_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_rows_per_label)
            for label in (True, False)
        )
        sampled_ids = broadcast(
            materialize(toxic_ids.unionByName(non_toxic_ids), "labelled-ids")
        )
        texts = (
            docs.select("doc_id", "text")
            .join(sampled_ids, "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )

        cumulative_chars = F.sum(length("text")).over(
            Window.partitionBy("toxic").orderBy(xxhash64("text"))
        )
        texts = texts.filter(octet_length("text") <= max_chars_per_label).withColumn(
            "chars", cumulative_chars
        )
        sample = texts.filter(col("chars") <= max_chars_per_label).toArrow()
        sample = sample.sort_by([("toxic", "ascending"), ("chars", "ascending")])
        svm = SentenceSvm.fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), landmarks
        )
        del sample
        release_unused_memory()
        return cls(svm)

    def score(self, text: Column | str) -> Column:
        """Return how likely the text is to be toxic, from 0 to 1. Null is scored as an empty string."""
        svm = self.svm
        return make_text_udf(
            lambda texts: {"score": svm.scores(texts)}, "score double"
        )(text)["score"]

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving duplicates."""
        return docs.filter(self.score("text") < threshold)
