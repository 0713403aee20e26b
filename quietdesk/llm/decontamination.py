"""Find and remove benchmark text in a training corpus.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Tasks hash every window of every
document, probe the index, and verify each hit by comparing the actual words. The corpus is never
shuffled. Case (A-Z) and ASCII punctuation are ignored on both sides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    col,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quietdesk.llm.columns import (
    ascii_lower,
    let,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from quietdesk.llm.text_arrays import (
    WordBatch,
    byte_class,
    to_list_array,
    concat_ranges,
    run_offsets,
    slice_by_bytes,
)
from quietdesk.operators.costly import compute_once
from quietdesk.runtime.scratch import materialize

# A word is a run of digits, letters a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = byte_class(_WORD_PATTERN)
_SPANS_SCHEMA = (
    "array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of a benchmark item. A shorter item yields one window, and
    an item without words yields none. Rows sharing an ``item_id`` belong to the same item. Items with a
    null id still match, but are omitted from ``item_ids``.

    Each broadcast is limited to about ``max_index_bytes``: a larger benchmark is split into shards, and
    the corpus is scanned once per shard.
    """

    benchmark: DataFrame
    window_words: int = 10
    max_index_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("window_words must be at least 1")

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit`` (words in a matching window), the sorted ``item_ids`` and the matched ``spans``.

        A span is a maximal run of matched words, with zero-based byte offsets into the UTF-8 text. A null
        text has no words. Rows are processed independently, so duplicates are preserved.
        """
        scanned, result_col = self._scan(docs)
        return with_struct_fields(scanned, col(result_col)).drop(result_col)

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop the documents that contain any benchmark window."""
        scanned, result_col = self._scan(docs)
        return scanned.filter(col(result_col)["n_hit"] == 0).drop(result_col)

    def drop_spans(self, docs: DataFrame) -> DataFrame:
        """Remove the matched spans from ``text``, keeping every row. Null texts stay null."""
        scanned, result_col = self._scan(docs)
        return scanned.withColumn(
            "text", _remove_spans(col("text"), col(result_col)["spans"])
        ).drop(result_col)

    def _scan(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Return ``docs`` with an added struct column of match results, and that column's name."""
        windows = materialize(self._windows(), "benchmark-windows")
        index_bytes = (
            windows.agg(F.sum(octet_length("window") + _BYTES_PER_ENTRY)).first()[0]
            or 1
        )
        n_shards = math.ceil(index_bytes / self.max_index_bytes)

        result_col = unique_column_name(docs, "found")
        spans = array().cast(_SPANS_SCHEMA)
        item_ids = array()
        for shard in range(n_shards):
            if shard:
                docs = materialize(docs, "partly-scanned")
                spans = col(result_col)["spans"]
                item_ids = col(result_col)["item_ids"]
            scan = _make_scan_udf(
                windows.filter(
                    pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard
                )
            )
            docs = compute_once(
                docs,
                result_col,
                struct(scan("text", spans).alias("new"), item_ids.alias("old_ids")),
            )
            result = col(result_col)["new"]
            old_ids = col(result_col)["old_ids"]
            all_ids = sort_array(
                array_union(array_compact(result["item_ids"]), old_ids)
            )
            docs = docs.withColumn(result_col, result.withField("item_ids", all_ids))
        return docs, result_col

    def _windows(self) -> DataFrame:
        words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
        items = compute_once(
            self.benchmark.select("item_id", "text"), "words", words
        ).filter(size("words") > 0)
        starts = sequence(
            lit(1), greatest(size("words") - self.window_words + 1, lit(1))
        )
        windows = transform(
            starts,
            lambda start: array_join(F.slice("words", start, self.window_words), " "),
        )
        return items.select("item_id", explode(array_distinct(windows)).alias("window"))


def _make_scan_udf(windows: DataFrame):
    """Create a UDF that searches a text for ``windows`` and merges the matches with its previously found spans."""
    index = windows.sparkSession.sparkContext.broadcast(
        vars(_WindowIndex.of(windows.toArrow()))
    )
    id_type = windows.schema["item_id"].dataType.simpleString()

    def scan(texts: pa.Array, prior_spans: pa.ListArray) -> dict:
        return _WindowIndex(**index.value).scan(texts, prior_spans)

    return make_text_udf(
        scan,
        f"n_words long, n_hit long, item_ids array<{id_type}>, spans {_SPANS_SCHEMA}",
    )


@dataclass(frozen=True)
class _WindowIndex:
    """An index of (window, item) entries, sorted by hash. ``occupied`` flags the hash prefixes that are present."""

    hashes: np.ndarray
    windows: pa.Array
    items: np.ndarray
    item_ids: pa.Array
    widths: list[int]
    occupied: np.ndarray
    shift: int

    @classmethod
    def of(cls, entries: pa.Table) -> _WindowIndex:
        windows = entries["window"].combine_chunks().cast(pa.large_binary())
        hashes = np.zeros(len(windows), np.uint64)
        widths = set()
        for rows in slice_by_bytes(windows):
            words = WordBatch.of(windows[rows], _WORD_BYTES)
            starts = words.text_words[:-1]
            lengths = np.diff(words.text_words)
            widths.update(lengths.tolist())
            for width, window_hashes in enumerate(
                words.window_hashes(lengths.max(initial=1)), 1
            ):
                hashes[rows][lengths == width] = window_hashes[starts[lengths == width]]

        shift = 60 - len(windows).bit_length()
        occupied = np.zeros(1 << (64 - shift), bool)
        occupied[hashes >> shift] = True
        order = np.argsort(hashes)
        items = entries["item_id"].combine_chunks().dictionary_encode("encode")
        entry_items = items.indices.to_numpy()[order]
        return cls(
            hashes[order],
            windows.take(order),
            entry_items,
            items.dictionary,
            sorted(widths),
            occupied,
            shift,
        )

    def scan(self, texts: pa.Array, prior_spans: pa.ListArray) -> dict:
        words = WordBatch.of(texts, _WORD_BYTES)
        is_hit = np.zeros(len(words), bool)
        spans = prior_spans.flatten()
        text_offsets = np.repeat(
            words.text_words[:-1], prior_spans.value_lengths().to_numpy()
        )
        is_hit[
            concat_ranges(
                text_offsets + spans.field("first_word").to_numpy(),
                spans.field("n_words").to_numpy(),
            )
        ] = True

        n_items = max(len(self.item_ids), 1)
        text_items = np.empty(0, np.int64)
        hashes = words.window_hashes(max(self.widths, default=1))
        for width in self.widths:
            starts, entries = self._matches(words, hashes[width - 1], width)
            is_hit[starts[:, None] + np.arange(width)] = True
            text_items = np.union1d(
                text_items, self._text_items(words.text_of(starts), entries, n_items)
            )

        item_offsets = np.searchsorted(text_items // n_items, np.arange(len(texts) + 1))
        hits = np.flatnonzero(is_hit)
        return {
            "n_words": np.diff(words.text_words),
            "n_hit": np.diff(np.searchsorted(hits, words.text_words)),
            "item_ids": to_list_array(
                item_offsets, self.item_ids.take(text_items % n_items)
            ),
            "spans": _merge_hits_into_spans(words, hits),
        }

    def _matches(
        self, words: WordBatch, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and one index entry for each matching window of ``width`` words."""
        starts = np.flatnonzero(
            self.occupied.take((hashes >> self.shift).view(np.int64))
        )
        starts = starts[self._entries_with(hashes[starts])[1] > 0]
        starts = starts[words.text_of(starts) == words.text_of(starts + width - 1)]
        if not len(starts):
            return starts, starts
        candidates = concat_ranges(*self._entries_with(np.unique(hashes[starts])))
        match_indices = (
            pc.index_in(words.phrases(starts, width), self.windows.take(candidates))
            .fill_null(-1)
            .to_numpy()
        )
        return starts[match_indices >= 0], candidates[match_indices[match_indices >= 0]]

    def _text_items(
        self, text_indices: np.ndarray, entries: np.ndarray, n_items: int
    ) -> np.ndarray:
        """Pair each text with every item containing its matched window, encoded as ``text * n_items + item``."""
        text_indices, entries = np.divmod(
            np.unique(text_indices * len(self.hashes) + entries), len(self.hashes)
        )
        starts, counts = self._entries_with(self.hashes[entries])
        candidates = concat_ranges(starts, counts)
        is_equal = pc.equal(
            self.windows.take(candidates), self.windows.take(np.repeat(entries, counts))
        )
        return (np.repeat(text_indices, counts) * n_items + self.items[candidates])[
            is_equal.to_numpy(zero_copy_only=False)
        ]

    def _entries_with(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of the first entry and the entry count for each hash."""
        starts = np.searchsorted(self.hashes, hashes)
        return starts, np.searchsorted(self.hashes, hashes, side="right") - starts


def _merge_hits_into_spans(words: WordBatch, hits: np.ndarray) -> pa.ListArray:
    """Merge consecutive ``hits`` into a list of spans for each text."""
    runs = run_offsets(hits - np.arange(len(hits)), words.text_of(hits))
    first_word = hits[runs[:-1]]
    last_word = hits[runs[1:] - 1]
    text_indices = words.text_of(first_word)
    spans = {
        "first_word": first_word - words.text_words[text_indices],
        "n_words": last_word - first_word + 1,
        "start_byte": words.edges[2 * first_word] - words.text_bytes[text_indices],
        "end_byte": words.edges[2 * last_word + 1] - words.text_bytes[text_indices],
    }
    return to_list_array(
        np.searchsorted(first_word, words.text_words),
        pa.record_batch(spans).to_struct_array(),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched(data: Column) -> Column:
        starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
        ends = array_append(spans["start_byte"], length(data).cast("long"))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_unmatched)).otherwise(
        text
    )
