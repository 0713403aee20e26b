"""Deduplicate passages across a corpus using content-defined chunking of lines.

A unique line cannot be part of a duplicate chunk, so it acts as a chunk boundary. Runs of repeated
lines are split at local minima of a rolling hash over their line hashes. These boundaries depend only
on nearby lines, so a passage is chunked the same way wherever it appears. Chunks are then grouped by
exact content, and only the first occurrence in each group is kept.

A passage may begin or end mid-chunk. To handle this, first occurrences of chunks (and only those) are
also compared as minimal subchunks (based on Kruus et al., "Bimodal Content Defined Chunking for
Backup Streams", 2010).

Every groupBy is partially aggregated before the shuffle, and no result is joined back on its grouping
key: only unique lines and first occurrences are joined back to their documents. Very frequent lines
and passages therefore do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quietdesk.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    unique_column_name,
    with_struct_fields,
    word_count,
)
from quietdesk.operators.costly import compute_once
from quietdesk.runtime.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame, *, radius: int = 1, lone_line_words: int = 50
) -> DataFrame:
    """Remove duplicate chunks from ``text``, and add ``n_lines``, ``n_lines_removed`` and ``n_chunks_removed``.

    Lines are split on line feeds and compared byte for byte. Chunks average ``2 * radius + 1`` lines.
    A chunk is removable if it has at least two lines with words, or a line of more than
    ``lone_line_words`` words, such as an unwrapped paragraph. The first occurrence is kept, ordered by
    ``doc_id`` and then by position in the text. Duplicate subchunks of the remaining chunks are removed
    by the same rule; they count towards ``n_lines_removed`` but not ``n_chunks_removed``.

    No rows are dropped. A null text stays null and has no lines; an empty text has one line. Rows with
    the same ``doc_id`` and ``text`` are treated as one document and get the same result.
    """
    if radius < 1:
        raise ValueError("radius must be at least 1")
    candidates = materialize(_find_candidate_chunks(docs, radius), "chunked-lines")
    chunks = materialize(
        _select_removable_chunks(candidates, lone_line_words), "line-chunks"
    )
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "removed")
    # The join key includes doc_id, so both joins read the same document columns and reuse one shuffle.
    keyed_docs = docs.withColumn(key_col, document_key())
    duplicates = _find_duplicate_chunks(
        keyed_docs.select("text", key_col), chunks.toDF(key_col, "chunks"), key_col
    )
    joined = keyed_docs.join(
        duplicates.toDF(key_col, removed_col), key_col, "left"
    ).withColumn("doc_id", col(key_col)["doc_id"])
    return with_struct_fields(
        joined, _remove_chunks(col("text"), coalesce(removed_col, array()))
    ).drop(key_col, removed_col)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _find_candidate_chunks(docs: DataFrame, radius: int) -> DataFrame:
    """Return the candidate duplicate ``chunks`` (``first`` line, ``length``) for each document ``key``.

    Also includes per-line ``hashes`` and word counts (``words``), and the indices of repeated lines (``places``).
    """
    hashes = transform(_split_lines(col("text")), lambda line: xxhash64(line)).alias(
        "hashes"
    )
    word_counts = transform(_split_lines(col("text")), word_count).alias("words")
    hashed_docs = materialize(
        docs.select(document_key().alias("key"), hashes, word_counts).dropDuplicates(
            ["key"]
        ),
        "line-hashes",
    )

    lines = hashed_docs.select(
        "key.*", posexplode("hashes").alias("place", "line")
    ).groupBy("line")
    key_fields = hashed_docs.schema["key"].dataType.names
    lines = lines.agg(
        count("*").alias("n"),
        *(first(field).alias(field) for field in [*key_fields, "place"]),
    )
    unique_lines = lines.filter(col("n") == 1).groupBy(struct(*key_fields).alias("key"))
    candidates = hashed_docs.join(
        unique_lines.agg(collect_list("place").alias("unique")), "key", "left"
    )

    line_indices = sequence(lit(0), size("hashes") - 1)
    candidates = compute_once(
        candidates, "places", array_except(line_indices, coalesce("unique", array()))
    )
    candidates = candidates.filter(size("places") > 0)
    return candidates.drop("unique").withColumn(
        "chunks", _split_into_chunks(col("hashes"), col("places"), radius)
    )


def _split_into_chunks(hashes: Column, line_indices: Column, radius: int) -> Column:
    """Split the lines at ``line_indices`` into chunks, at index gaps and at local minima of the rolling hash."""

    def rolling_hash(line_idx: Column) -> Column:
        return xxhash64(get(hashes, line_idx - 1), get(hashes, line_idx))

    def is_chunk_start(index: Column) -> Column:
        line_idx = line_indices[index]

        def is_contiguous(offset: int) -> Column:
            return get(line_indices, index + offset).eqNullSafe(line_idx + offset)

        neighbor_hashes = [
            rolling_hash(line_idx + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        return ~is_contiguous(-1) | (
            is_contiguous(-2)
            & is_contiguous(1)
            & (rolling_hash(line_idx) < least(*neighbor_hashes))
        )

    def build_chunks(starts: Column) -> Column:
        def build_chunk(start: Column, chunk_idx: Column) -> Column:
            end = coalesce(get(starts, chunk_idx + 1), size(line_indices))
            return _make_chunk(line_indices[start], end - start)

        return transform(starts, build_chunk)

    return let(
        F.filter(sequence(lit(0), size(line_indices) - 1), is_chunk_start), build_chunks
    )


def _make_chunk(start: Column, length: Column | int) -> Column:
    return struct(start.alias("first"), lit(length).alias("length"))


def _chunk_line_indices(chunks: Column, lines_before: int = 0) -> Column:
    ranges = transform(
        chunks,
        lambda c: sequence(c["first"] - lines_before, c["first"] + c["length"] - 1),
    )
    return array_distinct(flatten(ranges))


def _slice_by_chunk(line_values: Column | str, chunk: Column) -> Column:
    return F.slice(line_values, chunk["first"] + 1, chunk["length"])


def _select_removable_chunks(candidates: DataFrame, lone_line_words: int) -> DataFrame:
    """Return each document's ``chunks`` to compare: removable ``whole`` chunks, and subchunks of retained ones."""

    def is_removable(chunk: Column) -> Column:
        word_counts = _slice_by_chunk("words", chunk)
        return (size(array_remove(word_counts, 0)) > 1) | (
            array_max(word_counts) > lone_line_words
        )

    def with_digest(chunk: Column) -> Column:
        return struct(
            chunk.alias("chunk"),
            xxhash64(_slice_by_chunk("hashes", chunk)).alias("digest"),
        )

    def with_whole_flag(chunks: Column, is_whole: bool) -> Column:
        return transform(chunks, lambda chunk: chunk.withField("whole", lit(is_whole)))

    multiline_chunks = F.filter("chunks", lambda chunk: chunk["length"] > 1)
    by_digest = candidates.select(
        "key", inline(transform(multiline_chunks, with_digest))
    ).groupBy("digest")
    first_occurrences = by_digest.agg(
        F.min(struct("key", "chunk")).alias("first")
    ).select("first.*")
    joined = candidates.join(
        first_occurrences.groupBy("key").agg(collect_list("chunk").alias("new")),
        "key",
        "left",
    )

    whole_chunks = F.filter("chunks", is_removable)
    retained_chunks = concat(
        coalesce("new", array()),
        F.filter(multiline_chunks, lambda chunk: ~is_removable(chunk)),
    )
    chunks = concat(
        with_whole_flag(whole_chunks, True),
        with_whole_flag(
            _find_minimal_subchunks(retained_chunks, whole_chunks, lone_line_words),
            False,
        ),
    )
    return (
        compute_once(joined, "chunks", chunks)
        .filter(size("chunks") > 0)
        .select("key", "chunks")
    )


def _find_minimal_subchunks(
    retained_chunks: Column, whole_chunks: Column, lone_line_words: int
) -> Column:
    """Return the shortest removable subchunks in and around ``retained_chunks``, excluding ``whole_chunks``.

    A subchunk is one long line, two adjacent lines with words, or two such lines separated by a blank line.
    """

    def word_count_at(line_idx: Column) -> Column:
        return get("words", line_idx)

    def find_by_length(
        length: int, starts: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        whole_chunk_starts = F.filter(
            whole_chunks, lambda chunk: chunk["length"] == length
        )["first"]
        candidate_starts = array_intersect(
            starts, transform("places", lambda end: end - (length - 1))
        )
        valid_starts = array_except(
            F.filter(candidate_starts, predicate), whole_chunk_starts
        )
        return transform(valid_starts, lambda start: _make_chunk(start, length))

    def build_subchunks(starts: Column) -> Column:
        return concat(
            find_by_length(1, starts, lambda i: word_count_at(i) > lone_line_words),
            find_by_length(
                2, starts, lambda i: (word_count_at(i) > 0) & (word_count_at(i + 1) > 0)
            ),
            find_by_length(
                3,
                starts,
                lambda i: (word_count_at(i) > 0)
                & (word_count_at(i + 1) == 0)
                & (word_count_at(i + 2) > 0),
            ),
        )

    return let(
        array_intersect(_chunk_line_indices(retained_chunks, lines_before=2), "places"),
        build_subchunks,
    )


def _find_duplicate_chunks(
    texts: DataFrame, chunks: DataFrame, key_col: str
) -> DataFrame:
    """Return each document's chunks whose exact content occurs earlier in the corpus."""

    def extract_contents(lines: Column) -> Column:
        def with_content(chunk: Column) -> Column:
            return struct(
                chunk.alias("chunk"),
                array_join(_slice_by_chunk(lines, chunk), "\n").alias("content"),
            )

        return transform("chunks", with_content)

    chunk_contents = texts.join(chunks, key_col).select(
        key_col, inline(let(_split_lines(col("text")), extract_contents))
    )
    first_occurrences = (
        chunk_contents.groupBy("content")
        .agg(F.min(struct(key_col, "chunk")).alias("first"))
        .select("first.*")
    )
    duplicates = chunks.select(key_col, explode("chunks").alias("chunk")).subtract(
        first_occurrences
    )
    return duplicates.groupBy(key_col).agg(collect_list("chunk"))


def _remove_chunks(text: Column, chunks: Column) -> Column:
    def build_result(lines: Column) -> Column:
        removed_indices = _chunk_line_indices(chunks)
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), removed_indices),
            lambda i: lines[i],
        )
        return struct(
            when(size(chunks) > 0, array_join(retained_lines, "\n"))
            .otherwise(text)
            .alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            size(removed_indices).cast("long").alias("n_lines_removed"),
            size(F.filter(chunks, lambda chunk: chunk["whole"]))
            .cast("long")
            .alias("n_chunks_removed"),
        )

    return let(_split_lines(text), build_result)
