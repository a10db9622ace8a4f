"""Deduplicate runs of lines across a corpus using winnowing.

Following Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003):

1. Hash every n-gram of lines and select the minimum hash in each window of ``min_run`` lines as a
   *fingerprint*. Identical windows select the same one, so repeated runs are guaranteed to share a fingerprint.
2. Semi-join positions on their fingerprints, dropping those whose fingerprint occurs only once.
3. Extend the remaining positions backwards and forwards to every enclosing window of ``min_run`` lines, and
   match each window to its earliest occurrence. Positions are never compared pairwise, so a passage that
   appears in a third of the corpus costs no more than any other.
4. Also match every shorter window with at least ``min_words`` words, since a line can be a whole paragraph.
   These windows need no extension and therefore skip the join.
5. Merge overlapping matches into complete runs and remove them from the text.

Only hashes and positions are shuffled until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.llm.columns import (
    bind_once,
    index_range,
    null_to_empty,
    slice_array,
    unique_column_name,
    with_group_min_and_size,
    word_count,
)
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_runs(
    docs: DataFrame,
    min_run: int = 3,
    ngram_size: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
) -> DataFrame:
    """Remove repeated runs of lines, adding ``n_lines`` (original count) and ``removed_lines`` (0-based indices).

    A run is a sequence of at least ``min_run`` consecutive lines, or of one or more with at least ``min_words``
    words. A line is removed if it belongs to a run that also occurs earlier, either in the same document or
    in one with a lower id (nulls last, ties broken by text hash). The first occurrence of every line is
    therefore kept. Runs are compared by 64-bit hashes of their trimmed lines. Blank lines are ignored when
    matching and are removed only from inside a run. ``ngram_size``, the number of lines per n-gram, trades
    the number of fingerprints against their selectivity and does not affect the result.

    Null text stays null and has no lines; other text may become empty. Rows with the same id and text count as
    one document and get the same result. Other columns are preserved; existing columns with an output name are
    overwritten.
    """
    if not 1 <= ngram_size <= min_run:
        raise ValueError("gram_lines must be from 1 to min_run")
    document_key = struct(
        col(doc_id).isNull().alias("unnamed"),
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )
    candidates = bind_once(
        _hash_lines(text),
        lambda lines: concat(
            _winnow_fingerprints(lines, min_run, ngram_size),
            *[
                _windows_with_min_words(lines, length, min_words)
                for length in range(1, min_run)
            ],
        ),
    )
    positions_df = materialize(
        docs.select(document_key.alias("document"), text).select(
            "document", inline(candidates)
        )
    )
    fingerprints_df = positions_df.filter("fingerprint is not null")
    short_runs_df = positions_df.filter("fingerprint is null")
    repeated_fingerprints_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    windows_df = _extend_fingerprints(
        lookup_join(
            fingerprints_df, repeated_fingerprints_df, ["fingerprint"], "left_semi"
        ).unionByName(short_runs_df),
        min_run,
    )
    duplicates_df = with_group_min_and_size(
        materialize(windows_df), ["hash"], "place"
    ).filter("place != least")

    key_col = unique_column_name(docs, "document")
    removed_col = unique_column_name(docs, "removed")
    line_numbers_df = duplicates_df.select(
        col("place.document").alias(key_col),
        explode(sequence("place.first_line", "last_line")).alias("number"),
    )
    removals_df = materialize(
        line_numbers_df.groupBy(key_col).agg(
            sort_array(collect_set("number")).alias(removed_col)
        )
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_indices = array_except(index_range(size(lines)), removed_col)
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    lines = split(text, "\n")
    output_columns = {
        text: when(col(removed_col).isNull(), col(text)).otherwise(
            bind_once(lines, drop_duplicate_lines)
        ),
        "n_lines": coalesce(array_size(lines), lit(0)),
        "removed_lines": coalesce(removed_col, array().cast("array<int>")),
    }
    return (
        lookup_join(docs.withColumn(key_col, document_key), removals_df, [key_col])
        .withColumns(output_columns)
        .drop(key_col, removed_col)
    )


def _hash_lines(text: str) -> Column:
    """Return the line ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        fields = (
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count(line).alias("words"),
        )
        return when(line != "", struct(*fields))

    trimmed = transform(
        split(null_to_empty(text), "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    return array_compact(transform(trimmed, hash_line))


def _winnow_fingerprints(lines: Column, min_run: int, ngram_size: int) -> Column:
    """Select each window's minimum n-gram hash (rightmost on ties), with the ``nearby`` lines needed to extend it."""
    window_size = min_run - ngram_size + 1

    def hash_ngram(i: Column) -> Column:
        return struct(
            xxhash64(slice_array(lines, i, i + ngram_size)["hash"]).alias("hash"),
            (-i).alias("minus_at"),
        )

    def find_window_minima(ngrams: Column) -> Column:
        return transform(
            index_range(size(ngrams) - window_size + 1),
            lambda i: array_min(slice_array(ngrams, i, i + window_size)),
        )

    def drop_consecutive_duplicates(minima: Column) -> Column:
        return F.filter(
            minima, lambda minimum, i: ~minimum.eqNullSafe(get(minima, i - 1))
        )

    def build_candidate(minimum: Column) -> Column:
        position = -minimum["minus_at"]
        context_lines = slice_array(
            lines,
            greatest(position - window_size + 1, lit(0)),
            least(position + min_run, size(lines)),
        )
        return struct(
            minimum["hash"].alias("fingerprint"), context_lines.alias("nearby")
        )

    ngrams = transform(index_range(size(lines) - ngram_size + 1), hash_ngram)
    return transform(
        bind_once(bind_once(ngrams, find_window_minima), drop_consecutive_duplicates),
        build_candidate,
    )


def _windows_with_min_words(lines: Column, length: int, min_words: int) -> Column:
    """Return each ``length``-line window with at least ``min_words`` words as ``nearby``, with a null fingerprint."""

    def build_candidate(window: Column) -> Column:
        n_words = aggregate(
            window["words"], lit(0).cast("long"), lambda total, count: total + count
        )
        candidate = struct(
            lit(None).cast("long").alias("fingerprint"), window.alias("nearby")
        )
        return when(n_words >= min_words, candidate)

    windows = transform(
        index_range(size(lines) - length + 1),
        lambda i: slice_array(lines, i, i + length),
    )
    return array_compact(transform(windows, build_candidate))


def _extend_fingerprints(positions_df: DataFrame, min_run: int) -> DataFrame:
    """Return the ``place``, ``last_line`` and ``hash`` of every ``min_run``-line window around a fingerprint.

    Candidates with fewer than ``min_run`` lines qualified by word count and are used as a single window.
    """
    length = least(size("nearby"), lit(min_run))
    windows = transform(
        index_range(size("nearby") - length + 1),
        lambda i: F.slice("nearby", i + 1, length),
    )
    lines = col("lines")
    return positions_df.select("document", explode(windows).alias("lines")).select(
        struct("document", lines[0]["number"].alias("first_line")).alias("place"),
        element_at(lines, -1)["number"].alias("last_line"),
        xxhash64(lines["hash"]).alias("hash"),
    )
