"""Finding documents with equal texts by their recipes of content-defined chunks.

A text is cut after every pair of words whose hash has a chosen remainder, so equal passages give equal
chunks wherever they stand. Each distinct chunk gets an identifier that is *verified*: chunks with one
hash are compared byte for byte, and numbered apart if they differ. A document's *recipe* is the list of
its chunks' identifiers, and two texts are equal exactly if their recipes are.

Text crosses the network once, as chunks of which each task sends every distinct one a single time. All
later steps move identifiers only. Everything is expressed in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from playtally.llm.columns import (
    bind_once,
    null_to_empty,
    slice_array,
    unique_column_name,
    with_group_min_and_size,
)
from playtally.operators.joins import lookup_join
from playtally.scratch import materialize

# Any run of white space other than a single space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = 128,
    hash_bits: int = 64,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``.

    Texts are equal if they are identical once every run of white space is one space; null is the empty
    text. Of each group the document with the least id is kept, null ids coming last. Rows that agree in
    id and text are one document and are reported once; ``text_sha256``, the digest of the evened text,
    tells apart different texts under one id. Other columns are ignored, and no rows give no rows.

    Chunks have ``chunk_words`` words on average. Neither that nor ``hash_bits`` changes which texts are equal.
    """
    texts = docs.select(
        col(doc_id).alias("doc_id"), _normalise_whitespace(text).alias("text")
    )
    chunks = texts.select(
        _document_key(col("doc_id"), col("text")).alias("document"), "text"
    ).select(
        "document",
        posexplode(_split_into_chunks(col("text"), chunk_words)).alias(
            "position", "chunk"
        ),
    )
    chunks = chunks.withColumn(
        "hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    )

    identified = lookup_join(
        chunks, materialize(_find_hash_collisions(chunks)), ["hash", "chunk"]
    ).fillna({"variant": 0})
    step = struct("position", struct("hash", "variant").alias("identifier"))
    recipes = identified.groupBy("document").agg(
        sort_array(collect_set(step))["identifier"].alias("recipe")
    )
    return with_group_min_and_size(materialize(recipes), ["recipe"], "document").select(
        "document.doc_id",
        col("least.doc_id").alias("keep_id"),
        "group_size",
        (col("document") == col("least")).alias("kept"),
        "document.text_sha256",
        size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each document that ``find_exact_copies`` keeps, with all its columns unchanged.

    Of several rows that are the same document, a hash of their values picks one.
    """
    key = unique_column_name(docs, "document")
    rank = unique_column_name(docs, "rank")
    kept = find_exact_duplicates(docs, doc_id=doc_id, text=text).filter("kept")
    values = xxhash64(
        *(docs[position].cast("string") for position in range(len(docs.columns)))
    )
    return (
        docs.withColumn(
            key,
            struct(
                col(doc_id).alias("doc_id"),
                sha2(_normalise_whitespace(text), 256).alias("text_sha256"),
            ),
        )
        .withColumn(rank, row_number().over(Window.partitionBy(key).orderBy(values)))
        .filter(col(rank) == 1)
        .join(kept.select(struct("doc_id", "text_sha256").alias(key)), key, "left_semi")
        .drop(key, rank)
    )


def _normalise_whitespace(text: str) -> Column:
    return regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _document_key(doc_id: Column, evened: Column) -> Column:
    """What identifies a document, in the order in which documents are preferred."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        sha2(evened, 256).alias("text_sha256"),
    )


def _split_into_chunks(evened: Column, chunk_words: int) -> Column:
    """One or more pieces that give the text back when joined by spaces."""

    def cut_up(words: Column) -> Column:
        def is_cut(at: Column) -> Column:
            pair = xxhash64(get(words, at - 2), get(words, at - 1))
            return (pair % chunk_words == 0) | (at == 0) | (at == size(words))

        def between(cuts: Column) -> Column:
            starts, ends = (F.slice(cuts, first, size(cuts) - 1) for first in (1, 2))
            return zip_with(
                starts,
                ends,
                lambda start, end: concat_ws(" ", slice_array(words, start, end)),
            )

        return bind_once(F.filter(sequence(lit(0), size(words)), is_cut), between)

    return bind_once(split(evened, " "), cut_up)


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """``hash, variant, chunk`` for the chunks whose hash belongs to a lesser chunk too. All others are variant 0."""
    spellings = chunks.groupBy("hash").agg(
        sort_array(collect_set("chunk")).alias("chunks")
    )
    numbered = spellings.filter(size("chunks") > 1).select(
        "hash", posexplode("chunks").alias("variant", "chunk")
    )
    return numbered.filter("variant > 0")
