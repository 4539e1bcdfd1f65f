"""Benchmark contamination detection using a prefix-filtered set join and Spark built-ins.

A benchmark window is a set of word shingles, each at a fixed offset. A document span missing at
most ``k`` of them must contain at least one of any ``k + 1``, so only the ``k + 1`` rarest in the
corpus (the window's *prefix*) are joined to the documents. Each match gives a candidate start
position. Candidates within the document bounds are verified against the window's words.

Documents are scanned without repartitioning. Only counts and matches are shuffled.
"""

import functools
import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.evaluation import prevent_filter_pushdown
from locuslake.functions.sqltext import column
from locuslake.llm.columns import (
    lookup_as_struct,
    bind_column,
    row_key,
    text_or_empty,
    with_result_columns,
)
from locuslake.operators.joins import SideTable, lookup
from locuslake.runtime.workspace import materialize

# Matches a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
SHINGLE_WORDS = 2
# Approximate rows per shard. Narrow numeric tables are broadcast one shard at a time.
SHARD_ROWS = 2_000_000


def _extract_words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _hash_shingle(start: Column, width: Column | int) -> Column:
    """Hash ``width`` consecutive elements of the ``words`` column, beginning at ``start``."""
    offsets = range(SHINGLE_WORDS)
    return F.xxhash64(
        *(F.when(F.lit(i) < width, F.get("words", start + i)) for i in offsets)
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``words`` and their hash ``window``."""
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.select(
            "item_id", prevent_filter_pushdown(words=_extract_words(F.col("text")))
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("words")
        )
        .distinct()
        .withColumn("window", F.xxhash64("words"))
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each window into ``n_shingles`` shingles, or one if it is shorter than a shingle."""
    length = F.size("words")
    width = F.least(length, F.lit(SHINGLE_WORDS))
    return windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), length - width))
    ).select(
        "window",
        "offset",
        length.alias("length"),
        width.alias("width"),
        (length - width + 1).alias("n_shingles"),
        _hash_shingle(F.col("offset"), width).alias("shingle"),
    )


def _build_document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per ``position`` and width. Spark doesn't copy ``words`` within a stage."""
    positions = documents.select("*", F.posexplode("words").alias("position", "word"))
    hashes = [
        _hash_shingle(F.col("position"), width) for width in widths or [SHINGLE_WORDS]
    ]
    shingle = F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    return positions.select("document", "words", "position", shingle.alias("shingle"))


def _join_and_reduce_shingles(
    shingles: DataFrame, table: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Broadcast-join a narrow table to the shingles by shard, materializing each reduced result."""
    table = materialize(table)
    num_shards = max(1, math.ceil(table.count() / SHARD_ROWS))
    shards = (
        table.filter(F.pmod("shingle", F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    results = [
        materialize(reduce_fn(shingles.join(F.broadcast(shard), "shingle")))
        for shard in shards
    ]
    return functools.reduce(DataFrame.union, results)


def _select_prefix_shingles(
    window_shingles: DataFrame, counts: DataFrame, percent: int
) -> DataFrame:
    """Select each window's prefix (its rarest shingles), dropping those absent from the corpus."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    max_missing = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    return (
        lookup(window_shingles, counts, ["shingle"])
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter((F.col("rank") <= max_missing + 1) & F.col("count").isNotNull())
        .select("shingle", "offset", "length", "window")
    )


def _meets_containment_threshold(
    candidate: Column, words: Column, percent: int
) -> Column:
    """Check that ``candidate`` has at least ``percent``% of ``words``'s shingles, by position."""
    width = F.least(F.size(words), F.lit(SHINGLE_WORDS))
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    matched = F.filter(
        starts, lambda i: F.slice(candidate, i, width) == F.slice(words, i, width)
    )
    return 100 * F.size(matched) >= percent * F.size(starts)


def _find_window_occurrences(
    documents: DataFrame, windows: SideTable, percent: int
) -> DataFrame:
    """Return ``document``, ``window``, ``start`` and ``length`` for each window occurrence."""
    window_shingles = _build_window_shingles(windows.rows)
    widths = [
        width for (width,) in window_shingles.select("width").distinct().collect()
    ]
    shingles = _build_document_shingles(documents, sorted(widths))
    vocabulary = window_shingles.select("shingle").distinct()
    counts = _join_and_reduce_shingles(
        shingles, vocabulary, lambda matches: matches.groupBy("shingle").count()
    )

    def verify_matches(matches: DataFrame) -> DataFrame:
        start = F.col("position") - F.col("offset")
        length = F.col("length")
        candidate_words = F.slice("words", start + 1, length)
        candidates = matches.filter(
            (start >= 0) & (start + length <= F.size("words"))
        ).select(
            "document",
            "window",
            start.alias("start"),
            "length",
            candidate_words.alias("found"),
        )
        return (
            windows.join_to(candidates, ["window"], "inner")
            .filter(
                _meets_containment_threshold(F.col("found"), F.col("words"), percent)
            )
            .select("document", "window", "start", "length")
        )

    return _join_and_reduce_shingles(
        shingles,
        _select_prefix_shingles(window_shingles, counts, percent),
        verify_matches,
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment_percent: int = 100,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Flag documents containing word windows from ``benchmark`` (columns ``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length that contains at least ``containment_percent`` of
    its shingles: 100 requires an identical sequence, and lower values allow word substitutions.
    Punctuation and ASCII case are ignored.

    Null text is treated as empty in both tables. Items sharing an id count as one item. Items with
    a null id produce matches but are omitted from ``item_ids``. Documents with null or duplicate
    ids are each evaluated on their own text. Shingle frequency ties are broken by lowest offset,
    which doesn't affect the result.

    Adds:
        n_words: Word count of the full text.
        hit_words: Sorted zero-based positions of the words covered by any match.
        item_ids: Ids of the items with a matching window, as sorted strings.
        contaminated: Whether the document has any match.
    """
    if window_words < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "window_words must be positive and containment_percent from 1 to 100"
        )
    items = benchmark.select(
        column("item_id").cast("string").alias("item_id"),
        text_or_empty("text").alias("text"),
    )
    item_windows = SideTable.of(_build_item_windows(items, window_words))
    windows = item_windows.narrowed(lambda df: df.select("window", "words").distinct())
    doc_key = row_key(key, text)
    documents = docs.select(
        prevent_filter_pushdown(
            document=doc_key, words=_extract_words(text_or_empty(text))
        )
    )
    occurrences = _find_window_occurrences(documents, windows, containment_percent)

    positions = occurrences.selectExpr(
        "document", "explode(sequence(start, start + length - 1)) AS position"
    )
    matched_items = item_windows.narrowed(
        lambda df: df.select("window", "item_id")
    ).join_to(occurrences.select("document", "window").distinct(), ["window"], "inner")
    hits = (
        positions.unionByName(matched_items.drop("window"), allowMissingColumns=True)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("position")).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )

    result_df, n_words = bind_column(
        docs, F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")
    )
    result_df, hit = lookup_as_struct(result_df, doc_key, hits)
    return with_result_columns(
        docs,
        result_df,
        n_words=n_words,
        hit_words=F.coalesce(hit["words"], F.array()),
        item_ids=F.coalesce(hit["items"], F.array()),
        contaminated=hit.isNotNull(),
    )
