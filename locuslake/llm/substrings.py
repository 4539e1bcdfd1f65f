"""Exact substring deduplication using suffix automata built from reference shards.

:mod:`locuslake.llm.passages` assigns each passage to the shard it can match. The passage is
streamed through that shard's automaton, and its matching statistics give the maximal spans to
remove. Hashes are only used for routing: every removal is based on an exact word match.

Automata for the most heavily loaded shards are broadcast, up to a size limit. The remaining shards
are co-partitioned with their passages, and skewed shards are salted across several tasks.
"""

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm.columns import lookup_as_struct, text_or_empty, with_result_columns
from locuslake.llm.passages import shard_passages
from locuslake.llm.suffix_automaton import SuffixAutomaton
from locuslake.llm.tasks import (
    to_arrow_schema,
    rows_to_batches,
    map_texts,
    batches_to_rows,
    broadcast_model,
)
from locuslake.operators.joins import lookup, shuffled_lookup
from locuslake.operators.names import unique_column_name
from locuslake.runtime.workspace import materialize

# Limits on the reference text size and shard count for broadcast automata. An automaton uses
# about 70 times as much memory as its text.
BROADCAST_TEXT_BYTES = 512 << 10
BROADCAST_SHARDS = 1000
# Target streamed bytes per task, which determines the number of salts for a shuffled shard.
STREAMED_BYTES_PER_TASK = 4 << 20

SPAN_SCHEMA = "digest binary, start int, end int"


def _build_automaton(reference: Iterable[tuple[bytes, int]]) -> SuffixAutomaton:
    return SuffixAutomaton((text.split(), copies) for text, copies in reference)


def _select_broadcast_shards(shard_sizes: DataFrame) -> list[int]:
    """Greedily select the largest shards whose reference text fits the broadcast limit."""
    selected = []
    remaining_bytes = BROADCAST_TEXT_BYTES
    by_size = shard_sizes.orderBy(
        F.desc(F.col("reference") + F.col("streamed")), "shard"
    )
    for row in by_size.take(BROADCAST_SHARDS):
        if row.reference <= remaining_bytes:
            selected.append(row.shard)
            remaining_bytes -= row.reference
    return selected


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    reference = (
        passages.filter("is_reference").select("shard", "text", "copies").collect()
    )
    shards = itertools.groupby(sorted(reference), itemgetter(0))
    automata = {
        shard: _build_automaton(row[1:] for row in rows) for shard, rows in shards
    }
    bc_automata = broadcast_model(passages.sparkSession, automata)
    schema = to_arrow_schema(SPAN_SCHEMA)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, digest, offset, text in batches_to_rows(batches, "text"):
            for start, end in bc_automata.value[shard].repeated_spans(
                text.split(), min_words
            ):
                yield digest, offset + start, offset + end

    return passages.select("shard", "digest", "offset", "text").mapInArrow(
        lambda batches: rows_to_batches(find_spans(batches), schema), SPAN_SCHEMA
    )


def _match_by_shuffle(
    passages: DataFrame, shard_sizes: DataFrame, min_words: int
) -> DataFrame:
    schema = to_arrow_schema(SPAN_SCHEMA)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Reference rows are sorted first within each (shard, salt) group.
        groups = itertools.groupby(
            batches_to_rows(batches, "text"), itemgetter(0, 1, 2)
        )
        for (_, salt, is_reference), rows in groups:
            if is_reference:
                rows = list(rows)
                automaton = _build_automaton(row[-2:] for row in rows)
                if salt:
                    continue
            for *_, digest, offset, text, _ in rows:
                for start, end in automaton.repeated_spans(text.split(), min_words):
                    yield digest, offset + start, offset + end

    task_counts = shard_sizes.select(
        "shard", F.ceil(F.col("streamed") / STREAMED_BYTES_PER_TASK).alias("tasks")
    )
    n_tasks = F.coalesce("tasks", F.lit(1))
    row_salt = F.array(F.pmod(F.xxhash64("digest", "offset"), n_tasks))
    salts = F.when(F.col("is_reference"), F.sequence(F.lit(0), n_tasks - 1)).otherwise(
        row_salt
    )
    return (
        lookup(passages, task_counts.filter("tasks > 1"), ["shard"])
        .withColumn("salt", F.explode(salts))
        .select("shard", "salt", "is_reference", "digest", "offset", "text", "copies")
        .repartition("shard", "salt")
        .sortWithinPartitions("shard", "salt", F.desc("is_reference"))
        .mapInArrow(
            lambda batches: rows_to_batches(find_spans(batches), schema), SPAN_SCHEMA
        )
    )


def _find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return sorted, possibly overlapping ``spans`` for each ``digest`` with repeated passages."""
    passages = shard_passages(texts, min_words)
    size = F.octet_length("text")
    is_reference = F.col("is_reference")
    shard_sizes = materialize(
        passages.groupBy("shard").agg(
            F.sum(F.when(is_reference, size).otherwise(0)).alias("reference"),
            F.sum(F.when(is_reference, 0).otherwise(size)).alias("streamed"),
        )
    )
    is_broadcast = F.col("shard").isin(_select_broadcast_shards(shard_sizes))
    spans = _match_by_broadcast(passages.filter(is_broadcast), min_words).union(
        _match_by_shuffle(passages.filter(~is_broadcast), shard_sizes, min_words)
    )
    sorted_spans = F.sort_array(F.collect_list(F.array("start", "end")))
    return spans.groupBy("digest").agg(sorted_spans.alias("spans"))


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple[int, int, bytes]:
    words, kept_words, cursor = text.split(), [], 0
    for start, end in spans or ():
        kept_words += words[cursor:start]
        cursor = max(cursor, end)
    kept_words += words[cursor:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, text: str = "text"
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that is repeated in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within one document, and duplicate rows count as separate occurrences. A null text has
    no words, and a text shorter than ``min_words`` keeps all of its words. Very long texts are
    distributed across many shards. Document ids are not used.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    content = text_or_empty(text)
    digest = F.unhex(F.sha2(content, 256))
    spans = _find_repeated_spans(
        docs.select(digest.alias("digest"), content.alias("text")), min_words
    )

    df, matched = lookup_as_struct(docs, digest, spans, shuffled_lookup)
    result_col = unique_column_name(df, "result")
    return_type = "n_words bigint, n_removed bigint, kept binary"
    df = df.withColumn(
        result_col, map_texts(_remove_spans, return_type, content, matched["spans"])
    )
    result = F.col(result_col)
    return with_result_columns(
        docs,
        df,
        n_words=result["n_words"],
        n_removed=result["n_removed"],
        kept_text=result["kept"].cast("string"),
    )
