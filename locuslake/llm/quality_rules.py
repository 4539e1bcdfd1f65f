"""Rule-based quality filtering: per-document signals and per-host boilerplate line removal.

Uses only built-in Spark functions. Lines are counted by hash with partial aggregation, so a very
large host or a very frequent line doesn't skew a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.sqltext import column
from locuslake.llm.columns import (
    lookup_as_struct,
    bind_column,
    let,
    text_or_empty,
    with_result_columns,
)
from locuslake.operators.joins import lookup
from locuslake.runtime.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count, checked both before and after line removal.
        repeat_window: Size of the word n-grams used to detect repetition within a document.
        max_repeat_percent: Maximum percentage of a document's words in repeated n-grams.
        max_line_documents: Threshold on the number of a host's documents that contain a line.
        max_line_share: Threshold on the fraction of a host's documents that contain a line. A line
            is removed only if it exceeds both this and ``max_line_documents``.
        min_kept_percent: Minimum percentage of words that must remain after line removal.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_kept_percent: int = 40


def _split_words(text: Column) -> Column:
    # Splitting on a literal character is several times faster than regex-matching every word.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, n: int) -> Column:
    """How many words lie in a window of ``width`` words that the text holds more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)

    def find_repeats(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(ordered, i - 1)
            next_entry = F.get(ordered, i + 1)
            return (entry["0"] == prev_entry["0"]) | (entry["0"] == next_entry["0"])

        return F.sort_array(F.filter(ordered, is_duplicate)["1"])

    def count_covered(offsets: Column) -> Column:
        counts = F.transform(
            offsets, lambda pos, i: F.least(pos - F.get(offsets, i - 1), F.lit(n))
        )
        return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        ordered = F.sort_array(F.arrays_zip(ngrams.alias("0"), starts.alias("1")))
        return F.when(
            _count_duplicates(ngrams) > 0,
            let(let(ordered, find_repeats), count_covered),
        ).otherwise(0)

    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, n))
    )
    return F.when(F.size(words) > n, let(ngrams, count_repeated)).otherwise(0)


def _compute_quality_signals(text: Column, rules: QualityRules) -> Column:
    def build_signals(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(_split_words(text), build_signals)


def _hash_lines(docs: DataFrame, doc_key: Column, text: Column) -> DataFrame:
    """Return ``document``, ``line_no``, ``n_words`` and the ``line`` hash per non-blank line."""
    normalised = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    return (
        docs.select(doc_key.alias("document"), normalised.alias("text"))
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .select(
            "document",
            "line_no",
            F.explode(F.array(_split_words(F.col("line")))).alias("words"),
        )
        .filter(F.size("words") > 0)
        .selectExpr(
            "document", "line_no", "size(words) AS n_words", "xxhash64(words) AS line"
        )
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    doc_count = F.count_distinct("document.content")
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    candidates = line_counts.filter(F.col("documents") > rules.max_line_documents)
    is_frequent = F.col("documents") > rules.max_line_share * F.col("host_documents")
    return (
        lookup(candidates, host_counts, ["host"], "inner")
        .filter(is_frequent)
        .select("host", "line")
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute quality signals, remove per-host boilerplate lines and flag the documents to keep.

    Line matching ignores case, spacing and numeric values. Exact duplicates count as one document,
    so duplication alone doesn't make a text boilerplate. Rows with a null host are grouped as one
    host. A null text is treated as empty: all its counts are 0 and it fails. A count equal to its
    threshold passes. Time complexity is O(n log n) per text.

    Columns added for the original text:
        n_words, word_chars: Count and total length of the words, split on ASCII whitespace.
        n_symbols: Number of characters matching ``SYMBOL``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by repeated n-grams.
        base_failed: Whether the text has too few words or too many repeated words.

    Columns added for boilerplate removal:
        n_removed_lines, n_removed_words, clean_text: Removal counts and the remaining text.
        kept: Whether the document passed the base checks and has enough words remaining.
    """
    content = text_or_empty(text)
    doc_key = F.struct(
        F.xxhash64(column(host).cast("string")).alias("host"),
        F.xxhash64(content).alias("content"),
    )
    lines = materialize(_hash_lines(docs, doc_key, content))
    lines = lines.withColumn("host", F.col("document.host"))
    removals = (
        lookup(lines, _find_frequent_lines(lines, rules), ["host", "line"], "left_semi")
        .select("document", "line_no", "n_words")
        .distinct()
        .groupBy("document")
        .agg(
            F.collect_list("line_no").alias("lines"), F.sum("n_words").alias("n_words")
        )
    )

    # Compute signals before the join so the text is only shuffled if it is selected downstream.
    df, signals = bind_column(docs, _compute_quality_signals(content, rules))
    df, removed = lookup_as_struct(df, doc_key, removals)

    def drop_lines(all_lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed["lines"]
        )
        return F.array_join(F.transform(indices, lambda i: all_lines[i]), "\n")

    n_words = signals["n_words"]
    n_removed_words = F.coalesce(removed["n_words"], F.lit(0))
    is_repetitive = 100 * signals["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_kept = n_words - n_removed_words
    too_few_kept = (n_kept < rules.min_words) | (
        100 * n_kept < rules.min_kept_percent * n_words
    )
    cleaned = F.when(removed.isNull(), content).otherwise(
        let(F.split(content, "\n"), drop_lines)
    )
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_result_columns(
        docs,
        df,
        **{name: signals[name] for name in signal_names},
        base_failed=base_failed,
        kept=~base_failed & ~too_few_kept,
        n_removed_lines=F.coalesce(F.array_size(removed["lines"]), F.lit(0)).cast(
            "bigint"
        ),
        n_removed_words=n_removed_words,
        clean_text=cleaned,
    )
