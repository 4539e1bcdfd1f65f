"""Jobs that run the operators on an input folder's tables and return compact per-row reports.

The folder contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Large
results are reported as SHA-256 digests, which is enough to compare two runs.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.llm import byte_pairs
from locuslake.llm.decontamination import mark_contamination
from locuslake.llm.main_text import extract_main_text, fit_labeller
from locuslake.llm.minhash import MinHasher
from locuslake.llm.near_duplicates import group_near_duplicates
from locuslake.llm.personal_data import PATTERNS, fit_tagger, mask_personal_data
from locuslake.llm.pretokens import vocabulary_path
from locuslake.llm.quality_classifier import (
    CompressionClassifier,
    fit_classifier,
    score_quality,
)
from locuslake.llm.quality_rules import apply_quality_rules
from locuslake.llm.substrings import remove_repeated_passages
from locuslake.llm.token_counts import TokenCounter, count_tokens
from locuslake.llm.web_archives import locate_records, read_records, write_archives
from locuslake.runtime.workspace import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def token_counts(
    spark: SparkSession, folder: str, limit: int = 512, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counter = TokenCounter.from_file(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return count_tokens(_read_texts(spark, folder), counter).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and its keep flag after source boilerplate removal."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "clean_text")


def _is_held_out() -> Column:
    """Return a predicate for the 25% holdout split used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def trained_classifier(
    spark: SparkSession, labelled_folder: str
) -> CompressionClassifier:
    """Fit a quality classifier on a folder's documents and labels, excluding the holdout split."""
    labels = read_table(spark, labelled_folder, "labels").filter(~_is_held_out())
    return fit_classifier(_read_texts(spark, labelled_folder), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        _read_texts(spark, folder), trained_classifier(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(_read_texts(spark, folder), MinHasher(percent))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded bytes."""
    ranks = byte_pairs.read_ranks(vocabulary_path(RANK_FILE, tokenizer_dir))
    decimal_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return byte_pairs.encode(docs, ranks, decode_too=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests for verifying each document's token ids and encode/decode round trip."""
    return encode_and_decode(_read_texts(spark, folder), tokenizer_dir).drop(
        "token_ids"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to web archives with deduplicated payloads, and report the stored records."""
    pages = read_table(spark, folder, "pages")
    archives = write_archives(pages, table_path(spark, output, "pages"))
    digest = F.coalesce(F.sha1("payload"), F.substring_index("stated_digest", ":", -1))
    return read_records(locate_records(archives)).select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", parts)

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(pattern_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    docs = _read_texts(spark, folder)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return mask_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with site boilerplate removed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams and summarize matched items."""
    marked = mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(
    spark: SparkSession, folder: str, min_words: int = 35
) -> DataFrame:
    """Count words removed as repeated passages per document, and hash the remaining text."""
    return remove_repeated_passages(_read_texts(spark, folder), min_words).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
