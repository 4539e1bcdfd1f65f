"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes a session, the previous stage's output, and the input directory, which contains
``labels`` and ``benchmark``. All stages except the last preserve their input columns. See each
operator's docstring for how it handles nulls, duplicates and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.llm.columns import apply_with_passthrough_columns
from locuslake.llm.decontamination import mark_contamination
from locuslake.llm.jobs import encode_and_decode, read_table, trained_classifier
from locuslake.llm.minhash import MinHasher
from locuslake.llm.near_duplicates import drop_near_duplicates
from locuslake.llm.personal_data import fit_tagger, mask_personal_data
from locuslake.llm.quality_classifier import score_quality
from locuslake.runtime.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    classifier = trained_classifier(spark, sf_dir)
    return apply_with_passthrough_columns(
        docs, lambda df: score_quality(df, classifier).filter("predicted = 1")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, MinHasher(percent=80, shingle_words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_with_passthrough_columns(
        docs, lambda df: mark_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def mask_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` if present."""
    tagger = fit_tagger(docs)

    def mask_pii(df: DataFrame) -> DataFrame:
        return mask_personal_data(df, tagger).withColumn("text", F.col("masked_text"))

    masked_df = apply_with_passthrough_columns(docs, mask_pii)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with hashes of the ids and of the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_texts),
    ("byte_pair_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
