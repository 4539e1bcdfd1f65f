"""Bounded corpus sampling for model training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm.columns import text_or_empty


def sample_excerpts(
    docs: DataFrame, text: str, max_excerpts: int, max_chars: int
) -> list[str]:
    """Sample up to ``max_excerpts`` distinct excerpts of at most ``max_chars`` characters.

    Each comes from a different text. Texts and offsets are chosen by hash, so the sample is
    independent of partitioning. Rows are downsampled within each task first, so the tasks return
    roughly ``max_excerpts`` rows in total, regardless of task count.
    """
    content = text_or_empty(text)
    sampling_modulus = max(1, math.ceil(docs.count() / max_excerpts))
    start = (
        F.pmod(F.hash(content), F.greatest(F.length(content) - max_chars, F.lit(1))) + 1
    )
    excerpts = (
        docs.filter(F.xxhash64(content) % sampling_modulus == 0)
        .select(F.substring(content, start, max_chars).alias("excerpt"))
        .distinct()
    )
    return [
        excerpt for (excerpt,) in excerpts.orderBy(F.hash("excerpt")).take(max_excerpts)
    ]
