"""Main text extraction from web pages using a recurrent block labeller.

Each leaf block is embedded from its tag path and hashed words. A bidirectional LSTM processes the
page's full block sequence, so each block is classified in context: a two-word paragraph inside an
article is retained, while a long comment after the article is dropped.
"""

import itertools
import random
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locuslake.llm.columns import text_or_empty, with_result_columns
from locuslake.llm.excerpts import sample_excerpts
from locuslake.llm.html_blocks import Block, leaf_blocks
from locuslake.llm.page_examples import generate_synthetic_pages
from locuslake.llm.recurrent import BiLstm, minimise_with_adam, random_weights
from locuslake.llm.tasks import map_arrays

PATH_FEATURES, WORD_FEATURES, HIDDEN = 24, 4, 16
WORD_BUCKETS = 1024
# Minimum number of training blocks a path token must appear in to get an embedding.
MIN_TOKEN_BLOCKS = 12
EXCERPT_CHARS = 2000

# A page's blocks and the texts of its main-content blocks.
LabelledPage = tuple[list[Block], set[str]]


def _path_tokens(block: Block) -> Iterator[str]:
    """Yield the tags and names in a block's path, followed by its own feature tokens."""
    yield from sorted(block.path)
    yield f"leaf:{block.tag}"
    yield f"length:{min(len(block.text).bit_length(), 10)}"
    yield f"linked:{round(3 * block.linked)}"
    yield f"climb:{min(block.climb, 4)}"
    yield f"first:{block.text.lstrip('0123456789 ').partition(' ')[0].lower()}"


class _Bags(NamedTuple):
    """One non-empty embedding bag per block, as flattened indices (``rows``) and bag ``sizes``."""

    rows: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, bags: list[list[int]]) -> "_Bags":
        indices = np.fromiter(itertools.chain.from_iterable(bags), np.int64)
        return cls(indices, np.fromiter(map(len, bags), np.int64))

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the embeddings in each bag. Returns an array of shape (features, blocks)."""
        return np.add.reduceat(
            embeddings[:, self.rows], np.cumsum(self.sizes) - self.sizes, axis=1
        )

    def gradient(self, d_sums: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        d_tokens = np.repeat(d_sums, self.sizes, axis=1)
        return np.array(
            [np.bincount(self.rows, grad, embeddings.shape[1]) for grad in d_tokens]
        )


class BlockLabeller:
    """Classifies blocks as main content or boilerplate.

    Args:
        examples: Training pairs of (HTML, main text), with one line of main text per block.
    """

    def __init__(
        self,
        examples: Sequence[tuple[str, str]],
        steps: int = 450,
        batch: int = 24,
        seed: int = 0,
    ) -> None:
        parsed = (
            (leaf_blocks(html), set(main_text.split("\n")))
            for html, main_text in examples
        )
        pages = sorted(
            (page for page in parsed if page[0]), key=lambda page: len(page[0])
        )
        if not pages:
            raise ValueError("no example has any text")
        counts = Counter(
            t for blocks, _ in pages for block in blocks for t in _path_tokens(block)
        )
        frequent_tokens = (
            token for token, count in counts.items() if count >= MIN_TOKEN_BLOCKS
        )
        # Index 0 is reserved and included in every path bag, so no bag is empty.
        self.tokens = {
            token: index for index, token in enumerate(frequent_tokens, start=1)
        }
        rng = np.random.default_rng(seed)
        self.path_table = random_weights(rng, 0.05, PATH_FEATURES, len(self.tokens) + 1)
        self.word_table = np.zeros((WORD_FEATURES, WORD_BUCKETS), np.float32)
        self.network = BiLstm(rng, PATH_FEATURES + WORD_FEATURES, HIDDEN, 1)
        self._train(
            [pages[i : i + batch] for i in range(0, len(pages), batch)], steps, seed
        )

    def _bags(self, pages: Sequence[list[Block]]) -> tuple[_Bags, _Bags, np.ndarray]:
        """Build path token bags, word bags and a (page, step) mask of non-padding positions."""
        blocks = list(itertools.chain.from_iterable(pages))
        paths = [
            [0, *filter(None, map(self.tokens.get, _path_tokens(b)))] for b in blocks
        ]
        hashes, sizes = _Bags.of(
            [list(map(zlib.crc32, b.text.encode().split())) for b in blocks]
        )
        lengths = np.array([len(page) for page in pages])
        mask = np.arange(lengths.max()) < lengths[:, None]
        return _Bags.of(paths), _Bags(hashes % WORD_BUCKETS, sizes), mask

    def _inputs(self, paths: _Bags, words: _Bags, mask: np.ndarray) -> np.ndarray:
        vectors = [
            paths.sums(self.path_table),
            words.sums(self.word_table) / self._damped(words),
        ]
        inputs = np.zeros((PATH_FEATURES + WORD_FEATURES, *mask.shape), np.float32)
        inputs[:, mask] = np.concatenate(vectors)
        return inputs.transpose(2, 0, 1)

    @staticmethod
    def _damped(words: _Bags) -> np.ndarray:
        """Return smoothed mean-pooling denominators, so no single word dominates a short block."""
        return words.sizes + 16

    def _train(self, batches: list[list[LabelledPage]], steps: int, seed: int) -> None:
        rng, encoded_batches = random.Random(seed), []
        for pages in batches:
            labels = np.array(
                [block.text in main for blocks, main in pages for block in blocks]
            )
            encoded_batches.append(
                (*self._bags([blocks for blocks, _ in pages]), labels)
            )

        def compute_gradients() -> list[np.ndarray]:
            paths, words, mask, labels = rng.choice(encoded_batches)
            inputs = self._inputs(paths, words, mask)
            scores, backward = self.network.traced_scores(inputs, mask.T)
            d_scores = np.zeros(mask.shape, np.float32)
            d_scores[mask] = (1 + np.tanh(scores[:, 0].T[mask] / 2)) / 2 - labels
            d_network, d_inputs = backward(d_scores.T[:, None])
            d_paths, d_words = np.split(
                d_inputs.transpose(1, 2, 0)[:, mask], [PATH_FEATURES]
            )
            return [
                paths.gradient(d_paths, self.path_table),
                words.gradient(d_words / self._damped(words), self.word_table),
                *d_network,
            ]

        minimise_with_adam(
            [self.path_table, self.word_table, *self.network.parameters],
            compute_gradients,
            steps,
        )

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Extract the main text from each HTML page, independently of other pages in the batch."""
        parsed = list(map(leaf_blocks, pages))
        texts = [""] * len(pages)

        def get_length_bucket(page_index: int) -> int:
            return len(parsed[page_index]).bit_length()

        # Batch pages of similar length so that padding at most doubles the work.
        sorted_indices = sorted(
            filter(get_length_bucket, range(len(pages))), key=get_length_bucket
        )
        for _, batch_indices in itertools.groupby(sorted_indices, get_length_bucket):
            batch_indices = list(batch_indices)
            paths, words, mask = self._bags([parsed[i] for i in batch_indices])
            scores = self.network.scores(self._inputs(paths, words, mask), mask.T)
            for i, is_main in zip(batch_indices, scores[:, 0].T > 0):
                texts[i] = "\n".join(
                    b.text for b in itertools.compress(parsed[i], is_main)
                )
        return texts


def fit_labeller(
    pages: DataFrame,
    max_excerpts: int = 200,
    num_examples: int = 2000,
    html: str = "html",
) -> BlockLabeller:
    """Train a labeller on synthetic layouts filled with corpus words. No labels are required.

    Words are sampled from ``EXCERPT_CHARS``-character excerpts of at most ``max_excerpts`` pages,
    chosen by hash. If labelled pages are available, construct a :class:`BlockLabeller` directly.
    """
    excerpts = sample_excerpts(pages, html, max_excerpts, EXCERPT_CHARS)
    blocks = itertools.chain.from_iterable(map(leaf_blocks, excerpts))
    return BlockLabeller(
        generate_synthetic_pages(
            [word for b in blocks for word in b.text.split()], num_examples
        )
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main-content blocks in page order, one per line.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to a single space. Null HTML and pages without main content yield an empty string.
    Every block is labelled, with no limit on page length. No shuffle is needed.
    """

    def extract_batch(encoded: pa.Array) -> list[str]:
        return labeller.main_texts(
            [data.decode(errors="replace") for data in encoded.to_pylist()]
        )

    main_text = map_arrays(extract_batch, "string", text_or_empty(html).cast("binary"))
    return with_result_columns(pages, pages, text=main_text)
