"""Count BPE tokens without materializing them.

Each pre-token starts as a linked list of bytes. A min-heap yields the adjacent pair with the lowest
merge rank until none remain. The token count is the number of bytes minus the number of merges.
"""

import itertools
import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from locuslake.llm.columns import text_or_empty, with_struct_fields
from locuslake.llm.pretokens import SPLIT_PATTERN, Pretokenizer
from locuslake.llm.tasks import map_arrays, broadcast_model

# Vocabulary files store these bytes unchanged and map the rest, in order, to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Unsupported tokenizer options: they affect token counts and plain byte-level BPE doesn't use them.
MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Sentinel symbol for pre-token boundaries; it never merges. Lower symbol IDs are the raw bytes.
EDGE = 256
# Heap entries are packed integers: the position in this many low bits, the merge rank above them.
POSITION_BITS = 32


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer.

    Args:
        merges: Symbol pairs to merge, in ascending rank order.
        added_tokens: Strings that count as a single token wherever they occur.
    """

    def __init__(
        self, merges: Iterable[tuple[bytes, bytes]], added_tokens: Iterable[str] = ()
    ):
        symbol_ids = {bytes([byte]): byte for byte in range(256)} | {b"": EDGE}
        # keys[left][right] is a pair's heap key; merged[key] is the ID of the resulting symbol.
        self.keys: list[dict[int, int]] = [{} for _ in symbol_ids]
        self.merged: dict[int, int] = {}
        for rank, pair in enumerate(merges, start=1):
            symbols = *pair, b"".join(pair)
            left, right, merged = (
                symbol_ids.setdefault(symbol, len(symbol_ids)) for symbol in symbols
            )
            self.keys += [{} for _ in range(len(symbol_ids) - len(self.keys))]
            self.keys[left][right] = rank << POSITION_BITS
            self.merged[rank << POSITION_BITS] = merged
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")
        self.pretokenizer = Pretokenizer(SPLIT_PATTERN)

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``tokenizers`` JSON file, rejecting anything but plain byte-level BPE."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pretokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            (model["type"], pretokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pretokenizer["add_prefix_space"]
            or not pretokenizer.get("use_regex", True)
            or any(model.get(option) for option in MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = (
            tuple(s.translate(byte_decoder).encode("latin-1") for s in pair)
            for pair in pairs
        )
        return cls(merges, [token["content"] for token in added_tokens])

    def count(self, texts: Iterable[str]) -> list[int]:
        """Return the token count of each text, without adding BOS or EOS tokens."""
        split_texts = [self.added.split(text) for text in texts]
        counts = map(
            sum,
            self.pretokenizer.results(
                itertools.chain(*split_texts), self._count_pretokens
            ),
        )
        return [
            sum(itertools.islice(counts, len(parts))) + len(parts) - 1
            for parts in split_texts
        ]

    def _count_pretokens(self, pretokens: list[bytes]) -> Iterator[int]:
        keys = self.keys
        merged = self.merged
        position_mask = (1 << POSITION_BITS) - 1
        for pretoken in pretokens:
            count, symbols = len(pretoken), [*pretoken, EDGE]
            next_pos = [*range(1, count + 2)]
            prev_pos = [*range(-1, count)]
            # Current key of the pair starting at each position. Heap entries that differ are stale.
            pair_keys = [
                *map(dict.get, map(keys.__getitem__, pretoken), pretoken[1:]),
                None,
                None,
            ]
            heap = [key + pos for pos, key in enumerate(pair_keys) if key]
            heapify(heap)
            while heap:
                entry = heappop(heap)
                left = entry & position_mask
                if pair_keys[left] != (key := entry - left):
                    continue
                count -= 1
                predecessor = prev_pos[left]
                right = next_pos[left]
                successor = next_pos[left] = next_pos[right]
                prev_pos[successor], pair_keys[right] = left, None
                symbol = symbols[left] = merged[key]
                key = pair_keys[predecessor] = keys[symbols[predecessor]].get(symbol)
                if key:
                    heappush(heap, key + predecessor)
                key = pair_keys[left] = keys[symbol].get(symbols[successor])
                if key:
                    heappush(heap, key + left)
            yield count


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each document's full text, without a shuffle.

    Both are 0 for null or empty text. Pairs of equal rank merge left to right. Runtime is
    O(n log n) in the length of the longest pre-token, so very long texts need no special handling.
    """
    broadcast_counter = broadcast_model(docs.sparkSession, counter)

    def count_batch(texts: pa.Array) -> list[tuple[int, int]]:
        encoded = texts.to_pylist()
        counts = broadcast_counter.value.count(
            data.decode(errors="replace") for data in encoded
        )
        return list(zip(map(len, encoded), counts))

    sizes = map_arrays(
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        text_or_empty(text_col).cast("binary"),
    )
    return with_struct_fields(docs, sizes)
