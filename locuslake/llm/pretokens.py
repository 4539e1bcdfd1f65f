"""Pre-tokenization and pre-token caching shared by the byte-level tokenizers."""

import itertools
import os
import re
from collections.abc import Callable, Iterable
from operator import not_

import regex

# The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The tokenizer libraries treat them as symbols.
NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_CLASS = re.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), NEWER_CHARACTERS
)
# Match one wide range first, since scanning for the many narrow ranges is slow.
NEWER_CHARACTER = re.compile(
    f"[{_NEWER_CLASS[0]}-{_NEWER_CLASS[-1]}](?<=[{_NEWER_CLASS}])"
)

MEMO_ENTRIES = 500_000
MAX_CACHED_PRETOKEN_CHARS = 32


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pretokenizer:
    """Splits texts into pre-tokens and applies a function to them, caching the results.

    When the cache is full, the newest entries are evicted, since frequent pre-tokens appear early.
    """

    def __init__(self, pattern: str) -> None:
        self.splitter = regex.compile(pattern)
        self.memo = {}

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens by matching the pattern."""
        masked, n_replaced = NEWER_CHARACTER.subn("\N{REPLACEMENT CHARACTER}", text)
        if n_replaced:
            return [
                text[match.start() : match.end()]
                for match in self.splitter.finditer(masked)
            ]
        return self.splitter.findall(text, concurrent=False)

    def results(
        self, texts: Iterable[str], func: Callable[[list[bytes]], Iterable]
    ) -> list:
        """Apply ``func`` to each text's pre-tokens. Results are cached, so always pass the same ``func``."""
        memo = self.memo
        results = []
        miss_indices = []
        cache_misses = []
        for text in texts:
            pretokens = self.split(text)
            results.append(list(map(memo.get, pretokens)))
            miss_indices.append(
                list(itertools.compress(itertools.count(), map(not_, results[-1])))
            )
            cache_misses += map(pretokens.__getitem__, miss_indices[-1])

        unique_misses = list(set(cache_misses))
        memo.update(zip(unique_misses, func(list(map(str.encode, unique_misses)))))
        computed = map(memo.__getitem__, cache_misses)
        for text_results, indices in zip(results, miss_indices):
            for i, result in zip(indices, computed):
                text_results[i] = result

        for pretoken in unique_misses:
            if len(pretoken) > MAX_CACHED_PRETOKEN_CHARS:
                del memo[pretoken]
        while len(memo) > MEMO_ENTRIES:
            memo.popitem()
        return results
