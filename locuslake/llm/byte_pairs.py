"""Byte-level BPE encoding and decoding using a token rank table.

Pending merges are stored in a bucket queue keyed by rank, with a hierarchical bitmap to find the
minimum rank. The cost of a merge is therefore independent of pre-token length, so all new
pre-tokens in a batch are concatenated and merged as a single linked list.
"""

import base64
import itertools
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from locuslake.functions.sqltext import column
from locuslake.llm.columns import text_or_empty, with_struct_fields, with_result_columns
from locuslake.llm.pretokens import SPLIT_PATTERN, Pretokenizer
from locuslake.llm.tasks import map_arrays, broadcast_model

# Linked list sentinels: a separator between pre-tokens and a tombstone for a merged symbol.
BOUNDARY, GONE = -1, -2


class RankQueue:
    """Bucket priority queue of positions, keyed by merge rank.

    Each bit in the first bitmap level marks an active rank bucket. Each bit in a higher level
    marks a non-zero 64-bit word in the level below.
    """

    def __init__(self, num_slots: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or num_slots > 1:
            num_slots = (num_slots + 63) >> 6
            self.levels.append([0] * num_slots)

    def open(self, rank: int) -> list[int]:
        """Mark a rank as active and return its bucket, creating it if needed."""
        index = rank
        for bitmap in self.levels:
            bitmap[index >> 6] |= 1 << (index & 63)
            index >>= 6
        return self.buckets.setdefault(rank, [])

    def close(self, rank: int) -> None:
        """Remove a rank's bucket and mark the rank as inactive."""
        del self.buckets[rank]
        index = rank
        for bitmap in self.levels:
            bitmap[index >> 6] &= ~(1 << (index & 63))
            index >>= 6
            if bitmap[index]:
                break

    def lowest(self) -> int:
        """Return the minimum rank with one find-first-set per level. Requires a non-empty queue."""
        index = 0
        for bitmap in reversed(self.levels):
            word = bitmap[index]
            index = index << 6 | (word & -word).bit_length() - 1
        return index


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank (also its id) per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Encoder:
    """Encodes texts as token ids. Special-token strings are treated as ordinary text."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # merges[left_id][right_id] is the merged id. The last entry is reserved for BOUNDARY.
        self.merges: list[dict[int, int]] = [{} for _ in range(max(ranks.values()) + 2)]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self.merges[ranks[token[:split]]][ranks[token[split:]]] = rank
        self.pretokenizer = Pretokenizer(pattern)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        packed = list(map(b"".join, self.pretokenizer.results(texts, self._packed_ids)))
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _packed_ids(self, pretokens: list[bytes]) -> list[bytes]:
        """Encode each pre-token as packed int32 ids. An exact vocabulary match uses its own id."""
        byte_ids = self.byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)]
        symbols = np.insert(
            byte_ids, np.cumsum([0, *map(len, pretokens)]), BOUNDARY
        ).tolist()
        self._merge(symbols)
        ids = np.array(symbols, np.int32)
        ids = ids[ids != GONE]
        packed = ids.tobytes()
        offsets = (np.flatnonzero(ids == BOUNDARY) * ids.itemsize).tolist()
        vocab_ids = map(self.ranks.get, pretokens)
        return [
            (
                packed[start + ids.itemsize : end]
                if vocab_id is None
                else np.int32(vocab_id).tobytes()
            )
            for vocab_id, (start, end) in zip(vocab_ids, itertools.pairwise(offsets))
        ]

    def _merge(self, symbols: list[int]) -> None:
        merges = self.merges
        queue = RankQueue(len(self.merges))
        get_bucket = queue.buckets.get
        sorted_ranks = set()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        # Current rank of the pair starting at each position. Queue entries that differ are stale.
        pair_ranks = list(map(dict.get, map(merges.__getitem__, symbols), symbols[1:]))
        for pos, rank in enumerate(pair_ranks):
            if rank is not None:
                (get_bucket(rank) or queue.open(rank)).append(pos)

        while queue.buckets:
            rank = queue.lowest()
            bucket = get_bucket(rank)
            right_merges = merges[rank]
            is_lowest = True
            # Merges only create longer pairs, so a bucket gains no entries once processing starts.
            if rank not in sorted_ranks:
                sorted_ranks.add(rank)
                bucket.sort(reverse=True)
            while bucket and is_lowest:
                left = bucket.pop()
                if pair_ranks[left] != rank:
                    continue
                predecessor = prev_pos[left]
                right = next_pos[left]
                successor = next_pos[left] = next_pos[right]
                prev_pos[successor], pair_ranks[right] = left, None
                symbols[left], symbols[right] = rank, GONE
                new_rank = pair_ranks[predecessor] = merges[symbols[predecessor]].get(
                    rank
                )
                if new_rank is not None:
                    (get_bucket(new_rank) or queue.open(new_rank)).append(predecessor)
                    is_lowest = new_rank > rank
                new_rank = pair_ranks[left] = right_merges.get(symbols[successor])
                if new_rank is not None:
                    (get_bucket(new_rank) or queue.open(new_rank)).append(left)
                    is_lowest &= new_rank > rank
            if not bucket:
                queue.close(rank)
                sorted_ranks.remove(rank)


class Decoder:
    """Decodes token ids to bytes, which may contain incomplete UTF-8 sequences."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.unknown = max(id_to_token) + 1
        self.tokens = pa.array(
            map(id_to_token.get, range(self.unknown + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        tokens = self.tokens.take(
            np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
    decode_too: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each full text, encoding each match of ``pattern`` independently.

    Null or empty text yields an empty array. Rank ties merge leftmost first. No shuffle is needed,
    and runtime is near-linear even for multi-megabyte pre-tokens. Setting ``decode_too`` is
    equivalent to calling :func:`decode` afterwards, but avoids a second Python worker per task.
    """
    broadcast_codec = broadcast_model(
        docs.sparkSession, (Encoder(ranks, pattern), Decoder(ranks))
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode(
            [data.decode(errors="replace") for data in texts.to_pylist()]
        )
        decoded = {"decoded": decoder.decode(ids)} if decode_too else {}
        return pa.record_batch({"token_ids": ids, **decoded}).to_struct_array()

    schema = (
        "token_ids array<int>, decoded binary" if decode_too else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, map_arrays(encode_batch, schema, text_or_empty(text).cast("binary"))
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column by applying :meth:`Decoder.decode` to each id list."""
    broadcast_decoder = broadcast_model(df.sparkSession, Decoder(ranks))
    decoded = map_arrays(
        lambda batch: broadcast_decoder.value.decode(batch), "binary", column(ids)
    )
    return with_result_columns(df, df, decoded=decoded)
