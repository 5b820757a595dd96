"""Byte-level BPE encoding and decoding, using a segment tree to find the next merge.

The tree has one leaf per byte position. The leaf at the start of a token holds a packed key: the
rank of merging that token with the next one, then the position. Each internal node holds the
minimum of its children, so the root is the leftmost pair with the lowest rank. A merge changes three
leaves and therefore costs three leaf-to-root updates, regardless of the length of the piece.
"""

from __future__ import annotations

import base64
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from ebbline.llm.batches import Columns, apply_arrow_udf, cache_per_worker
from ebbline.llm.chunks import CACHE_BATCH_BYTES, ChunkCache
from ebbline.llm.columns import with_struct_fields
from ebbline.llm.texts import sanitized_text
from ebbline.llm.vocabularies import build_pretokenizer, read_tokenizer_file

Ranks = dict[bytes, int]

_NO_MERGE = 2**30
_NO_TOKEN = -1
# Pieces of up to 2 ** this many bytes are common enough to be worth vectorizing in NumPy.
_MAX_VECTORIZED_DEPTH = 7


def read_ranks(path: str) -> Ranks:
    """Read a ``.tiktoken`` file. Each line has a Base64 token and its rank, which is also its id."""
    lines = (line.split() for line in read_tokenizer_file(path).splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise InvalidInputError(f"{path} must have a token for each of the 256 bytes")
    return ranks


def encode(docs: DataFrame, ranks: Ranks, with_decoded: bool = False) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, matching tiktoken's ``encode_ordinary``.

    ``with_decoded`` also adds the output of `decode`, using the same Python worker to save memory.

    Special token strings are treated as ordinary text. Null or empty text yields no tokens. Rows are
    encoded independently, without a shuffle, so duplicate rows and null ids pass through. Existing
    columns are preserved unless they share a name with an output column.
    """
    get_cache = cache_per_worker(
        docs.sparkSession,
        lambda bpe_ranks: ChunkCache(BpeMerger(bpe_ranks).encode),
        ranks,
    )
    get_vocabulary = (
        cache_per_worker(docs.sparkSession, _tokens_by_id, ranks)
        if with_decoded
        else None
    )

    def tokenize(texts: pa.Array) -> Columns:
        token_ids = get_cache()(texts)
        return (
            [token_ids, _concat_tokens(token_ids, get_vocabulary())]
            if with_decoded
            else [token_ids]
        )

    schema = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, apply_arrow_udf(tokenize, sanitized_text(), schema, CACHE_BATCH_BYTES)
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Unknown ids raise an error.

    The output is binary because a partial token sequence may end in the middle of a character. A
    null list decodes to empty bytes. Existing columns are preserved, except for ``decoded``.
    """
    get_vocabulary = cache_per_worker(df.sparkSession, _tokens_by_id, ranks)

    def detokenize(token_ids: pa.ListArray) -> Columns:
        return [_concat_tokens(token_ids, get_vocabulary())]

    ids = coalesce("token_ids", array())
    return with_struct_fields(df, apply_arrow_udf(detokenize, ids, "decoded binary"))


def _concat_tokens(token_ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets = token_ids.offsets.to_numpy()
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    if tokens.null_count:
        raise InvalidInputError("A token id is null or not in the vocabulary")
    data, token_offsets = flatten_bytes(tokens)
    return to_binary_array(data, token_offsets[offsets - offsets[0]])


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


class BpeMerger:
    """Applies BPE merges to batches of pre-tokenized pieces, with one segment tree per piece."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._split = build_pretokenizer()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pretokenized = [self._split(text) for text in texts]
        pieces = [piece.encode() for piece in chain.from_iterable(pretokenized)]
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Store each token id at its first byte. Pieces already in the vocabulary need no merging.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = [self._ranks.get(piece, _NO_TOKEN) for piece in pieces]
        depths = np.where(ids[starts] == _NO_TOKEN, np.frexp(lengths - 1)[1], 0)
        for depth in range(1, _MAX_VECTORIZED_DEPTH + 1):
            mask = depths == depth
            positions = ranges(starts[mask], lengths[mask])
            ids[positions] = self._merge_side_by_side(
                data[positions], lengths[mask], depth
            )
        for piece_idx in np.flatnonzero(depths > _MAX_VECTORIZED_DEPTH):
            ids[offsets[piece_idx] : offsets[piece_idx + 1]] = self._merge_alone(
                pieces[piece_idx]
            )

        is_start = ids != _NO_TOKEN
        text_offsets = offsets[
            lengths_to_offsets(np.array([len(parts) for parts in pretokenized]))
        ]
        return to_list_array(ids[is_start], lengths_to_offsets(is_start)[text_offsets])

    def _merge_side_by_side(
        self, data: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the token id starting at each byte. Each vectorized step applies one merge per piece."""
        num_leaves = 1 << depth
        rows = np.arange(len(lengths))
        positions = np.tile(np.arange(num_leaves + 1), (len(lengths), 1))
        in_bounds = positions < lengths[:, None]
        ids = np.full(in_bounds.shape, _NO_TOKEN)
        ids[in_bounds] = self._byte_ids[data]
        next_pos = positions + 1
        prev_pos = np.maximum(positions - 1, 0)

        tree = np.empty((len(lengths), 2 * num_leaves), np.int64)
        tree[:, num_leaves:] = (
            self._rank_of(ids[:, :-1], ids[:, 1:]) << depth | positions[:, :-1]
        )
        for width in (num_leaves >> level for level in range(1, depth + 1)):
            children = tree[:, 2 * width : 4 * width]
            tree[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])

        nodes = tree.reshape(-1)
        while len(rows := rows[tree[rows, 1] >> depth != _NO_MERGE]):
            rank, left = np.divmod(tree[rows, 1], num_leaves)
            right = next_pos[rows, left]
            after_right = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = rank, _NO_TOKEN
            next_pos[rows, left], prev_pos[rows, after_right] = after_right, left

            changed = np.stack([prev_pos[rows, left], left, right])
            ranks = self._rank_of(
                ids[rows, changed], ids[rows, next_pos[rows, changed]]
            )
            tree_offset = rows * 2 * num_leaves
            node = changed + num_leaves
            nodes[tree_offset + node] = ranks << depth | changed
            for _ in range(depth):
                child = tree_offset + node
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])
        return ids[in_bounds]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer((left << 32 | right).reshape(-1))
        return self._pair_ranks[pair_indices].reshape(left.shape)

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Return the token id starting at each byte of one long piece, where vectorizing doesn't pay off."""
        size = len(piece)
        depth = (len(piece) - 1).bit_length()
        num_leaves = 1 << depth
        no_merge_key = _NO_MERGE << depth
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        next_pos = memoryview(np.arange(1, size + 1))
        prev_pos = memoryview(np.maximum(np.arange(-1, size), 0))
        tree = memoryview(np.full(2 * num_leaves, no_merge_key))

        def update_tree(position: int) -> None:
            node, key = num_leaves + position, no_merge_key
            if ids[position] != _NO_TOKEN and next_pos[position] < size:
                pair = piece[position : next_pos[next_pos[position]]]
                key = self._ranks.get(pair, _NO_MERGE) << depth | position
            while node and tree[node] != key:
                tree[node] = key
                node, key = node >> 1, min(key, tree[node ^ 1])

        for position in range(size):
            update_tree(position)
        while tree[1] < no_merge_key:
            rank, left = divmod(tree[1], num_leaves)
            right = next_pos[left]
            ids[left], ids[right] = rank, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], left, right):
                update_tree(position)
        return ids
