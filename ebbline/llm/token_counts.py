"""Exact token counts for every prefix of a text, for truncating to a budget without re-encoding.

Truncating a token sequence does not give the tokens of the truncated text, and a longer prefix can
even have fewer tokens. In BPE, however, a token sequence is a valid encoding if and only if every
adjacent pair stays unmerged when encoded on its own (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Of the tokens ending at a given position, exactly one is therefore compatible
with the last token of the preceding prefix, and the count there is that prefix's count plus one.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    greatest,
    least,
    lit,
    reverse,
    size,
    struct,
    substring,
    transform,
    when,
)

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import to_list_array
from ebbline.llm.batches import Columns, apply_arrow_udf, cache_per_worker
from ebbline.llm.chunks import CACHE_BATCH_BYTES, ChunkCache
from ebbline.llm.columns import with_struct_fields
from ebbline.llm.texts import sanitized_text
from ebbline.llm.vocabularies import build_pretokenizer, read_tokenizer_file

_NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 2**18
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens`` (item k is the token count of the first k characters) and ``n_tokens``.

    Counts match the tokenizers library for a byte-level BPE ``.json`` file, without adding special
    tokens; a special token's string in the text counts as that token. A null or empty text gives
    ``[0]``. Each row is counted in full and independently, without a shuffle, so duplicate rows and
    null ids pass through. Other columns are preserved unless they share a name with a new column.
    The counts take four bytes per character, so very long texts need correspondingly more memory.
    """
    merge_rules = read_merge_rules(tokenizer_file)
    get_chunk_cache = cache_per_worker(
        docs.sparkSession,
        lambda rules: ChunkCache(PrefixCounter(*rules).steps),
        merge_rules,
    )

    def compute_prefix_counts(texts: pa.Array) -> Columns:
        deltas = get_chunk_cache()(texts)
        offsets = deltas.offsets.to_numpy() + np.arange(len(texts) + 1)
        counts = np.insert(deltas.values.to_numpy(), deltas.offsets.to_numpy()[:-1], 0)
        totals = np.add.reduceat(counts, offsets[:-1], dtype=np.int32)
        counts[offsets[1:-1]] = -totals[:-1]
        return [to_list_array(np.cumsum(counts, out=counts), offsets), totals]

    schema = "prefix_tokens array<int>, n_tokens long"
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            compute_prefix_counts, sanitized_text(), schema, CACHE_BATCH_BYTES
        ),
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or the whole text if shorter."""
    last_index = size("prefix_tokens") - 1
    return get("prefix_tokens", least(lit(num_chars), last_index).cast("int"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    within_budget = transform(reverse("prefix_tokens"), lambda count: count <= budget)
    position_from_end = when(col("n_tokens") <= budget, 1).otherwise(
        array_position(within_budget, True)
    )
    return when(lit(budget) >= 0, size("prefix_tokens") - position_from_end).cast("int")


def truncate_to_budget(counted_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text and its `count_prefix_tokens` counts to the longest prefix within ``budget``.

    A null or negative budget is treated as 0 and gives an empty text. A null text stays null.
    """

    def truncate_at(length: Column) -> Column:
        return struct(
            substring("text", 1, length).alias("text"),
            F.slice("prefix_tokens", 1, length + 1).alias("prefix_tokens"),
            tokens_in_prefix(length).cast("long").alias("n_tokens"),
        )

    length = max_prefix_length(greatest(lit(budget), lit(0)))
    return with_struct_fields(counted_docs, transform(array(length), truncate_at)[0])


def read_merge_rules(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Read the ordered merges and special token strings of a plain byte-level BPE tokenizer."""
    config = json.loads(read_tokenizer_file(path))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        not pre_tokenizer
        or pre_tokenizer["type"] != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer and pre_tokenizer.get("add_prefix_space"),
        "merges" not in model,
        *map(model.get, ["dropout", "ignore_merges"]),
        *map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(re.search(r"^\w|[\s.,;:!?]", token["content"]) for token in added_tokens),
    ]
    if any(unsupported_features):
        raise InvalidInputError(f"{path} is not a plain byte-level BPE tokenizer")

    # Byte-level BPE files store printable bytes as Latin-1 and remap the rest from U+0100 upward.
    remapped_bytes = [
        byte
        for byte in range(_NUM_BYTE_TOKENS)
        if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, _NUM_BYTE_TOKENS))
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = [
        tuple(part.translate(to_latin1).encode("latin-1") for part in pair)
        for pair in merges
    ]
    return pairs, [token["content"] for token in added_tokens]


class PrefixCounter:
    """Counts tokens per prefix by dynamic programming. Token ids are assigned in merge order."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]):
        self._split_ordinary = build_pretokenizer()
        self._specials = set(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._tokens = {bytes([byte]): byte for byte in range(_NUM_BYTE_TOKENS)}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for token, (left, right) in enumerate(merges, _NUM_BYTE_TOKENS):
            pair = self._tokens.get(left), self._tokens.get(right)
            # Skip unreachable merges, whose bytes an earlier merge would combine differently.
            if None not in pair and self._stay_apart(*pair):
                self._tokens[left + right], self._merged[pair] = token, token
                self._halves[token] = pair
        self._fit = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def steps(self, texts: list[str]) -> list[list[int]]:
        """Return the change in token count at each character of each text."""
        return [
            [curr - prev for prev, curr in pairwise(self.counts(text))]
            for text in texts
        ]

    def counts(self, text: str) -> list[int]:
        """Return the token count of each prefix of ``text``, starting with the empty prefix."""
        counts = [0]
        total = 0
        prev_piece = ""
        total_before_prev = 0
        for piece in self._split(text):
            piece_counts = self._piece_counts(piece, total)
            next_total = piece_counts[-1]
            for length in self._unsettled_lengths(prev_piece, piece):
                parts = self._split(prev_piece + piece[:length])
                piece_counts[length - 1] = total_before_prev + sum(
                    self._piece_counts(p, 0)[-1] for p in parts
                )
            counts += piece_counts
            prev_piece = piece
            total_before_prev = total
            total = next_total
        return counts

    def _split(self, text: str) -> list[str]:
        pieces = []
        for part in self._special.split(text):
            pieces += [part] if part in self._specials else self._split_ordinary(part)
        return pieces

    def _unsettled_lengths(self, prev_piece: str, piece: str) -> range:
        """Return the prefix lengths of ``piece`` at which truncating changes the pre-tokenization."""
        if piece in self._specials or piece in _LONG_CONTRACTIONS:
            return range(1, len(piece))
        return range(1, 2 if piece[0].isspace() and prev_piece.isspace() else 1)

    def _piece_counts(self, piece: str, base_count: int) -> list[int]:
        """Return the token count after each character of ``piece``, offset by ``base_count``."""
        if piece in self._specials:
            return [base_count + 1] * len(piece)
        data = piece.encode()
        lookup_token = self._tokens.get
        is_compatible = self._fit
        counts, last_tokens = [base_count], [0]
        for end in range(1, len(data) + 1):
            start = end - 1
            token = data[start]
            while start and (
                token is None or not is_compatible(last_tokens[start], token)
            ):
                start -= 1
                token = lookup_token(data[start:end])
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if len(data) > len(piece):
            counts = [
                n
                for n, byte in zip(counts, data + b" ", strict=True)
                if byte & 0xC0 != 0x80
            ]
        return counts[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the tokens' boundary by undoing their merges, latest first."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left > right and left >= _NUM_BYTE_TOKENS:
                rank_limit, left = left, self._halves[left][1]
            elif right >= _NUM_BYTE_TOKENS:
                # On equal rank the leftmost merge applies first, which is the cross-boundary one.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False
