"""Count tokens using vectorized BPE merges over ragged arrays.

All uncached pre-tokens in a batch of texts are flattened into one symbol array. Each iteration
applies the lowest-ranked merge of every pre-token in parallel and drops pre-tokens that have no
merges left. The symbols remaining after all merges are the tokens.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer, pre_tokenizers

from prizeledger.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from prizeledger.llm.batches import Columns, map_text_column
from prizeledger.llm.corpus import select_id_and_text
from prizeledger.llm.tokenizing import (
    PORTION_BYTES,
    WordCache,
    build_pre_tokenizer,
    read_tokenizer_json,
)

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    ``tokenizer_file`` must be a byte-level BPE in the ``tokenizers`` JSON format; other models
    raise ``ValueError``. Counts match that library's with ``add_special_tokens=False``. A special
    token that appears in a text counts as one token.

    Every row produces a result, including duplicates and rows with a null id. Null or empty texts
    have zero tokens, long texts are not truncated, and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    definition = read_tokenizer_json(tokenizer_file)
    VectorizedBpeMerger(json.loads(definition))

    def count_batch_tokens(texts: pa.Array) -> Columns:
        counts, text_offsets = _build_token_count_cache(definition).look_up(texts)
        return [np.diff(lengths_to_offsets(counts.to_numpy())[text_offsets])]

    docs_with_size = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return map_text_column(
        docs_with_size, count_batch_tokens, "n_tokens long", PORTION_BYTES
    )


class VectorizedBpeMerger:
    """Applies byte-level BPE merges to many pre-tokens at once."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain BPE models can be counted.")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if "ByteLevel" not in str(config["pre_tokenizer"]) or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ):
            raise ValueError(
                "Only byte-level tokenizers with literal added tokens can be counted."
            )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        self._inner, self._final = np.zeros((2, max(map(ord, alphabet)) + 1), np.int32)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        # Merging all occurrences of a pair at once is only safe if it can't create a lower-ranked pair.
        merge_rank_by_id = np.full(max(vocab.values()) + 1, -1)
        merge_rank_by_id[self._merged] = np.arange(len(merges))
        if (
            np.maximum(merge_rank_by_id[left], merge_rank_by_id[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("A merge ranks before one that makes its parts.")

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each pre-token. Inputs must use the byte-level alphabet."""
        counts = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        last_positions = np.cumsum(counts) - 1
        symbols = self._inner[code_points]
        symbols[last_positions] = self._final[code_points[last_positions]]

        # ``ranks`` holds the rank of the pair starting at each symbol; ``stale`` marks those to recompute.
        ranks = np.empty(len(symbols), np.int32)
        stale = np.ones(len(symbols), bool)
        active = np.arange(len(counts))
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            stale_positions = np.flatnonzero(stale[:-1])
            ranks[stale_positions] = self._rank(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
            ranks[offsets[1:] - 1] = _NO_MERGE

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks < _NO_MERGE, lengths)
            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(lengths)))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            counts[active] -= np.diff(np.searchsorted(merge_positions, offsets))

            keep_mask[merge_positions + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[merge_positions] = stale[merge_positions - 1] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = stale[keep_mask]
            active = active[min_ranks < _NO_MERGE]
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (e.g. in "aaaa"), starting from the left."""
    index_in_run = concat_ranges(
        0, np.diff(find_run_offsets(positions - np.arange(len(positions))))
    )
    return positions[index_in_run % 2 == 0]


@lru_cache(maxsize=1)
def _build_token_count_cache(definition: str) -> WordCache:
    config = json.loads(definition)
    merger = VectorizedBpeMerger(config)
    # Use the tokenizer's own normalizer and pre-tokenizer so the Unicode tables match the library's.
    pre_tokenize = build_pre_tokenizer(Tokenizer.from_str(definition))
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    added_token_re = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def count_word_tokens(words: list[str]) -> list[int]:
        pre_tokens = []
        word_offsets = [0]
        added_token_counts = []
        for word in words:
            parts = added_token_re.split(word)
            pre_tokens += [
                pre_token for part in parts for pre_token in pre_tokenize(part)
            ]
            word_offsets.append(len(pre_tokens))
            added_token_counts.append(len(parts) - 1)
        return (
            np.diff(lengths_to_offsets(merger.count(pre_tokens))[word_offsets])
            + added_token_counts
        ).tolist()

    return WordCache(definition, count_word_tokens, pa.int64())
