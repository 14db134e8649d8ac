"""Encode texts to token ids from a tokenizer file, caching the result for each distinct word."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from prizeledger.llm.arrays import from_byte_buffer, to_byte_buffer

ID_TYPE = np.dtype("<u4")

# Batch size for tokenization. Larger batches benefit more from word deduplication.
PORTION_BYTES = 4 * 2**20

_CACHED_WORDS = 500_000
_LONGEST_CACHED_WORD = 40

# Split pattern and normalizer used by tokenizers that drop whitespace and mark word endings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Possible leading bytes of a UTF-8 whitespace character.
_BLANK_STARTS = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. It is serialized with tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class WordCache:
    """Splits texts into independently tokenizable words and caches a value for each word.

    Texts are split only at guaranteed pre-token boundaries. If the tokenizer is not known to
    support this, each text is treated as a single word. Words and values are stored in two flat
    arrays, most recently used first, so LRU eviction drops rare words and retains common ones.
    """

    def __init__(
        self,
        definition: str,
        compute_values: Callable[[list[str]], Iterable],
        value_type: pa.DataType,
    ) -> None:
        config = json.loads(definition)
        self._compute = compute_values
        self._known = pa.schema(
            {"word": pa.string(), "value": value_type}
        ).empty_table()
        self._divisible = _supports_word_splitting(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._solid = np.ones(256, bool)
        self._solid[[*_BLANK_STARTS, *(token[0] for token in added_tokens)]] = False

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every word in order, and each text's offset into those values."""
        data, text_offsets = to_byte_buffer(texts)
        split_mask = self._cuts(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = (
            from_byte_buffer(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        values = self._values(words.dictionary)
        return values.take(words.indices), np.searchsorted(word_offsets, text_offsets)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._divisible and len(data) > 2:
            previous = data[:-2]
            current = data[1:-1]
            next_can_start_word = self._solid[data[2:]]
            prev_is_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
            prev_is_graphic = (previous > ord(" ")) & (previous <= ord("~"))
            split_mask[1:-2] = (current == ord(" ")) & next_can_start_word
            split_mask[1:-2] |= prev_is_lowercase & (
                (current == ord(".")) | (current == ord(","))
            )
            split_mask[2:-1] |= (
                prev_is_graphic & (current == ord("\n")) & next_can_start_word
            )
        return split_mask

    def _values(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._known["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        cached_values = self._known["value"].filter(word_indices.is_valid())
        computed_values = pa.array(
            self._compute(words.take(miss_indices).to_pylist()), cached_values.type
        )
        values = pa.concat_arrays([*cached_values.chunks, computed_values])
        values = values.take(np.argsort(np.append(hit_indices, miss_indices)))

        recent_entries = pa.table([words, values], schema=self._known.schema)
        recent_entries = recent_entries.filter(
            pc.less_equal(pc.binary_length(words), _LONGEST_CACHED_WORD)
        )
        older_entries = self._known.filter(word_indices.is_null())
        self._known = pa.concat_tables([recent_entries, older_entries])[:_CACHED_WORDS]
        return values


def encode(
    definition: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with ``end_id`` after each text, and the text offsets.

    The ids match the output of the ``tokenizers`` library without added special tokens, truncation
    or padding.
    """
    encoded_words, text_offsets = _build_encoder_cache(definition).look_up(texts)
    data, word_offsets = to_byte_buffer(encoded_words)
    id_offsets = word_offsets[text_offsets] // ID_TYPE.itemsize
    return np.insert(
        data.view(ID_TYPE), id_offsets[1:], end_id
    ), id_offsets + np.arange(len(id_offsets))


def build_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that applies the tokenizer's normalizer and pre-tokenizer."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [pre_token for pre_token, _ in pre_tokenize(normalize(text))]


@lru_cache(maxsize=1)
def _build_encoder_cache(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize, translation_table = tokenizer.model.tokenize, {}
    if _supports_word_splitting(json.loads(definition)):
        pre_tokenize = build_pre_tokenizer(tokenizer)
        translation_table = {
            code_point: "".join(pre_tokenize(chr(code_point)))
            for code_point in range(256)
        }

    def encode_word(word: str) -> bytes:
        # Fast path: a plain word is a single pre-token, and calling the model directly is 4x faster.
        if translation_table and _PLAIN_WORD.fullmatch(word):
            ids = [token.id for token in tokenize(word.translate(translation_table))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordCache(definition, lambda words: map(encode_word, words), pa.binary())


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer uses one of the two split patterns ``WordCache`` supports."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    word_split_config = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    added_tokens_cross_boundaries = any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or set(token["content"]) & set(" .,\n")
        for token in config["added_tokens"]
    )
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and leading_steps
        == (
            []
            if last_step.get("use_regex", True)
            else [{"type": "Split", **word_split_config}]
        )
        and normalizer in (None, _WORD_NORMALIZER if leading_steps else None)
        and not added_tokens_cross_boundaries
    )
