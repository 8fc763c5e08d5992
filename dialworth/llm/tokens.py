"""Text tokenization with a ``tokenizers`` vocabulary."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from dialworth.functions.columns import col
from dialworth.llm.batches import (
    Words,
    to_binary,
    hash_words,
    configure_arrow_batch_size,
    slice_text_batches,
)
from dialworth.llm.corpus import text_or_empty
from dialworth.operators.shape import ensure_min_partitions
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000

_WORDS_PER_CHUNK = 256
_LOWERCASE_PATTERN = "[a-zß-öø-ÿ]"


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int | None = None,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, ids`` for each row, with ``ids`` packed as little-endian uint32 values.

    The only special token added is ``eos_token_id``, if given. ``by_word`` encodes each word once
    and caches the result, which produces the same ids many times faster. It requires a byte-level
    BPE tokenizer that has an end-of-word suffix, ignores case and whitespace, and splits letters
    from punctuation.

    Null text is treated as empty. Rows with null or duplicate ids are tokenized like any other.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if by_word and not getattr(tokenizer.model, "end_of_word_suffix", None):
        raise ValueError(
            f"{tokenizer_path} has no word ends, so it must encode whole texts"
        )
    configure_arrow_batch_size(docs.sparkSession)
    # Each Python worker unpickles a broadcast once, so its tasks can use it as a shared cache.
    state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    texts = docs.select(
        col(key).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    tokens = ensure_min_partitions(texts).mapInArrow(
        partial(_tokenize, state, by_word), "doc_id bigint, ids binary"
    )
    eos_bytes = np.array(
        [] if eos_token_id is None else [eos_token_id], TOKEN_ID_DTYPE
    ).tobytes()
    return tokens.withColumn("ids", F.concat("ids", F.lit(eos_bytes)))


class WordEncoder:
    """Word-by-word text encoder with a cache that resets once it exceeds ``MAX_CACHED_WORDS``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Fast path: words of only lowercase letters skip the costly normalization and splitting.
        self._for_letters = Tokenizer(tokenizer.model)
        self._for_letters.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.array([token.endswith(suffix) for token in vocab])
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        parts = Words.of(_normalize_words(words.distinct))
        return _concatenate(words, _concatenate(parts, self._recall(parts.distinct)))

    def _forget(self) -> None:
        """Reset the cache to contain only the empty word.

        ``_hashes`` is sorted ascending, and ``_places`` maps each hash to its index in ``_words``.
        """
        self._words, self._ids = pa.array([""]), pa.array([b""])
        self._hashes, self._places = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _recall(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        hashes = hash_words(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order], side="right")
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._places[insert_positions - 1]

        is_miss = np.asarray(
            pc.not_equal(self._words.take(cache_indices), words), bool
        )[order]
        miss_indices = order[is_miss]
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(words.take(miss_indices))]
        )
        self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        self._hashes = np.insert(
            self._hashes, insert_positions[is_miss], hashes[miss_indices]
        )
        self._places = np.insert(
            self._places, insert_positions[is_miss], cache_indices[miss_indices]
        )
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        is_lowercase = np.asarray(
            pc.match_substring_regex(words, f"^{_LOWERCASE_PATTERN}+$"), bool
        )
        encoded = [_encode_texts(self._tokenizer, words.filter(~is_lowercase))]
        for chunk in batched(np.asarray(words.filter(is_lowercase)), _WORDS_PER_CHUNK):
            ids = _encode_text(self._for_letters, " ".join(chunk))
            encoded.append(
                to_binary(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))
            )
        return pa.concat_arrays(encoded).take(
            np.argsort(is_lowercase, kind="stable").argsort()
        )


def _tokenize(
    state: Broadcast, by_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        cache, texts = state.value, batch["text"]
        if by_word and "encoder" not in cache:
            cache["encoder"] = WordEncoder(cache["tokenizer"])
        ids = (
            cache["encoder"](texts)
            if by_word
            else _encode_texts(cache["tokenizer"], texts)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_encode_text(tokenizer, text.as_py()).tobytes() for text in texts], pa.binary()
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase and split off punctuation ("Word," -> "word ,") to encode fewer distinct words."""
    # Some combining marks compose only with lowercase letters; special tokens are case-sensitive.
    preserve_case = pc.match_substring_regex(words, r"<|[^\x00-\x{FF}]")
    lowercased = pc.if_else(preserve_case, words, pc.utf8_lower(words))
    return pc.replace_substring_regex(
        lowercased, f"({_LOWERCASE_PATTERN})([!#$%&*,.:;?])", r"\1 \2"
    )


def _concatenate(words: Words, encoded: pa.Array) -> pa.Array:
    """Concatenate the word encodings of each text."""
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, encoded.take(words.codes)), b""
    )
