"""Encode texts as token ids, caching results so that frequent words are tokenized only once."""

import re
from collections.abc import Callable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.words import RaggedArray, WordBatch, sizes_to_offsets

# Per-task size limit for cached words and their tokens, at about 40 bytes per word.
_REMEMBERED_BYTES = 24 << 20
# Maximum number of words held as Python objects at a time.
_WORDS_AT_ONCE = 4096

# A plain word consists of Latin-1 letters, optionally followed by punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?#$%&*"
_LETTERS_PATTERN = re.compile(f"[{_LETTERS}]+")


class WordTokenCache:
    """Size-limited cache of packed token ids per word. Entries are never evicted.

    Entries are stored in Arrow arrays, which use a quarter of the memory of a dictionary and can be
    fully released when the task ends.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    def of_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word. ``words`` must be distinct."""
        words = words.cast(pa.large_string())
        # This argument order builds the hash table from the input words rather than the cache.
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._encoded(words.take(miss_indices))
        ids = (
            self._known["ids"].filter(match_indices.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def of_texts(self, words: WordBatch) -> RaggedArray:
        """Return each text's token ids by concatenating the ids of its words."""
        tokens = self.of_words(words.vocabulary).take(words.ids.values)
        offsets = sizes_to_offsets(pc.binary_length(tokens).to_numpy() // 4)
        ids = np.frombuffer(tokens.buffers()[2] or b"", "<u4", offsets[-1])
        return RaggedArray(ids, offsets[words.ids.bounds])

    def _encoded(self, words: pa.Array) -> pa.Table:
        chunks = (
            words[i : i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE)
        )
        ids = (
            list(map(self._encode, chunk.to_numpy(zero_copy_only=False)))
            for chunk in chunks
        )
        packed = pa.chunked_array(ids, pa.large_binary()).combine_chunks()
        return pa.table({"word": words, "ids": packed})


class _PlainWordTokenCache(WordTokenCache):
    """Cache that looks up a plain word's letters and trailing punctuation separately."""

    def of_words(self, words: pa.Array) -> pa.Array:
        is_splittable = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]+$"
        )
        stripped_words = pc.if_else(
            is_splittable, pc.ascii_rtrim(words, _PUNCTUATION), words
        )
        punctuation = pc.if_else(is_splittable, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([stripped_words, punctuation]).dictionary_encode()
        ids = super().of_words(parts.dictionary).take(parts.indices)
        separator = pa.scalar(b"", ids.type)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], separator
        )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation, padding and the model's cache disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The built-in word cache outlives the model, so worker memory would grow with every task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    """Encode a text with the full tokenizer pipeline, without adding special tokens."""
    return pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def build_word_token_cache(tokenizer: Tokenizer) -> WordTokenCache:
    """Build a word cache for a tokenizer that discards whitespace.

    Such tokenizers spend most of their time on normalisation and pre-tokenization. If probe words
    confirm that this one normalises each letter independently and splits off punctuation, plain
    words skip both steps and go straight to the subword model. Other words use the full pipeline.
    """
    normalisation_map = _build_letter_normalisation_map(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        if not _LETTERS_PATTERN.fullmatch(word):
            return encode_text(tokenizer, word)
        return pack_token_ids(
            [token.id for token in tokenize(word.translate(normalisation_map))]
        )

    cache = _PlainWordTokenCache(encode)
    probes = [
        _LETTERS,
        *(
            f"A{letter}a{suffix}"
            for letter in _LETTERS
            for suffix in ("", _PUNCTUATION)
        ),
    ]
    probes += [f"word{suffix}" for suffix in _PUNCTUATION]
    expected = [encode_text(tokenizer, word) for word in probes]
    if cache.of_words(pa.array(probes)).to_pylist() == expected:
        return cache
    return WordTokenCache(lambda word: encode_text(tokenizer, word))


def _build_letter_normalisation_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its form after normalisation and pre-tokenization."""

    def normalise_letter(letter: str) -> str:
        normalised = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        if not tokenizer.pre_tokenizer:
            return normalised
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )

    return {ord(letter): normalise_letter(letter) for letter in _LETTERS}
