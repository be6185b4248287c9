"""Batch tokenization using a BPE vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from troygram.llm.arrays import Ragged, objects, iter_text_slices
from troygram.llm.merges import MergeTable
from troygram.llm.steps import cache_per_worker

# The dtype that operators use to serialize token ids into binary values.
ID_TYPE = np.dtype("<u4")

ENCODE_BATCH_SIZE = 2**22

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# End of the Latin, Greek and Cyrillic blocks, whose letters never combine with adjacent letters.
_PLAIN_CODE_POINT_LIMIT = 0x530
_MAX_PLAIN_WORD_LENGTH = 48
_PROBE_TEXT = "It's  two Words,\n\n3 ÉtéLines   and\tmore. Привет ".encode()
_OUTPUT_BATCH_SIZE = 2**14


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def distribute_codec(spark: SparkSession, path: str) -> Callable[[], "Codec"]:
    """Broadcast the vocabulary and return a codec getter. Only the driver needs the file."""
    return cache_per_worker(spark, Codec, Path(path).read_text(encoding="utf-8"))


class Codec:
    """Produces the same ids as the tokenizer, but runs BPE once per distinct word in a batch.

    Plain words (letters with an optional leading space) are merged in NumPy; all others fall back
    to the tokenizer. The tokenizer must split before spaces and punctuation, and is rejected if a
    check on a probe text shows otherwise.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = self._tokenizer.get_vocab_size()
        self.narrow_type = np.min_scalar_type(vocab_size)
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )
        self._at_word_end = np.array(
            [vocab.get(f"{t}{suffix}", -1) for t in objects(self._tokens)]
        )
        char_symbols = [
            self._spelling(chr(code), vocab) for code in range(_PLAIN_CODE_POINT_LIMIT)
        ]
        self._spellings = pa.array([*char_symbols, None], pa.binary())

        added_tokens = [
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.arange(256) > 32
        self._starts_word[
            _MULTIBYTE_SPACE_LEAD_BYTES + [token[0] for token in added_tokens]
        ] = False
        punctuation = set(string.punctuation.encode()).difference(*added_tokens)
        self._is_mark = np.isin(np.arange(256), list(punctuation))

        expected = self._tokenizer.encode(
            _PROBE_TEXT.decode(), add_special_tokens=False
        ).ids
        if (
            self.encode(Ragged.of_bytes(pa.array([_PROBE_TEXT]))).values.tolist()
            != expected
        ):
            raise ValueError(
                "the tokenizer does not encode words independently of each other"
            )

    def word_bounds(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets that no token spans.

        These are text boundaries, the whitespace before a word and the punctuation after one.
        """
        values = texts.values
        is_boundary = np.zeros(len(values) + 1, bool)
        whitespace = np.flatnonzero((values[:-1] == 32) | (values[:-1] == 10))
        is_boundary[whitespace] = self._starts_word.take(values[1:].take(whitespace))
        # The word after a text's last byte belongs to the next text.
        is_boundary[texts.offsets - 1] = False
        is_letter = (values | 32) - np.uint8(ord("a")) < 26
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (values[1:] > 32)) + 1
        )
        is_boundary[after_letter] = self._is_mark.take(values.take(after_letter))
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode UTF-8 texts as token ids, using the smallest dtype that fits the vocabulary."""
        bounds = self.word_bounds(texts)
        words = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = Ragged.of_bytes(encoded, self.narrow_type)
        return Ragged(ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode ids, keeping special tokens. Without a decoder, tokens are joined with spaces."""
        if self._tokenizer.decoder is not None:
            texts = [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ]
            return pa.array(texts, pa.string())
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._tokens.take(ids.values)
        )
        return pc.binary_join(tokens, " ")

    def _spelling(self, character: str, vocab: dict[str, int]) -> bytes | None:
        """Return the pre-merge symbol ids of a letter or space, or None for any other character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = (
            normalizer.normalize_str(character) if normalizer is not None else character
        )
        if not (character.isalpha() and text.isalpha() or character == " "):
            return None
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        if any(
            symbol not in vocab or self._at_word_end[vocab[symbol]] < 0
            for symbol in text
        ):
            return None
        return np.array([vocab[symbol] for symbol in text], np.int32).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        try:
            words = words.cast(pa.string())
        except pa.ArrowInvalid:
            words = pa.array([word.decode(errors="replace") for word in objects(words)])
        text = Ragged.of_bytes(words).values.tobytes().decode().encode("utf-32-le")
        code_points = Ragged.of_lengths(
            np.frombuffer(text, np.uint32), pc.utf8_length(words).to_numpy()
        )
        char_symbols = self._spellings.take(
            np.minimum(code_points.values, _PLAIN_CODE_POINT_LIMIT)
        )
        is_inner_space = code_points.values == 32
        is_inner_space[code_points.offsets[:-1]] = False
        needs_fallback = (
            char_symbols.is_null().to_numpy(zero_copy_only=False) | is_inner_space
        )
        is_plain = code_points.lengths <= _MAX_PLAIN_WORD_LENGTH
        is_plain[code_points.row_at(np.flatnonzero(needs_fallback))] = False

        symbols = Ragged.of_bytes(char_symbols, np.int32)
        word_symbols = Ragged(symbols.values, symbols.offsets[code_points.offsets])
        plain_words = word_symbols.take(np.flatnonzero(is_plain)).astype(np.int32)
        word_ends = plain_words.offsets[1:][plain_words.lengths > 0] - 1
        plain_words.values[word_ends] = self._at_word_end[plain_words.values[word_ends]]
        merged = self._merges.apply(plain_words).astype(self.narrow_type).to_binary()

        fallback_words = words.filter(~is_plain)
        batches = iter_text_slices(fallback_words, _OUTPUT_BATCH_SIZE)
        fallback_ids = [self._pass_on(fallback_words[batch]) for batch in batches]
        order = (
            np.where(is_plain, np.cumsum(is_plain), len(merged) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([merged, *fallback_ids]).take(order)

    def _pass_on(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            objects(words), None, True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return Ragged.of_lengths(
            np.array(encoding.ids, self.narrow_type), counts
        ).to_binary()
