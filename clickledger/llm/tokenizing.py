"""Encode texts as token ids with the ``tokenizers`` library."""

import json
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickledger.llm.tasks import batch_by_weight

_REMEMBERED_WORDS = 300_000
_BYTES_CUT_AT_ONCE = 1 << 17
_WORDS_LEARNT_AT_ONCE = 512

# Latin-1 letters, and punctuation that starts neither a contraction nor a special token.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?"#$%&*)'
_LETTER_BYTES = (
    "".join(f"\\x{byte:02x}" for byte in letter.encode()) for letter in _LETTERS
)
_PLAIN_WORD = f"^ (?:{'|'.join(_LETTER_BYTES)})+$"
_PLAIN_SPACES = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
_IS_LETTER = bytes(chr(byte) in ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_PROBE = (
    "It's  4 o'clock,\n\tdon't\r\nwait \x0b\x0c ́ ΟΔΟΣ 漢字 ... 'll 12 34 "
    f"{_LETTERS}{_PUNCTUATION} {' '.join(f'Word{mark}' for mark in _PUNCTUATION)}"
).encode()


class Vocabulary:
    """A tokenizer's JSON definition. The tokenizer itself is loaded only on executors.

    Set ``by_word`` if the tokenizer is compatible with the faster ``WordEncoder``.
    """

    def __init__(self, definition: str, by_word: bool = False):
        self.definition = definition
        self._by_word = by_word
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        max_id = max(vocab.values()) if isinstance(vocab, dict) else len(vocab) - 1
        self.size = (
            max([max_id, *(token["id"] for token in config["added_tokens"])]) + 1
        )
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encoder(self) -> "TextEncoder":
        return WordEncoder(self) if self._by_word else TextEncoder(self)


class TextEncoder:
    """Encodes UTF-8 texts into packed ids, adding no special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._pack = vocabulary.pack
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, text: bytes) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return [self._pack(encoding.ids) for encoding in encodings]


def _slice_by_offsets(content: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of ``content`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _join_by_offsets(values: pa.BinaryArray, offsets: Sequence[int]) -> list[bytes]:
    """Concatenate the values between each pair of consecutive offsets into one byte string."""
    _, offsets_buffer, content = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int32)[values.offset :][
        offsets
    ].tolist()
    return [content[start:end].to_pybytes() for start, end in pairwise(byte_offsets)]


def _split_words(texts: Sequence[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of the words of all texts, and the word offsets that delimit each text.

    A new word starts at each whitespace byte and at punctuation that follows a letter.
    """
    content = b" ".join([b"", *texts, b""]).translate(_PLAIN_SPACES)
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_letter = np.frombuffer(content.translate(_IS_LETTER), np.bool_)
    is_punctuation = np.frombuffer(content.translate(_IS_PUNCTUATION), np.bool_)
    word_starts = np.flatnonzero(is_space | (np.roll(is_letter, 1) & is_punctuation))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return _slice_by_offsets(content, word_starts), np.searchsorted(
        word_starts, text_starts
    )


class WordEncoder(TextEncoder):
    """A much faster equivalent of ``TextEncoder`` for tokenizers that encode words independently.

    The tokenizer must drop whitespace, keep consecutive Latin letters together and split off
    trailing punctuation. It is rejected if it fails this check on a probe text. Each distinct word
    is tokenized once per call, so pass several megabytes at a time. A bounded number of words is
    cached between calls, and words of only Latin-1 letters go directly to the tokenizer's model.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self._id_bytes = vocabulary.dtype.itemsize
        self._spelling = {
            ord(letter): self._as_seen_by_model(letter) for letter in _LETTERS
        }
        self._known = self._known_ids = pa.array([], pa.binary())
        if self.encode_all([_PROBE]) != super().encode_all([_PROBE]):
            raise ValueError("This tokenizer does not encode each word by itself")

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        if not texts:
            return []
        words, batch_offsets = zip(
            *map(_split_words, batch_by_weight(texts, len, _BYTES_CUT_AT_ONCE))
        )
        # Dictionary indices follow first-occurrence order, so cached words keep their indices.
        chunks = (
            pa.chunked_array([self._known, *words])
            .dictionary_encode()
            .chunks[-len(words) :]
        )
        unique_words = chunks[-1].dictionary
        ids = pa.concat_arrays(
            [self._known_ids, self._learn(unique_words[len(self._known) :])]
        )
        # Frequent words tend to appear early, so the newest entries are the cheapest to evict.
        self._known, self._known_ids = (
            unique_words[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        batches = (
            _join_by_offsets(ids.take(chunk.indices), offsets)
            for chunk, offsets in zip(chunks, batch_offsets)
        )
        return [packed for batch in batches for packed in batch]

    def _as_seen_by_model(self, letter: str) -> str:
        if (normalizer := self._tokenizer.normalizer) is not None:
            letter = normalizer.normalize_str(letter)
        if (pre_tokenizer := self._tokenizer.pre_tokenizer) is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter

    def _learn(self, words: pa.BinaryArray) -> pa.BinaryArray:
        is_alpha = pc.match_substring_regex(words, _PLAIN_WORD)
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(pc.invert(is_alpha))
        ids = [pa.array(super().encode_all(other_words.to_pylist()), pa.binary())]
        for offset in range(0, len(alpha_words), _WORDS_LEARNT_AT_ONCE):
            ids.append(
                self._learn_plain(alpha_words[offset : offset + _WORDS_LEARNT_AT_ONCE])
            )
        indices = pc.rank(is_alpha, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays(ids).take(indices)

    def _learn_plain(self, words: pa.BinaryArray) -> pa.BinaryArray:
        (joined,) = _join_by_offsets(words, [0, len(words)])
        normalized_words = joined.decode().translate(self._spelling).split(" ")[1:]
        word_tokens = list(map(self._tokenizer.model.tokenize, normalized_words))
        packed = self._pack([token.id for tokens in word_tokens for token in tokens])
        return _slice_by_offsets(
            packed, np.cumsum([0, *map(len, word_tokens)]) * self._id_bytes
        )
