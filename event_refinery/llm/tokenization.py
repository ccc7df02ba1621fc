"""Encode texts with a pretrained tokenizer inside Spark tasks."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from event_refinery.llm.arrays import lengths_to_offsets, ranges
from event_refinery.llm.texts import NOT_SPACE, Texts

# Large blocks have fewer distinct words to encode relative to their size.
ENCODING_BLOCK_BYTES = 8 * 2**20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Per-worker limits on the word token cache: the number of words and their total size in bytes.
MEMO_WORDS = 750_000
_WORD_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 1000

# Tokenizer pipeline steps under which words are encoded independently and whitespace does not affect tokens.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WHITESPACE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition to send to executors. ``digest`` covers the definition and the library version."""

    digest: str
    library: str = field(compare=False)
    definition: bytes = field(compare=False, repr=False)
    # Whether words are encoded independently, so that the whitespace between them does not affect the tokens.
    word_by_word: bool = field(compare=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a ``tokenizers`` (.json) or SentencePiece (.model) file; ``directory`` defaults to ``TOKENIZER_DIR``."""
        library = _LIBRARIES.get(os.path.splitext(name)[1])
        if library is None:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        with open(
            os.path.join(directory or os.environ.get("TOKENIZER_DIR", ""), name), "rb"
        ) as file:
            definition = file.read()
        digest = hashlib.sha256(
            f"{library} {version(library)} ".encode() + definition
        ).hexdigest()
        return cls(
            digest,
            library,
            definition,
            library == "tokenizers"
            and _encodes_words_independently(json.loads(definition)),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, without special tokens, truncation or padding."""
        return _load_encoder(self)(texts)


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return [] if step is None else step.get(sequence_key, [step])

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile):
    """Load the encoder once per worker process. It is single-threaded because Spark gives each task one core."""
    if file.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=file.definition)
        return lambda texts: _flatten_token_ids(
            [processor.encode(text) for text in _decode_texts(texts)]
        )
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if file.word_by_word:
        return _WordTokenCache(tokenizer)
    return lambda texts: _flatten_token_ids(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_texts(texts)
        ]
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_numpy(False)
    ]


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    return np.fromiter(chain.from_iterable(encoded), np.uint32, offsets[-1]), offsets


class _WordTokenCache:
    """An encoder that caches the token ids of distinct words and concatenates them to encode texts."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(texts).words(NOT_SPACE)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words.values()]).dictionary_encode()
        ids, lengths = [self._ids], [self._lengths]
        for start in range(num_cached, len(dict_array.dictionary), _WORDS_PER_CALL):
            uncached = _decode_texts(
                pa.concat_arrays([dict_array.dictionary.slice(start, _WORDS_PER_CALL)])
            )
            encoding = self._tokenizer.encode(
                uncached, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(uncached)
                ).astype(np.int32)
            )
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        offsets = lengths_to_offsets(lengths)
        word_idx = dict_array.indices.to_numpy()[num_cached:]

        # Keep the earliest-seen words in the cache, as they tend to be the most frequent.
        ends = np.frombuffer(
            dict_array.dictionary.buffers()[1], np.int64, len(dict_array.dictionary) + 1
        )[1:]
        limit = min(MEMO_WORDS, np.searchsorted(ends, _WORD_CACHE_BYTES))
        self._words, self._ids, self._lengths = (
            dict_array.dictionary[:limit],
            ids[: offsets[limit]],
            lengths[:limit],
        )
        return (
            ids[ranges(offsets[word_idx], lengths[word_idx])],
            lengths_to_offsets(lengths[word_idx])[words.bounds],
        )
