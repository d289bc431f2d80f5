"""Public tokenizer vocabularies: SentencePiece models (`.model`) and byte-level BPE ranks (`.tiktoken`)."""

import base64
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FILE_BYTES = 2**26
MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file. Only the driver needs the file; it sends the contents to the executors."""

    kind: str
    content: bytes

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Read a vocabulary file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), filename)
        if (
            path.suffix not in (".model", ".tiktoken")
            or path.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not a .model or .tiktoken file of at most {MAX_FILE_BYTES} bytes."
            )
        return cls(path.suffix, path.read_bytes())


def load_bpe_tokenizer(content: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from the contents of a `.tiktoken` file, without special tokens."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class WordEncoder:
    """Tokenizes individual words inside a task, each as if preceded by a space, using a bounded cache."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._kind = vocabulary.kind
        self._content = spark.sparkContext.broadcast(vocabulary.content)
        self._words: _WordCache | None = None
        self._is_fallback = np.empty(0, bool)

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Return the concatenated token ids of `words`, in order."""
        if self._words is None:
            self._words = _WordCache(self._open())
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.uintc)

    def count_fallbacks(self, tokens: np.ndarray) -> int:
        """Count byte-fallback tokens, which encode the raw bytes of out-of-vocabulary characters."""
        return int(np.count_nonzero(self._is_fallback.take(tokens)))

    def _open(self) -> Callable[[str], list[int]]:
        if self._kind == ".model":
            sp_tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=self._content.value
            )
            self._is_fallback = np.array(
                sp_tokenizer.is_byte(list(range(sp_tokenizer.get_piece_size())))
            )
            return sp_tokenizer.encode
        bpe_tokenizer = load_bpe_tokenizer(self._content.value)
        self._is_fallback = np.zeros(bpe_tokenizer.n_vocab, bool)
        self._is_fallback[
            [
                bpe_tokenizer.encode_single_token(bytes([byte]))
                for byte in range(128, 256)
            ]
        ] = True
        return lambda word: bpe_tokenizer.encode_ordinary(f" {word}")


class _WordCache(dict):
    """Caches the packed token ids of each word, computing them on first access."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        tokens = array("I", self._encode(word.decode(errors="replace"))).tobytes()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens
