"""Public tokenizer files, read on the driver and shipped to the executors with the tasks."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern, applied before the BPE merges of a .tiktoken rank file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.tiktoken``, ``.model`` (SentencePiece) or ``.json`` tokenizer file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            name, Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
        )

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from different versions are never summed."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, treating special tokens as plain text."""
        match Path(self.name).suffix:
            case ".tiktoken":
                return self._rank_counter()
            case ".model":
                processor = sentencepiece.SentencePieceProcessor(
                    model_proto=self.content
                )
                return lambda text: len(processor.encode(text))
            case ".json":
                tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
                tokenizer.encode_special_tokens = True
                tokenizer.no_truncation()
                tokenizer.no_padding()
                return lambda text: len(
                    tokenizer.encode(text, add_special_tokens=False)
                )
        raise ValueError(f"{self.name} is no known kind of tokenizer file")

    def pieces(self) -> list[bytes]:
        """Return the SentencePiece pieces in UTF-8 (word marker as a space), plus all 256 bytes."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        normal_pieces = {
            processor.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in range(len(processor))
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        }
        return sorted(normal_pieces | {bytes([byte]) for byte in range(256)})

    def _rank_counter(self) -> Callable[[str], int]:
        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

        @cache
        def get_encoding(pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )

        def count_tokens(text: str) -> int:
            try:
                return len(get_encoding(SPLIT_PATTERN).encode_to_numpy(text))
            except ValueError:
                # tiktoken's built-in splitter fails on a million consecutive whitespace characters.
                matches = regex.finditer(SPLIT_PATTERN, text)
                return sum(
                    len(get_encoding("(?s).+").encode_to_numpy(m[0])) for m in matches
                )

        return count_tokens
