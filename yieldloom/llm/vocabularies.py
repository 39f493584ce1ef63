"""Load published tokenizer files, which are read on the driver and broadcast to executors."""

import base64
import os
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# A run of a million whitespace characters overflows the regex engine's stack unless it is at the end of the text.
_LONG_RUN_CHARS = 100_000
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<!{_WHITESPACE}){_WHITESPACE}{{{_LONG_RUN_CHARS},}}+(?=.)", re.DOTALL
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return str(Path(directory, filename))


@cache
def load_ranks(path: str, pattern: str = BYTE_BPE_PATTERN) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding without special tokens from a file with one base64 token and rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Return the token ids of the full text.

    The text is split only before the last character of a very long whitespace run, where pre-tokenization also splits.
    """
    split_points = (
        [run.end() - 1 for run in _LONG_WHITESPACE_RUN.finditer(text)]
        if len(text) > _LONG_RUN_CHARS
        else []
    )
    chunks = (text[start:end] for start, end in pairwise([0, *split_points, len(text)]))
    return np.concatenate(
        [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
    )
