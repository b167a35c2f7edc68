"""Reference tiktoken tokenizer used to verify encodings."""

from __future__ import annotations

import os
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken

from stockwright.llm.queries import RANK_FILE
from tests.llm.corpus import SPLIT_PATTERN


@pytest.fixture(scope="session")
def library() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_text().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
