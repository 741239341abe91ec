import base64
import os
from pathlib import Path

import pytest
import tiktoken

from spendloom.llm.bpe import Tokenizer
from spendloom.llm.pre_tokens import SPLIT_PATTERN
from spendloom.llm.queries import VOCABULARY, load_corpus_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_corpus_tokenizer()


@pytest.fixture(scope="session")
def encoding() -> tiktoken.Encoding:
    """Load the same vocabulary into tiktoken, the reference implementation for its file format."""
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
