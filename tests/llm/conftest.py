from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from keytide.llm.tokenizing import Vocabulary, get_default_vocabulary_path
from keytide.scratch import ScratchSpace


@pytest.fixture
def scratch(spark) -> Iterator[ScratchSpace]:
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, get_default_vocabulary_path())


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs from the smallest sample corpus."""
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
