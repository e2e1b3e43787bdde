import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from edgemate.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(frame):
    """Build a three-partition (doc_id, text) DataFrame, plus columns with conflicting names."""

    def build(rows):
        extra_columns = (
            lit(f"{name} value").alias(name) for name in CONFLICTING_COLUMN_NAMES
        )
        return frame(rows, DOCUMENTS_SCHEMA).coalesce(3).select("*", *extra_columns)

    return build


@pytest.fixture(scope="session")
def tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def library_ids():
    """Encode whole texts with the tokenizers library, appending token id 0 to each."""

    def encode(name, texts):
        path = name if os.path.isabs(name) else get_tokenizer_path(name)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
        ]

    return encode
