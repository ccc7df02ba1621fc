import os

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from event_refinery.llm.reports import TOKENIZER

# Disable Hypothesis deadlines: sharing the machine with the Spark JVM makes per-example timing unreliable.
settings.register_profile("beside-spark", deadline=None)
settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def sample_texts(sample_data):
    table = pq.read_table(f"{sample_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
