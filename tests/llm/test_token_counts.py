import os
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from event_refinery.llm import reports, tokenization
from event_refinery.llm.token_counts import CACHE_SCHEMA, count_tokens
from event_refinery.llm.tokenization import TokenizerFile
from tests.llm.corpora import (
    make_edge_case_docs_df,
    collect_by_doc_id,
    make_docs_df,
    edge_case_texts,
    generate_text,
)

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "'s",
    "Σ",
    "İ",
    "<|endoftext|>",
    "<|",
    "12",
    "a",
    ".",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read(reports.TOKENIZER)


def encode(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_word_by_word_encoding_matches_reference_tokenizer(
    tokenizer, library_ids, texts
):
    assert tokenizer.word_by_word
    assert encode(tokenizer, texts) == list(map(library_ids, texts))


def test_full_word_cache_does_not_affect_encoding(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_WORDS", 50)
    for text in (generate_text(seed % 2, 3000) for seed in range(4)):
        assert encode(tokenizer, [text]) == [library_ids(text)]


def test_report_matches_reference_tokenizer(
    spark, sample_data, sample_texts, library_ids
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: (len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    }
    assert (
        collect_by_doc_id(
            reports.token_counts(spark, sample_data),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_edge_case_texts_with_three_tokenizers_sharing_cache(
    spark, workspace, library_ids
):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    texts = edge_case_texts() | {100: "a b", 101: "a \n\n b "}
    byte_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encoders = {
        reports.TOKENIZER: library_ids,
        "byte_bpe_50k.json": lambda text: byte_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        "piece_bpe_32k.model": sentencepiece.SentencePieceProcessor(
            f"{tokenizer_dir}/piece_bpe_32k.model"
        ).encode,
    }
    for name, encoder in encoders.items():
        counts_df = count_tokens(
            make_edge_case_docs_df(spark, texts),
            TokenizerFile.read(name, tokenizer_dir),
            workspace.path("cache"),
        )
        assert collect_by_doc_id(counts_df, "n_tokens") == {
            doc_id: len(encoder(text or "")) for doc_id, text in texts.items()
        }


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, workspace, tokenizer
):
    cache = workspace.table("cache", CACHE_SCHEMA)
    count_tokens(
        make_docs_df(
            spark, dict.fromkeys(range(300), "the cat") | {300: " the \t cat\n"}
        ),
        tokenizer,
        cache.path,
    )
    assert [row.n_tokens for row in cache.read().collect()] == [2]

    # Seed the cache with a fake count, stored twice, to verify that cache hits are not re-encoded.
    fake_cache_df = cache.read().replace(2, 99)
    cache = workspace.store("falsified", fake_cache_df.union(fake_cache_df))
    counts_df = count_tokens(
        make_docs_df(spark, {1: "the  cat", 2: "the big cat"}), tokenizer, cache.path
    )
    assert collect_by_doc_id(counts_df, "n_tokens", "cached") == {
        1: (99, True),
        2: (3, False),
    }
    assert cache.read().count() == 3


def test_rows_with_same_doc_id_are_counted_separately(spark, workspace, tokenizer):
    docs_df = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (1, "a b c")], "doc_id long, text string"
    )
    assert sorted(
        row.n_tokens
        for row in count_tokens(docs_df, tokenizer, workspace.path("cache")).collect()
    ) == [2, 2, 3]
