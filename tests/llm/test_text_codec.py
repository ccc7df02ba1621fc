"""Tests for lossless compression of shuffled texts and excerpts."""

from event_refinery.llm import passages
from event_refinery.llm.tasks import TextCodec, map_groups, count_text_bytes
from tests.llm.corpora import edited, make_docs_df, generate_text


def test_fitted_codec_compresses_similar_texts_and_round_trips_any_bytes(spark):
    # Synthetic texts with recurring phrases, plus synthetic binary data.
    docs_df = make_docs_df(
        spark,
        {
            n: " ".join(generate_text((n + line) % 50, 30) for line in range(10))
            for n in range(600)
        },
    )
    default_codec = TextCodec()
    fitted_codec = TextCodec.fitted(docs_df, count_text_bytes(docs_df))
    excerpts = [generate_text(n, 30).encode() for n in range(50)]
    assert (
        fitted_codec.compressor()(excerpts).nbytes
        < default_codec.compressor()(excerpts).nbytes / 2
    )
    texts = [*excerpts, b"", bytes(range(256)) * 99]
    for codec in (default_codec, fitted_codec, TextCodec.fitted(docs_df.limit(0), 0)):
        assert codec.decompressor()(codec.compressor()(texts)).to_pylist() == texts


def test_excerpts_are_compressed_before_shuffle(spark, monkeypatch):
    shuffled_excerpts = []

    def map_groups_spy(df, *args):
        shuffled_excerpts.append(df.select("excerpt").toArrow()["excerpt"])
        return map_groups(df, *args)

    monkeypatch.setattr(passages, "map_groups", map_groups_spy)
    # Synthetic text and edits.
    passages.remove_repeated_passages(
        make_docs_df(
            spark, {n: edited(generate_text("crowd", 120), [n]) for n in range(100)}
        )
    )
    (excerpts,) = shuffled_excerpts
    assert 0 < excerpts.nbytes < 0.9 * TextCodec().decompressor()(excerpts).nbytes
