"""Small test corpora. All texts, insults and languages are synthetic."""

import random
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ra", "tu", "ne", "so", "vi", "da", "pe"],
    "bb": ["sch", "ung", "ber", "ä", "keit", "pf", "ei", "zü", "ach", "ge"],
    "cc": ["ция", "ко", "ры", "ст", "ен", "ва", "ло", "ни", "жи", "то"],
    "dd": ["eau", "que", "é", "oi", "tre", "aux", "ç", "ier", "ment", "ou"],
}

# Column names the operators use themselves, for testing name collisions.
CLASHING_COLUMNS = """score spans row label kept bucket payload content salt item length offset component linked_to remainder
unwanted n_tokens n_words matches candidates has_letter text_hash vector code sequence_id""".split()


def generate_text(seed, num_words: int, language: str = "aa") -> str:
    """Generate random text with enough variety that different seeds share no phrases."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edited(text: str, places) -> str:
    """Return ``text`` with the words at the indices in ``places`` replaced."""
    words = text.split()
    for index in places:
        words[index] = f"edit{index}x{len(places)}"
    return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, tiny, periodic, non-ASCII and very long texts, most duplicated, some with extreme IDs."""
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "123 456",
        "Ab cD",
        "\x00" * 120,
        "a" * 30_000,
        "ha " * 3000,
        "é" * 70,
        long_text,
    ]
    texts += [
        "😀 ΟΔΟΣ İ é ́x <|endoftext|> it's a b\x1cc <|ENDOFTEXT|>",
        generate_text(1, 80, "cc"),
    ]
    texts_by_id = dict(enumerate(texts + texts, start=-3))
    return texts_by_id | {
        -(2**63): generate_text("low", 70),
        2**63 - 1: f"{generate_text('low', 70)} {long_text[5000:9000].upper()}",
    }


def make_docs_df(spark: SparkSession, texts: dict, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).coalesce(partitions)


def make_edge_case_docs_df(spark: SparkSession, texts: dict) -> DataFrame:
    """Create a DataFrame from ``texts``, adding a row with a null ID and columns with clashing names."""
    return with_clashing_columns(
        make_docs_df(spark, texts | {None: generate_text("low", 70)})
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    values = cycle([lit("other"), lit(None).cast("string")])
    return df.withColumns(dict(zip(CLASHING_COLUMNS, values)))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
