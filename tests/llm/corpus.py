"""Test data for the corpus tests. All of it is synthetic, including edge cases and malformed text."""

import random

import pyarrow as pa

from tests.support import create_df

SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row id root spans ids kept votes shard copy_no block".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "a b c",
        "\n\nline\n\nline\n",
    ),
    *(
        "ÀÉÎ straße İstanbul ΟΔΥΣΣΕΥΣ",
        "e\u0301 \u0301 a\u00a0 b\u2003 c\u3000\nd\x85 e\x1c f\x00g",
    ),
    *(
        "日本語のテキスト。次の文。",
        "👩\u200d👩\u200d👧 🎉🎉 x",
        "it's  we'll   they've\t\t'd ' s 'S",
    ),
    *("<|endoftext|>", "a <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> c"),
    *("12345 3.14 ٣ ½", "x</w> </w>y", "tail \t "),
]


def generate_text(seed, word_count):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, tokens = random.Random(seed), []
    syllables = "ba cor den é fi gal ho in jas ku lem mö nor op qua ris".split()
    for position in range(1, word_count + 1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        ends_sentence = rng.random() < 0.1 or position == word_count
        tokens.append(
            word + (rng.choice([". ", ". ", ". ", ".\n"]) if ends_sentence else " ")
        )
    return "".join(tokens).strip()


def make_edge_case_rows(long_word_count=30_000):
    """Build rows with edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text("long", long_word_count)], start=1000
        )
    )
    duplicate_row = (2000, generate_text("repeated", 80))
    same_id_rows = [
        (2001, generate_text("first", 70)),
        (2001, generate_text("second", 70)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text("nameless", 70)),
        (None, None),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns that collide with internal operator columns."""
    df = create_df(spark, rows, SCHEMA).repartition(num_partitions)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def create_embeddings_df(spark, rows):
    ids, vectors = ([row[i] for row in rows] for i in range(2))
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "1 AS id", "2 AS score"
    )
