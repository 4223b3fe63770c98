"""Small synthetic test corpora. All words, insults and addresses are fictitious."""

import random

from pyspark.sql import functions as F

# Names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "count row score label keep_id kept digest file shard words position cell ids start offset removed rule host "
    "_metadata _lookup_doc_id"
).split()


def random_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ro", "su", "ti", "va", "ze"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(
        list(rows.items() if isinstance(rows, dict) else rows), schema
    ).coalesce(2)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


LONG_TEXT = "\n".join(random_text(line, 40) for line in range(1_500))
NO_WHITESPACE_TEXT = "日本語é" * 30_000

# The texts from `make_edge_case_documents` after dropping null ids and deduplicating by id.
EDGE_CASE_TEXTS = {
    -5: "Zoë  ÉTÉ\t\r\n  it's  <|endoftext|>, \U0001f3ce!",
    0: None,
    1: "",
    2: " \n\t ",
    3: "12 345 ?!",
    4: "one",
    5: "ONE",
    6: random_text("twice", 30),
    7: "the greater of two texts",
    8: LONG_TEXT,
    9: NO_WHITESPACE_TEXT,
    2**40: LONG_TEXT + " and a last word",
}


def make_edge_case_documents(spark):
    """Build documents with null, empty and very long texts, duplicate rows and ids, a null id and clashing columns."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (6, EDGE_CASE_TEXTS[6]),
        (7, "a lesser text"),
        (None, "one"),
    ]
    labeled_rows = [
        (doc_id, text, None if doc_id in (0, 4) else "xx") for doc_id, text in rows
    ]
    return with_clashing_columns(
        make_df(spark, labeled_rows, "doc_id bigint, text string, lang string")
    )
