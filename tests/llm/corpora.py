"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starforge.sources.tables import create_small_df

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row shard owner target spans hits score slot group identity fingerprint length rank piece "
    "pieces host cohort node block vector lines part copy id toxic N_WORDS odd.name"
).split()


def documents(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def read_stored_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def prose(rng, num_words, vocabulary=400):
    return " ".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(['', 'é', 'ß'])}"
        for _ in range(num_words)
    )


def make_edge_case_corpus(seed=0):
    """Build a corpus with duplicate rows and copied, overlapping, periodic, null, empty and long texts."""
    rng = random.Random(seed)
    source_words = prose(rng, 600).split()
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "a" * 700,
        "a" * 90,
        "la " * 300,
        "la " * 36,
        "do re " * 17,
    ]
    for _ in range(60):
        start = rng.randrange(550)
        passage = rng.choice([" ", " ", "\n", " \t"]).join(
            source_words[start : start + rng.randrange(80)]
        )
        texts.append(
            f"{prose(rng, rng.randrange(30))} {passage} {prose(rng, rng.randrange(30))}"
        )
    texts += [prose(rng, 200, vocabulary=1) for _ in range(5)]
    texts += [texts[20]] * 5 + [f"{texts[30]} and again {texts[30]}"]
    texts.append(f"{prose(rng, 70_000)} {texts[40]} {' '.join(source_words)}")
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    repeated = prose(rng, 50)
    rows += [
        (500, f"{repeated} {repeated}"),
        (501, f"{repeated} - {repeated}"),
        (-3, repeated[:150]),
    ]
    return [
        *rows,
        rows[7],
        rows[8],
        (None, rows[9][1]),
        (None, prose(rng, 40)),
        (5, rows[11][1]),
    ]
