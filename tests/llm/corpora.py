"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    shard bucket hub block weight digest kept repeats carried score length piece start offset node parent rank votes
    n_words n_bytes n_shingles component_id similarity rejected sequence_id code position status _group _slice
""".split()

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ve pa".split(),
    "bb": "sch ung ber keit zü ach tz ein lö".split(),
    "cc": "eau oi qué ç aux ment elle ier è".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(len(words) < 3, 1)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def generate_repetitive_rows(seed: int) -> list[tuple]:
    """Generate documents with shared passages in varied contexts, copies, periodic text, nulls and duplicate IDs."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, rng.randint(5, 70), rng.choice(list(SYLLABLES)))
        for _ in range(8)
    ]

    def generate_segment():
        words = rng.choice(passages).split(" ")
        excerpt = " ".join(words[rng.randrange(4) : len(words) - rng.randrange(2)])
        return rng.choice(
            [
                generate_text(rng, rng.randint(1, 25)),
                excerpt,
                apply_random_edits(rng, excerpt, 1),
            ]
        )

    texts = [
        rng.choice([" ", "\n", " \t ", ""]).join(
            generate_segment() for _ in range(rng.randint(1, 5))
        )
        for _ in range(120)
    ]
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randint(15, 90))) for _ in range(20)
    ]
    texts += [texts[0]] * 30 + [
        None,
        "",
        " \n",
        "a" * 300,
        "a" * 50,
        "a" * 49,
        "é" * 60,
        "x" + "é" * 40 + "è",
    ]
    texts += ["\0" * 70, "\0" * 51, "no break " * 45, "w" * 3000 + " end" * 30]
    ids = rng.sample(range(-500, 500), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[3],
        (ids[4], texts[5]),
        (None, texts[6]),
        (None, passages[0] * 2),
        (2**62, texts[7]),
    ]


def find_connected_components(edges) -> dict:
    """Map each node in ``edges`` to the minimum ID in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
