"""Small synthetic corpora for the tests."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from tests.support import frame

# The operators' internal and output column names, plus names that need quoting in SQL.
CONFLICTING_COLUMNS = (
    "_spare_0",
    "_SPARE_1",
    "version",
    "block",
    "shard",
    "start",
    "end",
    "owner",
    "spans",
    "digest",
    "original",
    "others",
    "col",
    "first",
    "turns",
    "vector",
    "tilt",
    "size",
    "kept",
    "a.b",
    "c `d`",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "né", "tu", "ß", "ri", "語", "sa", "ven"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + ["\n", "  ", ".\t"]) for word in words
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2))
    return " ".join(words)


def generate_edge_case_docs(seed: int = 0, long_words: int = 30_000) -> list[tuple]:
    """Generate documents with exact duplicates, near-duplicates and shared passages.

    Also includes null, blank, very long and repeated rows.
    """
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(30, 250)) for _ in range(12)]
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, long_words)
    texts = [
        *originals,
        *originals[:3],
        *[
            apply_random_edits(rng, originals[3], n_edits)
            for n_edits in (1, 1, 2, 3, 5, 8, 13)
        ],
        *[
            f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, 9)}"
            for _ in range(15)
        ],
        *[originals[4].replace("ka", "KA"), originals[5].replace(" ", "\r\n")],
        originals[6].upper(),
        *[
            f"{originals[7]}\n{originals[7]}",
            "ab " * 300,
            "ab " * 200,
            "z" * 101,
            "é" * 2000,
        ],
        *[long_text, long_text[5000:9000], "two words", "Two  words", "two words more"],
        *[
            None,
            None,
            "",
            " \n\t\x0b\x0c",
            "\x00 \x1c\x85\xa0 😀",
            "<|endoftext|> <s> ▁x",
        ],
    ]
    rows = list(zip(rng.sample(range(-5, 500), len(texts)), texts))
    return [
        *rows,
        rows[8],
        rows[0],
        (rows[9][0], passage),
        (None, originals[0]),
        (None, None),
    ]


def create_docs_df(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame with each of ``CONFLICTING_COLUMNS`` added and set to its own name."""
    return frame(spark, schema, rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_preserved(result_df, *overwritten_columns: str) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    assert [name for name in CONFLICTING_COLUMNS if row[name] != name] == list(
        overwritten_columns
    )
