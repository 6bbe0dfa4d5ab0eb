import os
import random

import pytest

#: Names that the operators use inside; a table may have them too.
CLASHING = "size long, score double, kept boolean, row string, node long, copies int, sequence_id long, component_id long, shingles string, host string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_up_text(seed: int, words: int) -> str:
    """Invented words in lines of twelve, no two texts alike."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 12]) for i in range(0, words, 12))


def frame(spark, rows, extra: bool = True):
    """Documents (doc_id, text, source), with columns of clashing names."""
    names = [part.split()[0] for part in CLASHING.split(", ")] if extra else []
    schema = "doc_id long, text string, source string" + (", " + CLASHING if extra else "")
    return spark.createDataFrame([(*row, *[None] * len(names)) for row in rows], schema)


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, copied, very long and unusual texts; null and repeated ids."""
    long_text = made_up_text(1, 30_000)
    own = made_up_text(2, 120)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n ", None),
        (4, own, "a"),
        (4, own, "a"),
        (5, own.upper(), "b"),
        (None, own + " more", "b"),
        (None, None, None),
        (6, long_text, "b"),
        (7, "x" * 50_000, "c"),
        (8, "one two", "c"),
        (9, "one two", None),
        (10, "é漢字🙂 <|endoftext|> </s> \0 a\u00a0b\u2028c  d", "c"),
        (11, made_up_text(3, 300), "d"),
        (4, made_up_text(4, 50), "d"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return frame(spark, odd_rows).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
