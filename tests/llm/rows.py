"""Small made-up documents for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, place int, score double, component double"
#: Null, empty, blank, one word, odd white space and signs, and a long text.
ODD_TEXTS = [None, "", "  \n\t ", "word", "a\u00a0b \u2003c\u2028d  e\n\nf", "it's \x1c 123 \u201cok\u201d\u2026 <|endoftext|>", "Stra\u00dfe \u00c9t\u00e9 \u03a3\u0391\u03a3",
             "long " * 30_000, "x" * 50_000]


def sentence(random_: random.Random, words: int) -> list[str]:
    return ["".join(random_.choice("abcdefgh") for _ in range(random_.randint(1, 4))) for _ in range(words)]


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """A row per text, with columns whose names the operators might use themselves."""
    rows = [(first + k, text, "en", k, 0.5, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
