"""Small document tables that hold odd rows: nulls, blanks, copies, long words and clashing column names."""
import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, key string, copies int"


def invented_text(rng, n_words):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(4)
    passage = invented_text(rng, 60)
    base = invented_text(rng, 300)
    texts = [None, "", " \n\t ", "word", "Two words", base, base, base.upper(), base.replace(" ", "\n", 5),
             passage, f"{invented_text(rng, 80)} {passage} {invented_text(rng, 90)}", f"{passage} {invented_text(rng, 120)}",
             "x" * 40_000, "a b " * 3000, "é à  ß　z <|endoftext|>don't", *[invented_text(rng, rng.randrange(1, 200)) for _ in range(25)]]
    return [(i * 3 + 1, t, [None, "a", "b", ""][i % 4], "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
