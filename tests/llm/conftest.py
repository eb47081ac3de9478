import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with the cases every operator must bear: nulls, no words, copies, clashing column names."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(12, 90))) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", None, "", " \n\t ", "é日本 语\x00 a  b", "x" * 5000, "one two\n" * 40, " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, "src", 1.0, "old") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[2], "src", 1.0, "old"), (5, "same id, other text", None, None, None)]
    schema = "doc_id bigint, text string, source string, score double, kept string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
