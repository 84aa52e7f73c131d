import os

import pytest

#: Made up for the tests: texts that often break text code, and plain ones.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "\n\n\t",
    "one",
    "Hello world, it's  fine.\r\n\r\nYes 12345!",
    "<|endoftext|>",
    "a <|endoftext|>b.<|endoftext|> <|endoftext|>",
    "narrow space and wide　space \u0085 next",
    "café naïve ǅ İstanbul ΣΣ ß",
    "emoji \U0001f469‍\U0001f4bb \U0001f600 done",
    "你好世界 добрый ١٢",
    "tab\x1cfile separator\x00null",
    "word " * 5000,
    "x" * 3000,
    "we'll don't I'M '' 's",
]


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows of every odd text, some twice, with a null id and columns whose names the operators use themselves."""
    rows = [(n, text, "en", f"host{n % 3}", "x", 1, [1]) for n, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[0], (None, "a text without an id", None, None, "y", 2, None)]
    names = "doc_id long, text string, lang string, source string, key string, size int, ids array<int>"
    return spark.createDataFrame(rows, names)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Documents with nulls, repeated rows and repeated ids."""
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")
