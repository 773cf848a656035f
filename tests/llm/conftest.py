import pytest

# Made-up rows: nulls, blanks, copies, ties, repeated ids and a very long text.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "One two three four five",
    "one  two three four five",
    "One two three four five",
    "The same long line that five documents have in common.\nown line a",
    "the same long line that five documents have in common.  \nown line b\n",
    "The same long line that five documents have in common.",
    "x\nThe same long line that five documents have in common.\nThe same long line that five documents have in common.",
    "\tThe SAME long line that five documents have in common.\r\nend",
    "Überall ΟΔΟΣ İstanbul don't 12 <|endoftext|> 你好 \U0001f600",
    "word " * 30_000,
    "a" * 50_000,
    "CC-BY cc by. All rights reserved, ALL RIGHTS\nRESERVED and the General Public License",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts and extra columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, 1, 9, "x", 0.5) for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[3])
    columns = "doc_id long, text string, lang string, source string, n_chars long, key long, kept string, score double"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


@pytest.fixture(scope="session", params=["documents", "odd_documents", "no_documents"])
def any_documents(request):
    return request.getfixturevalue(request.param)
