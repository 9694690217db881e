import pytest

from tidemark.session import shared_dir


@pytest.fixture(autouse=True)
def checkpoints(spark):
    """Operators cut lineage with checkpoints, so the session needs a folder for them."""
    shared_dir(spark)


# Made up for the tests: null, empty and blank texts, repeated rows, copies that
# differ in blanks, doubled spaces, control characters, and text in many scripts.
ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    " a",
    "a ",
    "a  b   c\n d\n\n e \t f",
    "The  cat's hat isn't 12 345. <|endoftext|> Next <|endoftext|>x",
    "naïve CAFÉ — “quoted” ﬁ ｱ 日本語 テスト 😀👩‍👩‍👧  x y \x1c z\x85w",
    "▁ a▁b ▁▁ c <s> </s> <0x41> <unk>",
    "x" * 5000 + " " + "word " * 3000,
    "same words here",
    "same  words\there",
    "samewordshere",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[12], rows[12], (None, "a null key", 0, None), (None, "same words here", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, score string")
