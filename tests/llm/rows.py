"""Rows that several tests of the text jobs share."""

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=1, source="site"):
    """A table with the columns of ``documents`` and rising ids."""
    rows = [(first_id + i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LAYOUT)


def sentence(seed: int, n: int) -> str:
    """``n`` made-up words that no other seed shares."""
    return " ".join(f"w{seed}x{i * 7919 % 1009}" for i in range(n))


def odd_documents(spark):
    """NULLs in every column, empty and very long texts, ties, repeated rows,
    and extra columns named like those the jobs use themselves."""
    long_text = " ".join(sentence(i, 1000) for i in range(30))
    rows = [
        (1, None, None, None, None),
        (None, "a text without an id " * 4, "en", "s", 84),
        (2, "", "en", "s", 0),
        (3, " \t\n", "en", "s", 3),
        (4, long_text, "en", "s", len(long_text)),
        (5, "same words in two rows of the table, ten at least", "en", "s", 49),
        (5, "same words in two rows of the table, ten at least", "en", "s", 49),
        (6, "same words in two rows of the table, ten at least", "de", None, 49),
        (7, "   \U0001f600 é <|endoftext|> \x00 \x1f", None, "s", None),
    ]
    extra = "fp long, row string, id long, _id string, _kept string, _gone string, _passes string, pass int, digest string, key string"
    values = (1, "r", 2, "x", "y", "z", "p", 3, "d", "k")
    return spark.createDataFrame([r + values for r in rows], f"{LAYOUT}, {extra}")
