"""Made-up documents for the tests, odd ones included."""

import random

DOCUMENTS = "doc_id long, text string, source string, band string, row string"


def word_list(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ka", "lo", "mi", "ru", "te", "so", "né"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def odd_documents(spark):
    """Copies, near copies, shared passages, null, empty and blank texts, a repeated row, and clashing column names."""
    base, other, shared = word_list(1, 120), word_list(2, 90), word_list(3, 70)
    near = base[:60] + ["changed"] + base[61:]
    texts = [
        (1, " ".join(base)),
        (2, " ".join(base).upper().replace("É", "é")),
        (3, " ".join(near)),
        (4, " ".join(word_list(4, 40) + shared + word_list(5, 30))),
        (5, "\n".join(word_list(6, 20)) + "\n" + " ".join(shared)),
        (6, " ".join(other)),
        (7, None),
        (8, ""),
        (9, " \n\t "),
        (10, "one"),
        (11, "one"),
        (12, " ".join(["of"] * 400)),
        (13, "x" * 3000),
        (14, "Two  spaces, 漢字, </s> and a tab\t."),
        (6, " ".join(other)),
    ]
    return spark.createDataFrame([(i, t, "s", "b", "r") for i, t in texts], DOCUMENTS)
