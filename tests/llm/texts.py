"""Small made-up corpora with odd rows, for all corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, quality string, spans string, chunk int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and river stone light Üben naïve green walks under a mountain slowly".split()) + str(rng.randrange(40))
                    for _ in range(words))


def corpus(spark):
    """Copies, near copies, shared passages, nulls, blanks, a long text and repeated rows; some
    columns have names that operators use themselves."""
    base, passage = prose(1, 120), prose(2, 30)
    texts = [base, base, base.replace("river", "brook", 1), prose(3, 90) + " " + passage, passage + "\n" + prose(4, 70),
             None, "", " \t\n", "three short words", "Three Short words", "x" * 3000, prose(5, 20_000),
             "again and again " * 60, "mail bob@example.org or +1 (017) 555-7713, 4845168114407329", "日本語 🎉  text\r\nline"]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "é"][i % 4], None if t is None else len(t), "s", "q", "p", 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[5]], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
