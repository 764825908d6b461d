"""Small documents for the tests, made up here, with odd rows among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ("river stone lamp window garden paper cloud engine market silver bridge forest "
         "pencil harbour candle mirror valley orange basket thunder").split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) for _ in range(n_words)]
    return " ".join(w + rng.choice(["", "", "", "", ",", ".", ".\n"]) for w in words)


def rows(texts, sources=("a", "b", None)):
    return [(i, t, "en", sources[i % len(sources)], len(t) if t is not None else None)
            for i, t in enumerate(texts)]


def odd_texts():
    """Null, empty, blank, short, accented and very long texts."""
    return [None, "", " \n\t ", "one", "Grüße aus Köln, ça va?\x0bnaïve\x0c日本 語", "    x",
            prose(1, 30), prose(1, 30), "a b c d e f g h " * 12, "# $ % | <>\n\nsame line\nsame line\n same line",
            prose(2, 30_000), "x" * 70_000, prose(3, 25) + " 'tiś l'été 12345  \n\n  end "]


def documents(spark, texts, **kwargs):
    return spark.createDataFrame(rows(texts, **kwargs), SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
