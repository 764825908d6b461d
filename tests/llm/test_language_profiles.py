import random

from corpus import empty, odd_texts
from pyspark.sql import functions as F

from tickerlake.llm import language_profiles as lp

# Made-up languages: each strings its own syllables together.
SYLLABLES = {"xa": "tho wen ick ral", "xb": "sçu mão lha ção", "xc": "грi шом вел та"}


def sentence(lang, rng, n=25):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(4)
    texts = [(lang, sentence(lang, rng)) for lang in SYLLABLES for _ in range(40)]
    profiles = lp.fit_profiles(spark.createDataFrame(texts + [(None, "tho")], "lang string, text string"))
    assert set(profiles) == set(SYLLABLES)
    held_out = [(lang, sentence(lang, rng, 3), 1.0) for lang in SYLLABLES for _ in range(30)]
    got = spark.createDataFrame(held_out, "lang string, text string, score double").select(
        "lang", lp.predicted_language(F.col("text"), profiles).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 < r.p.score <= 1 for r in got)


def test_profile_is_the_true_ranking(spark):
    frame = spark.createDataFrame([("x", "Aab a"), ("x", None), ("x", "12")], "lang string, text string")
    ranking = lp.fit_profiles(frame)["x"]
    assert [g for g in ranking if g in (ord("a"), ord("b"))] == [ord("a"), ord("b")]


def test_texts_without_letters_are_undetermined(spark):
    frame = spark.createDataFrame([("x", "some words")], "lang string, text string")
    profiles = lp.fit_profiles(frame)
    odd = spark.createDataFrame([(t,) for t in [None, "", "12 !?", *odd_texts()]], "text string")
    got = [(r.text, r.p.lang) for r in odd.select("text", lp.predicted_language(
        F.col("text"), profiles).alias("p")).collect()]
    assert all((lang == "und") == (not any(c.isalpha() for c in text or "")) for text, lang in got)
    none = lp.fit_profiles(empty(spark))
    assert none == {}
    assert odd.select(lp.predicted_language(F.col("text"), none).lang).distinct().collect()[0][0] == "und"
