import re

import pyarrow as pa
from corpus import SCHEMA, documents, empty, odd_texts, prose

from tickerlake.llm.sentence_spans import SentenceRuns, remove_repeated_passages, run_hashes
from tickerlake.llm.words import text_slices

# Invented passage of over fifty words; six short sentences.
PASSAGE = ("The copper kettle sang before the guests had found their chairs that night. Nobody asked "
           "who had lit the stove or why the window stood open. Outside the orchard rows of "
           "pale trees bent under the weight of early snow. A dog barked twice, then slept. "
           "Somebody counted the spoons again and wrote the number on the wall in chalk.")


def cut(docs):
    return {r.doc_id: r for r in remove_repeated_passages(docs).collect()}


def test_only_the_first_place_of_a_passage_stays(spark):
    texts = [f"{prose(1, 40)}. {PASSAGE} {prose(2, 40)}", f"Intro.\n{PASSAGE}  {prose(3, 50)}",
             prose(4, 60), f"{PASSAGE} End. {PASSAGE}", None, ""]
    got = cut(documents(spark, texts))
    assert [got[i].text for i in (0, 2, 4, 5)] == [texts[i] for i in (0, 2, 4, 5)]
    assert got[1].text == f"Intro.\n{prose(3, 50)}" and got[1].removed == [PASSAGE + "  "]
    assert "kettle" not in got[3].text and got[3].text == "End. "


def test_a_passage_within_one_document_stays_once(spark):
    got = cut(documents(spark, [f"{PASSAGE} Middle words here. {PASSAGE}"]))
    assert got[0].text == f"{PASSAGE} Middle words here. "


def test_a_passage_that_begins_in_mid_sentence_is_found(spark):
    part = " ".join(PASSAGE.split()[5:57])
    got = cut(documents(spark, [f"{prose(1, 30)} {part} {prose(2, 30)}", f"{prose(3, 30)} {part} {prose(4, 30)}"]))
    assert not got[0].removed and len(got[1].removed[0].split()) > 20
    assert prose(3, 30)[:40] in got[1].text


def test_a_passage_without_marks_is_found(spark):
    part = " ".join(re.findall("[a-z]+", PASSAGE.lower())[5:57])
    got = cut(documents(spark, [f"{prose(1, 30)} {part} {prose(2, 30)}", f"{prose(3, 30)} {part} {prose(4, 30)}"]))
    assert not got[0].removed and len(got[1].removed[0].split()) > 20
    assert prose(3, 30)[:40] in got[1].text


def test_any_fifty_shared_words_hold_a_run():
    for seed in range(300):
        part = " ".join(re.findall("[a-z]+", prose(seed, 50)))
        texts = [f"{prose(seed + n, 30)} {part} {prose(seed + n + 1, 30)}" for n in (1000, 2000)]
        first, second = (set(r) for r in run_hashes(pa.array(texts)).to_pylist())
        assert first & second


def test_marks_before_closing_quotes_and_of_other_scripts_end_a_sentence():
    text = 'She said "go." Then (he left!) and “slept.” यह घर है। वह गया'
    for texts in ([text], ["Before.", text]):
        part = next(text_slices(pa.array(texts)))
        begins = SentenceRuns(part).begins - part.bounds[-2]
        words = [text.encode()[b:].decode().split()[0] for b in begins if b >= 0]
        assert words == ["She", "Then", "and", "यह", "वह"]


def test_odd_rows(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    got = cut(docs)
    assert got[6].text == texts[6] and got[7].text == "" and got[0].text is None
    assert got[2].text == texts[2] and got[4].text == texts[4]
    assert remove_repeated_passages(docs.union(docs)).where("doc_id = 6 and size(removed) = 0").count() == 2
    assert remove_repeated_passages(empty(spark)).count() == 0
    nulls = spark.createDataFrame([(None, PASSAGE, "en", "a", 1), (3, PASSAGE, "en", "a", 1)], SCHEMA)
    assert cut(nulls)[3].text == PASSAGE and cut(nulls)[None].text == ""
