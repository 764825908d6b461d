"""All credentials below are made up for these tests."""

import hashlib

import pyarrow as pa
from corpus import documents, empty, odd_texts
from pyspark.sql import functions as F

from tickerlake.llm import secret_links as sl

ACCESS = "AKIA" + "ABCDEFGH01234567"
KEY = "abcdefghij0123456789ABCDEFGHIJ0123456789"
HEX = "0123456789abcdef01234567"


def test_plain_patterns_and_their_order():
    text = f'é Password = "{HEX}" secret: token: abcdefgh {ACCESS} AKIASHORT {HEX[:23]}'
    assert sl.base_spans(text) == [
        (2, 38, "assign"), (14, 38, "hex"), (64, 84, "access")]


def test_digest_covers_plain_spans_only(spark):
    text = f"{ACCESS} {KEY} https://db.invalid/x"
    row = documents(spark, [text]).select(sl.secrets(F.col("text")).alias("s")).first().s
    assert (row.n_assign, row.n_access, row.n_hex) == (0, 1, 0)
    assert row.base_sha256 == hashlib.sha256(b"access:0:20").hexdigest()
    assert row.spans == "access:0:20,key:21:61,endpoint:62:82"


def test_weak_parts_need_a_complement_in_scope():
    def kinds(text):
        return [s[2] for s in sl.linked_spans(text, sl.base_spans(text))]
    assert kinds(KEY) == [] and kinds("https://db.invalid/x") == []
    assert kinds(f"{ACCESS} {'word ' * 100} {KEY}") == []
    assert kinds(f"{ACCESS} {'word ' * 10} {KEY}") == ["key"]
    assert kinds(f"https://db.invalid/x {KEY}") == ["key", "endpoint"]


def test_a_labelled_secret_is_a_complement_and_covers_what_it_holds():
    def linked(text):
        return [text[a:b] for a, b, _ in sl.linked_spans(text, sl.base_spans(text))]
    assert linked("https://db.invalid/x password=hunter2222") == ["https://db.invalid/x"]
    inside = f"token={'/'.join([HEX] * 5)}/{KEY} {ACCESS}"
    assert linked(inside) == [] and linked(f"{inside} {KEY}") == [KEY]


def test_a_key_after_an_equals_sign_is_found_beside_its_identifier():
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY}\n"
    base = sl.base_spans(text)
    assert [text[a:b] for a, b, _ in base + sl.linked_spans(text, base)] == [ACCESS, KEY]
    assert sl.mask_texts(pa.array([text])).to_pylist() == [
        "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n"]


def test_masking_leaves_other_text_alone(spark):
    texts = [f"a token={HEX} b {ACCESS}, {KEY}.", "nothing here", *odd_texts()]
    got = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(
        sl.masked(F.col("text"))).collect()]
    assert got == ["a [secret] b [secret], [secret].", *texts[1:]]
    assert empty(spark).select(sl.masked(F.col("text")), sl.secrets(F.col("text"))).count() == 0
