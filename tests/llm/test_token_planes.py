import os

import numpy as np
import pytest
from corpus import documents, empty, odd_texts, prose
from tokenizers import Tokenizer

from tickerlake.llm import token_planes as tp
from tickerlake.session import work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 7, tp.BLOCK_IDS, tp.BLOCK_IDS * 2 + 5])
def test_planes_give_back_the_ids(bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
    assert (tp.from_planes(tp.to_planes(ids, bits), n, bits) == ids).all()


def test_documents_come_back_in_order(spark, monkeypatch):
    texts = odd_texts() + ["don't  <|endoftext|>\r\nÁ ΟΔΟΣ ΣΑΣ\tİx 3.14"] + [prose(i, 50) for i in range(40)]
    docs = documents(spark, texts).repartition(5)
    docs = docs.union(docs.where("doc_id = 6")).union(docs.where("doc_id = 7").selectExpr(
        "null", "text", "lang", "source", "n_chars"))
    path = work_dir(spark, "tokens")
    tp.write_tokens(docs, path, PATH, 2, plane_bits=1)
    got = tp.read_tokens(spark, path).orderBy("start").collect()

    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    order = [7, *range(7), 6, *range(7, len(texts))]
    expected = [plain.encode(texts[i] or "", add_special_tokens=False).ids + [2] for i in order]
    assert [r.doc_id for r in got] == [None, *order[1:]]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == expected
    assert [r.start for r in got] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [r.n_tokens for r in got] == list(map(len, expected))


def test_words_are_encoded_as_in_a_whole_text_within_a_bounded_memory(monkeypatch):
    monkeypatch.setattr(tp, "CACHED_WORDS", 100)
    marks = [chr(i) for i in range(0x3100)]
    texts = [" ".join(f"Ab{m}c's {m}{m}1 {m} É{m}x.'s {m}Z?!" for m in marks[i::40]) for i in range(40)]
    plain, words = Tokenizer.from_file(PATH), tp.WordTokenizer(PATH)
    plain.encode_special_tokens = True
    for text in texts + ["<|endoftext|>Don't <|startoftext|> x" + "Y" * 5000]:
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
        assert len(words) <= 100


def test_an_empty_table_gives_an_empty_file(spark):
    path = work_dir(spark, "tokens")
    tp.write_tokens(empty(spark), path, PATH, 2)
    assert tp.read_tokens(spark, path).count() == 0
