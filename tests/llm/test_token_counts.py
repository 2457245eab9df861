"""Token counts equal those of the vocabulary's own library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from bizlens.llm.token_counts import TokenCounter, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(texts):
    return [len(x.ids) for x in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def odd_texts():
    """Made-up texts: every Latin character between others, random mixtures, long runs and spelt-out special tokens."""
    around = ("a%sb", "1%s2", "!%s!", " %s x", "%s%s", "\n%s's", "'%s")
    texts = [form.replace("%s", chr(k)) for k in range(0x250) for form in around]
    pick = random.Random(5)
    letters = "aaabcdestth'''   \n\n\t!?.-123éßЖ中漢😀‍́\x00\x1c\xa0᠎"
    texts += ["".join(pick.choices(letters, k=pick.randrange(60))) for _ in range(3000)]
    return texts + ["a" * 5001, "=-" * 3000, "the" * 4000, " " * 3001, "x<|endoftext|>y  <|endoftext|><|endoftext|> 's", "I'll we've 'sabc can't''s \n's"]


def test_counts_of_odd_texts():
    texts = odd_texts()
    assert TokenCounter(PATH).count(texts) == library_counts(texts)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr("bizlens.llm.token_counts.SPAN", 7)
    monkeypatch.setattr("bizlens.llm.token_counts.TABLE_ROWS", 20)
    texts = odd_texts()[-400:] + ["some words that go on, and on 's and 12 on " * 50]
    counter = TokenCounter(PATH)
    assert [counter.count([t])[0] for t in texts] == library_counts(texts)


def test_table_of_documents(spark):
    rows = [(1, "Some words.", 5), (2, None, 6), (None, "", 7), (1, "Some words.", 8), (3, "é" * 9, 9)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, id int"))
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got.collect()) == sorted((d or 0, len((t or "").encode()), n) for (d, t, _), n in zip(rows, library_counts([t or "" for _, t, _ in rows])))
    assert token_counts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
