"""Token counts against the tokenizers library on whole texts."""

import os

import pytest

from reelmetrics.llm.token_counts import load_tokenizer, pre_tokens, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_counts_equal_whole_text_encoding(spark, corpus, folder_mid):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = [None, "", " \t\r\n", "It's <|endoftext|>x<|startoftext|> 1234 don't", "A\u00a0B\u2003c\x1cd\x0be\x85f", "e\u0301 \u0301 İSTANBUL ΣΑΣ ﬁ", "x" * 5000, "\x00 \x00a", "👩‍👩‍👧 한국어 a\u0300\u0301"]
    texts += [r.text for r in spark.read.parquet(f"{folder_mid}/documents.parquet").where("doc_id < 300").collect()]
    tokenizer = load_tokenizer(path)
    rows = list(enumerate(texts)) + [(0, "twice"), (0, "twice")]
    expected = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    for frequent in (50, 1 << 18):
        assert sorted(tuple(r) for r in token_counts(corpus(rows), path, frequent).collect()) == expected
    assert token_counts(corpus([]), path).count() == 0


def test_runs_are_cut_as_the_tokenizer_cuts_them():
    cut = pre_tokens(load_tokenizer(os.path.join(FOLDER, "word_bpe_49k.json")))
    assert [cut(x) for x in (b"Word,", b"don't", b"x<|endoftext|>")] == [["word", ","], ["don", "'t"], [" x<|endoftext|>"]]


def test_tokenizers_that_keep_blanks_are_refused():
    with pytest.raises(ValueError):
        load_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
