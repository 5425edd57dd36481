"""Licence phrases and templates, against plain Python."""

import re

from reelmetrics.llm.license_scan import PHRASES, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


TEXTS = [
    None, "", "...", "Released under the MIT License. Under the MIT license!", "under the mit", "license version 2", "CC BY-NC 4.0",
    "é Apache License, Version 2.0 x", "under the mit licenseé", "under\nthe-mit_license cc by\u00a0nc", "word " * 30000 + "cc by nc",
]


def test_phrases_equal_plain_search(corpus):
    out = {r.doc_id: r for r in scan_licenses(corpus(list(enumerate(TEXTS)))).collect()}
    assert len(out) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = out[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_templates_accept_only_the_mandatory_wording(corpus):
    templates = {"t": "this <2> is free [as in beer] for all"}
    texts = ["This nice tool is free for all!", "this is free as in beer for all", "this is free as in for all", "this one two three is free for all", "x this tool is free for"]
    out = {r.doc_id: (r.labels, r.score) for r in scan_licenses(corpus(list(enumerate(texts))), {}, templates).collect()}
    assert [out[i][0] for i in range(5)] == ["t", "t", "", "", ""]
    assert out[0][1] == out[1][1] == 1.0 and out[4][1] == 0.0
