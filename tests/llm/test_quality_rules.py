"""Measures against a plain count, and the rules on lines of a site."""

import re

from tagscope.llm.quality_rules import judge_documents, keep_good_documents
from tests.conftest import data_dir
from tests.llm.rows import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def _check(docs):
    want = {r["doc_id"]: measures(r["text"]) for r in docs.collect()}
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = judge_documents(docs).collect()
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found} == want
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_measures(spark):
    _check(documents(spark, [None, "", "a " * 40, "x\n\nx\n x\n#|", "a b c d e f a b c d e g", "a b c d e " * 2, "  \U0001f600 b", sentence(1, 500) + " " + sentence(1, 80)]))


def test_measures_of_a_whole_table(spark):
    _check(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"))


def test_short_ordinary_lines_stay(spark):
    texts = [f"{sentence(i, 30)}\nYes.\n{sentence(i + 100, 30)}" for i in range(25)]
    kept = keep_good_documents(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == dict(enumerate(texts, 1))
    # Among other furniture of the site, short lines go too.
    menu = "Home\nNews\nAll our shops on one page"
    texts = [f"{menu}\n{sentence(i, 30)}\nNews" for i in range(25)]
    for few in (0, 100):
        kept = keep_good_documents(documents(spark, texts), few_lines=few).collect()
        assert {r["doc_id"]: r["text"] for r in kept} == {i: t if i == 1 else sentence(i - 1, 30) for i, t in enumerate(texts, 1)}


def test_site_furniture_goes_and_depleted_documents_with_it(spark):
    menu = "home news sport weather shop help about contact terms privacy press jobs"
    texts = [f"{menu}\n{sentence(i, 60)}" for i in range(60)] + [f"{menu}\nthree words left"]
    other = documents(spark, [f"{menu}\n{sentence(99, 60)}"], first_id=500, source="elsewhere")
    docs = documents(spark, texts).unionByName(other)
    kept = {r["doc_id"]: r for r in keep_good_documents(docs).collect()}
    assert kept.keys() == {*range(1, 61), 500}
    # The first document and the other site keep the line.
    assert [i for i, r in kept.items() if menu in r["text"]] == [1, 500]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())


def test_copies_on_one_site_leave_one_whole(spark):
    text = "\n".join(sentence(i, 20) for i in range(5))
    kept = keep_good_documents(documents(spark, [text] * 40)).collect()
    assert [(r["doc_id"], r["text"]) for r in kept] == [(1, text)]


def test_a_line_on_a_tenth_of_a_large_site_goes(spark):
    notice = "this notice stands on some of the pages of a large site"
    texts = [f"{sentence(i, 40)}\n{notice}" if i % 10 == 0 else sentence(i, 40) for i in range(400)]
    rare = [f"{sentence(i, 40)}\nseen on few pages" for i in range(400, 419)]
    docs = documents(spark, [*texts, *rare, f"{notice}\nthree words left"])
    # One more row, but not one more document.
    docs = docs.unionByName(docs.where("doc_id = 401"))
    kept = {r["doc_id"]: r["text"] for r in keep_good_documents(docs).collect()}
    assert kept.keys() == {*range(1, 420)}
    assert [i for i, t in kept.items() if notice in t] == [1]
    assert all(kept[i] == t for i, t in enumerate(texts, 1) if notice not in t)
    assert sum("seen on few pages" in t for t in kept.values()) == 19
