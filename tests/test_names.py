"""Merged spellings of item names."""

import os
import unicodedata
from collections import defaultdict

from tagscope.operators.names import merged_names, name_key
from tagscope.plans.rules import merged_item_names
from tagscope.sources.tables import subject_items

from .conftest import data_dir


def test_what_counts_as_one_name():
    same = [("Straße", "STRASSE"), ("Café", unicodedata.normalize("NFD", "CAFÉ")), ("a b", "　A b "), ("Ά", "ά"), ("ẞ", "ss")]
    assert all(name_key(a) == name_key(b) for a, b in same)
    other = [("a b", "a  b"), ("cafe", "café"), ("x", "x\u200b"), ("x", "x\x1f")]
    assert all(name_key(a) != name_key(b) for a, b in other)


def test_most_used_spelling_wins(spark):
    rows = [("u1", "Tea"), ("u1", "Tea"), ("u2", "tea "), ("u3", "tea "), ("u1", "TEA"), (None, "Milk"), ("u1", "b"), ("u2", "B"), ("u1", None)]
    got = {tuple(r) for r in merged_names(spark.createDataFrame(rows, "subject string, item string")).collect()}
    assert got == {("Tea", "tea ", 1), ("tea ", "tea ", 2), ("TEA", "tea ", 1), ("Milk", "Milk", 0), ("b", "B", 1), ("B", "B", 1)}


def test_sample_table_against_a_dictionary(spark, scratch):
    root, out = data_dir("sf0.01"), os.path.join(scratch, "items")
    names = {r["item"]: r["name"] for r in merged_item_names(spark, root, out).collect()}
    rows = [tuple(r) for r in subject_items(spark, root).collect()]
    subjects, groups = defaultdict(set), defaultdict(set)
    for s, i in rows:
        if i is not None:
            subjects[i] |= {s} - {None}
            groups[name_key(i)].add(i)
    want = {i: min(g, key=lambda x: (-len(subjects[x]), x)) for g in groups.values() for i in g}
    assert names == want and len(groups) < len(want)
    written = sorted(map(str, map(tuple, spark.read.parquet(out).collect())))
    assert written == sorted(str((s, names.get(i))) for s, i in rows)
