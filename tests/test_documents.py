"""Score documents and queued-document checks against plain Python."""

import json

import pytest

from tagscope.plans import documents, scoring
from tagscope.sources.tables import index_documents

from .conftest import data_dir

FIXED = ("ip", "sorce", "tag_time", "tagList")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_documents_round_trip_to_scores(spark, sf):
    root = data_dir(sf)
    scores = {r.ip: r for r in scoring.ip_scores(spark, root).collect()}
    docs = documents.ip_score_documents(spark, root).collect()
    assert len(docs) == len(scores)
    for d in docs:
        pairs = json.loads(d.doc, object_pairs_hook=list)
        s = scores[dict(pairs)["ip"]]
        assert d.id == f"{s.tag_time}_{s.ip}"
        assert pairs[:4] == [("ip", s.ip), ("sorce", s.score), ("tag_time", s.tag_time), ("tagList", s.tag_list)]
        tags = sorted((k, v) for k, v in s.tag_points.items() if k not in FIXED)
        assert pairs[4:] == tags
        assert ", " not in d.doc.replace(s.tag_list, "")


def strict_object(text):
    """Parses one JSON object, refusing duplicate keys and trailing text."""

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=no_dupes)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_document_problems_equal_python(spark, sf):
    root = data_dir(sf)
    want = []
    for r in index_documents(spark, root).collect():
        obj = None if r.doc in (None, "") else strict_object(r.doc)
        codes = []
        if r.doc is None or r.doc == "":
            codes.append("null_doc")
        elif obj is None:
            codes.append("not_json")
        if obj is not None and not all(k in obj for k in ("ip", "sorce", "tag_time")):
            codes.append("missing_field")
        if obj is not None and r.id is not None and "ip" in obj and "tag_time" in obj and obj["ip"] is not None and obj["tag_time"] is not None:
            if r.id != f"{_text(obj['tag_time'])}_{_text(obj['ip'])}":
                codes.append("id_mismatch")
        if codes:
            want.append((r.id, r.doc, ",".join(codes)))
    got = [(r.id, r.doc, r.problem) for r in documents.index_document_validation(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _text(v):
    return v if isinstance(v, str) else json.dumps(v)
