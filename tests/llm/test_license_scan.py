"""Licences planted in texts, whole, edited and torn."""

import random
import time

from tagscope.llm.license_scan import LicenseIndex, WordHashes, scan_licenses, shingles
from tagscope.llm.license_texts import LICENSE_TEXTS
from tests.llm.rows import documents, sentence


def test_every_wording_is_found_in_a_long_text(spark):
    wordings = [(name, t) for name, texts in LICENSE_TEXTS.items() for t in texts]
    docs = documents(spark, [f"{sentence(i, 400)} {t.upper()} {sentence(i + 50, 400)}" for i, (_, t) in enumerate(wordings)])
    found = {(r["doc_id"], r["license"]): r for r in scan_licenses(docs).collect()}
    assert found.keys() == {(i, name) for i, (name, _) in enumerate(wordings, 1)}
    assert all(r["containment"] == 1 and r["first_word"] == 400 for r in found.values())


def test_edited_and_partial_texts(spark):
    words = LICENSE_TEXTS["MIT"][0].split()
    edited = words[:]
    edited[40] = "edited"
    texts = [" ".join(edited), " ".join(words[: len(words) // 2]), sentence(1, 3000), "Licensed under the"]
    found = scan_licenses(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "MIT")]
    assert 0.8 <= found[0]["containment"] < 1


def test_notices_that_resemble_each_other(spark):
    notice = (
        "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} License as published by the "
        "Free Software Foundation{} either version {} of the License, or (at your option) any later version. This {} is distributed "
        "in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY."
    )
    cases = [
        ("GPL-2.0", "program", "General Public", "2"),
        ("GPL-3.0", "program", "General Public", "3"),
        ("AGPL-3.0", "program", "Affero General Public", "3"),
        ("LGPL-2.1", "library", "Lesser General Public", "2.1"),
        ("LGPL-3.0", "library", "Lesser General Public", "3"),
        ("LGPL-3.0", "program", "Lesser General Public", "3"),
    ]
    texts = [f"{sentence(i, 50)} {notice.format(what, ';', name, ';', version, what)}" for i, (_, what, name, version) in enumerate(cases)]
    found = {(r["doc_id"], r["license"]) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(i, case[0]) for i, case in enumerate(cases, 1)}


def test_copies_in_a_row_are_passages_of_their_own(spark):
    texts = [f"{sentence(1, 9)} {' '.join([t] * 3)} {sentence(2, 9)}" for t in ("Licensed under the MIT License.", LICENSE_TEXTS["BSD"][0])]
    found = [(r["doc_id"], r["license"], r["containment"], r["first_word"]) for r in scan_licenses(documents(spark, texts)).collect()]
    n = len(LICENSE_TEXTS["BSD"][0].replace("/", " ").split())
    assert found == [(1, "MIT", 1, 9 + 5 * i) for i in range(3)] + [(2, "BSD", 1, 9 + n * i) for i in range(3)]


def test_time_grows_with_the_text_only():
    words = LICENSE_TEXTS["MIT"][0].split()
    part = " ".join(words[: len(words) * 3 // 4])
    index, seconds = LicenseIndex(LICENSE_TEXTS), []
    for copies in (200, 2000):
        found = shingles(f"{part} " * copies + " ".join(words), WordHashes())
        start = time.perf_counter()
        assert [m[0] for m in index.scan(found, 0.8)] == ["MIT"]
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 30 * seconds[0]


def test_randomly_edited_notices_are_found():
    """Every notice that keeps 0.8 of its shingles is found, but for a rare miss of the bands."""
    rng, index, seen, kept = random.Random(5), LicenseIndex(LICENSE_TEXTS), 0, 0
    for name, texts in LICENSE_TEXTS.items():
        for text in texts:
            for _ in range(10):
                words = [w if rng.random() > 0.03 else "edited" for w in text.split()]
                found = shingles(f"{sentence(1, 60)} {' '.join(words)} {sentence(2, 60)}", WordHashes())
                own = shingles(text, WordHashes())
                if len(set(own.tolist()) & set(found.tolist())) >= 0.8 * len(set(own.tolist())):
                    kept += 1
                    seen += bool(index.scan(found, 0.8))
    assert kept > 50 and seen >= 0.98 * kept
