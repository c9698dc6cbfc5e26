"""Licences against a plain search for phrases. All texts are made up for the tests."""

import random
import re

from tagflow.llm import licences

PIECES = ["GNU General Public License", "gnu general public licence", "apache\nlicense", "Apache License, Version 2.0", "CC BY", "cc-by-NC 4.0",
          "MIT License", "mit", "license", "é", "MİT license", "permission", "under", "licensed under the", "version 3", "7", "...", "cc", "by"]


def places(words):
    found = []
    for phrase, label in licences.NAMES.items():
        want = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    return sorted(found)


def test_names(documents):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " . "), (303, "MIT License " * 20_000), (0, rows[0][1]), (None, "the mit license"), (5, "other text, same id")]
    got = licences.find_licences(documents(rows)).collect()
    assert len(got) == len(rows)
    lower = lambda t: (t or "").translate(str.maketrans(licences.UPPER, licences.UPPER.lower()))
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        want.append((i, len(words), places(words)))
    by = lambda r: (repr(r[0]), r[1])
    assert sorted(((r.doc_id, r.n_words, sorted(map(tuple, r.places))) for r in got), key=by) == sorted(want, key=by)
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.stated) for r in got)


def test_notices(documents):
    """Whole notices are found in longer texts, with other words around and a few changed; mentions are not enough."""
    rows = [(k, f"Some text about copies of software. {wording.upper()}. More text, without any warranty.") for k, (_, wording, _) in enumerate(licences.NOTICES)]
    rows += [(100, "The software is free, and the public may copy it under no license."), (101, "Permission is hereby granted to copy.")]
    got = {r.doc_id: r for r in licences.find_licences(documents(rows)).collect()}
    for k, (label, *_) in enumerate(licences.NOTICES):
        assert label in got[k].stated and got[k].score == 1, label
    assert not got[100].stated and not got[101].stated
    assert licences.find_licences(documents([])).count() == 0
