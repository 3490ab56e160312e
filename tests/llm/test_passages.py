import re

import numpy as np
from helpers import ODD_TEXTS, documents

from keyranges.llm.alignment import GAP, MATCH, MISMATCH, Passages, align
from keyranges.llm.decontamination import contained_items, short_items
from keyranges.llm.licenses import TEMPLATES, license_notices

ITEM = "Which of the seven rivers that cross the northern plain freezes first when the long winter begins?"


def smith_waterman(a, b):
    """The best local alignment score of two sequences."""
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (MATCH if a[i] == b[j] else MISMATCH),
                                      table[i, j + 1] + GAP, table[i + 1, j] + GAP)
    return table.max()


def test_alignment_equals_smith_waterman():
    rng = np.random.default_rng(3)
    for _ in range(60):
        a, b = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(1, 12))
        got = align(b.astype(np.uint64), np.array([0]), np.array([len(b)]),
                    Passages(a.astype(np.uint64), np.array([0, len(a)])), np.array([0]), np.array([0]), np.array([20]))
        assert got[0][0] == smith_waterman(a, b)


def test_benchmark_items_are_found_and_clean_texts_are_not(spark):
    edited = ITEM.lower().replace("seven", "eight").replace("long ", "")
    far = "filler " * 3000
    texts = [*ODD_TEXTS, f"Before it. {ITEM} After.", far + edited + " " + far, "Rivers cross the northern plain.", ITEM + ITEM]
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    rows = sorted(map(tuple, contained_items(docs, items).collect()))
    n = len(ODD_TEXTS)
    assert [(r[0], r[1]) for r in rows] == [(n, 7), (n + 1, 7), (n + 3, 7), (n + 3, 7)]
    assert rows[0][2] == 1 and texts[n][rows[0][4]:rows[0][5]] == ITEM[:-1]
    assert 0.7 < rows[1][2] < 1 and texts[n + 1][rows[1][4]:].startswith("which of the eight")
    assert contained_items(docs.limit(0), items).collect() == [] == contained_items(docs, items.limit(0)).collect()


def test_edited_items_equal_smith_waterman(spark):
    """Copies with a word replaced every 2 to 6 words, and with random changes, among words made up for the test."""
    rng = np.random.default_rng(5)
    items = [[f"w{k}" for k in rng.integers(0, 400, n)] for n in [3, 4, 5, 8, 8, 12, 17, 30, 45]]
    texts = []
    for item in items:
        for every in range(2, 7):
            for start in range(every):
                texts.append([f"x{k}" if k % every == start else word for k, word in enumerate(item)])
        for share in np.linspace(0.1, 0.6, 30):
            copy = []
            for word in item:
                kind = rng.integers(0, 4) if rng.random() < share else 4
                copy += [[], ["new"], [word, "new"], [word, "new", "new"], [word]][kind]
            texts.append(copy)
        half = len(item) // 2
        texts.append(item[:half] + ["new"] * (len(item) - 1) + item[half:])
    texts = [["before", *text, "after"] for text in texts]
    docs = documents(spark, [" ".join(text) for text in texts])
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {}
    for r in contained_items(docs, table).collect():
        got[r.doc_id, r.item_id] = max(r.score, got.get((r.doc_id, r.item_id), 0))
    scores = {(d, k): smith_waterman(item, text) / (MATCH * len(item)) for d, text in enumerate(texts)
              for k, item in enumerate(items)}
    assert got == {place: score for place, score in scores.items() if score >= 0.5}


def test_license_notices(spark):
    texts = [*ODD_TEXTS, "Été. " + TEMPLATES["MIT"], "# licensed under the\n# Apache License,\n# version 2.0.", "the MIT campus"]
    got = {r.doc_id: r.notices for r in license_notices(documents(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert [len(got[k]) for k in range(len(texts))] == [0] * n + [1, 1, 0]
    mit, apache = got[n][0], got[n + 1][0]
    assert mit.license == "MIT" and mit.coverage == 1 and texts[n][mit.start_char:mit.end_char] == TEMPLATES["MIT"][:-1]
    assert apache.license == "Apache-2.0"


def test_notices_are_found_with_and_without_a_copyright_line(spark):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "All rights reserved": "All rights reserved.",
    }
    before = ["", "Copyright 2024 Some Company. ", "Copyright (c) 2024 Some Company\n"]
    wanted = [(name, notice, f"Some prose.\n{line}{notice}\nMore prose.") for name, notice in notices.items() for line in before]
    got = {r.doc_id: r.notices for r in license_notices(documents(spark, [text for *_, text in wanted])).collect()}
    for k, (name, notice, text) in enumerate(wanted):
        assert [(x.license, x.coverage, text[x.start_char:x.end_char]) for x in got[k]] == [(name, 1, notice[:-1])]


def test_short_notices_and_spdx_lines(spark):
    """Each notice gives its own license only, not one of a similar name."""
    wanted = {
        "Licensed under the MIT License.": ["MIT"],
        "Licensed under Apache 2.0": ["Apache-2.0"],
        "Distributed under the GNU Lesser General Public License.": ["LGPL"],
        "You may share it under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: LGPL-2.1-only\nint x;": ["LGPL-2.1"],
        "/* SPDX-License-Identifier: BSD-3-Clause */": ["BSD-3-Clause"],
        "Released under the Acme License.": [],
        "He studied under MIT professors.": [],
        "Licensed under the MIT License. All rights reserved.": ["MIT", "All rights reserved"],
        TEMPLATES["Apache-2.0 header"]: ["Apache-2.0 header"],
        TEMPLATES["LGPL header"]: ["LGPL header"],
    }
    got = {r.doc_id: [x.license for x in r.notices] for r in license_notices(documents(spark, list(wanted))).collect()}
    assert [got[k] for k in range(len(wanted))] == list(wanted.values())


def test_short_items_equal_a_search_word_by_word(spark):
    texts = [*ODD_TEXTS, "Été, yes: no no NO", "yes", "yesterday no-yes", "x " * 1000 + "Yes! No?"]
    items = {1: "Yes", 2: "no, no", 3: "yes no", 4: "été", 5: "one two three", 6: "", 7: "...", 8: "yes"}
    got = short_items(documents(spark, texts), spark.createDataFrame([*items.items(), (9, None)], "item_id long, text string"))
    split = lambda text: [(m.group(), m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())]
    want = []
    for item, text in items.items():
        sought = [w for w, *_ in split(text)]
        for d, own in enumerate(map(split, texts)):
            want += [(d, item, 1.0, len(sought), own[k][1], own[k + len(sought) - 1][2]) for k in range(len(own) - len(sought) + 1)
                     if len(sought) in (1, 2) and [w for w, *_ in own[k:k + len(sought)]] == sought]
    assert sorted(map(tuple, got.collect())) == sorted(want) != []
