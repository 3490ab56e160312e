import os
import random
import re

import numpy as np
import pytest
from helpers import ODD_TEXTS, documents

from keyranges.llm import token_counts
from keyranges.llm.token_counts import attribute, section_token_counts


def test_rules_for_crossing_tokens():
    ends, bounds = np.array([3, 9, 10]), np.array([0, 4, 10])
    assert attribute(ends, bounds, "first").tolist() == [2, 1]
    assert attribute(ends, bounds, "most").tolist() == [1, 2]


@pytest.mark.parametrize("rule", ["first", "most"])
def test_sections_add_up_to_the_whole(spark, rule):
    texts = [*ODD_TEXTS, "Some prose.\nMore of it,\n\n  indented\n", "a" * 30_000 + "\n" + "b c " * 9000]
    for r in section_token_counts(documents(spark, texts), rule=rule).collect():
        data = (texts[r.doc_id] or "").encode()
        pieces = [data[s.start_byte:s.end_byte] for s in r.sections]
        assert b"".join(pieces) == data and pieces == data.splitlines(keepends=True) or b"\x0b" in data
        assert sum(s.n_tokens for s in r.sections) == r.n_tokens
        assert (r.n_tokens == 0) == (not data)
    assert section_token_counts(documents(spark, texts).limit(0), rule=rule).collect() == []


def plain_counts(tokens, section_ends, rule):
    """Tokens of each section, one token at a time."""
    counts, at = [0] * len(section_ends), 0
    for size in tokens:
        bytes_in = [0] * len(section_ends)
        for k in range(at, at + size):
            bytes_in[next(s for s, end in enumerate(section_ends) if k < end)] += 1
        touched = [s for s, n in enumerate(bytes_in) if n]
        counts[touched[0] if rule == "first" else max(touched, key=lambda s: (bytes_in[s], -s))] += 1
        at += size
    return counts


@pytest.mark.parametrize("rule", ["first", "most"])
def test_section_counts_equal_a_plain_attribution(spark, rule):
    encoder, length = vocabulary()
    texts = [t for t in ODD_TEXTS if t] + ["one\n\n\n\ntwo\n   three four\n", "a  \n b\n\n", "x = {\n    1\n}\n\n\n\n\n# Été\n"]
    for r in section_token_counts(documents(spark, texts), rule=rule, separator="\n").collect():
        tokens = [int(length[t]) for t in encoder.encode(texts[r.doc_id])]
        assert [s.n_tokens for s in r.sections] == plain_counts(tokens, [s.end_byte for s in r.sections], rule)


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        return token_counts._encoding(file.read())


def test_long_runs_of_white_space(spark):
    texts = ["a" + run * 5_000_000 + end for run in " \n" for end in ("b", "")]
    for r in section_token_counts(documents(spark, texts)).collect():
        assert sum(s.n_tokens for s in r.sections) == r.n_tokens > 2


def test_runs_do_not_change_the_tokens(monkeypatch):
    """With short runs handed over apart, every text has the tokens of one encoding."""
    encoder, _ = vocabulary()
    monkeypatch.setattr(token_counts, "MAX_RUN", 3)
    monkeypatch.setattr(token_counts, "_LONG_RUN", re.compile(f"[{token_counts.WHITE_SPACE}]{{3,}}"))
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "1", " ", "  ", "\n", "　", "!", "'s", "     ", "\x1c", "é"]) for _ in range(rng.randrange(12)))
        assert encoder.encode(text) == encoder._texts.encode_ordinary(text)
