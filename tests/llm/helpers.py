"""Small tables and plain-Python definitions that the tests compare with."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up for the tests: texts with odd white space, nothing in them, or only signs.
ODD_TEXTS = [None, "", " \n\t ", "One", "one two", "A b c  d\ne", "x\n\n x", "*** $$$", "Été \U0001f600 ok"]


def words(text):
    return WORD.findall(text or "")


def documents(spark, texts, **columns):
    """A documents table; further columns clash with names that the operators use inside."""
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), -1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "size long, bucket string").repartition(3)


def groups_of(n, linked):
    """Smallest member of each item's connected group."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]
