"""Suggested catalog keys against a comparison of all pairs."""

from __future__ import annotations

import random

from pricestats.operators import suggestions


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    known = {"".join(rng.choices("ABé_", k=rng.randrange(0, 22))) for _ in range(150)} | {"UREA_BULTO|KG|50", "UREA_BULTO|KG|51"}

    def changed(key):
        key = list(key)
        for _ in range(rng.randrange(0, 7)):
            at = rng.randrange(len(key) + 1)
            key[at : at + rng.randrange(2)] = rng.choices(["", "A", "🙂", "x"])
        return "".join(key)

    asked = [changed(k) for k in sorted(known) for _ in range(3)] + [None, "UREA_BULTO|KG|5", "nothing like any other key at all"]
    clean = spark.createDataFrame([(f"m{i % 2}", k) for i, k in enumerate(asked)], "module string, article_key string")
    products = spark.createDataFrame([(k, f"product {k}") for k in known], "article_key string, product string")
    want = {}
    for i, k in enumerate(asked):
        if k is not None and k not in known:
            distance, best = min((edit_distance(k, other), other) for other in known)
            told = (best, distance, f"product {best}") if distance <= 4 else (None, None, None)
            want[f"m{i % 2}", k] = (want.get((f"m{i % 2}", k), (0,))[0] + 1, *told)
    assert {(r.module, r.article_key): tuple(r)[2:] for r in suggestions.key_suggestions(clean, products).collect()} == want
