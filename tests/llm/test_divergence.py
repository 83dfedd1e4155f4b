"""The divergence audit against a direct computation with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from itinera.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int"


def direct(rows: list[tuple], least: int, top: int = 10) -> set[tuple]:
    docs = [(t or "", lang or "", source or "") for _, t, lang, source, *_ in rows]
    counts, holding, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= least]

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: c for (x, s), c in counts.items() if x == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, k) for k, (v, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [1, 3, 10**6])
def test_audit_equals_direct_computation(spark, least):
    # Made-up words, some in capitals or other scripts, and odd rows.
    pick = random.Random(5)
    words = ["Apple", "apple", "É", "é", "river", "x1y", "don't", "日本", "zebra", "kelvin", "a", "b", "c", "d", "e", "f", "g"]
    rows = [(k, " ".join(pick.choices(words, k=pick.randrange(12))), pick.choice(["en", "de", None]),
             pick.choice(["s1", "s2", "S3", None]), "t", 1) for k in range(150)]
    rows += [(900, None, "en", "empty", "t", 1), (901, "", "fr", "alone", "t", 1), rows[0], rows[0],
             (902, "12 !!", "xx", "a", "t", 1), (903, "", "xx", "b", "t", 1)]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), min_documents=least).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == direct(rows, least)


def test_no_documents_give_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
