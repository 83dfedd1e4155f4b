"""Vector operators against brute force, with NULL, zero, non-finite and repeated vectors."""

from __future__ import annotations

import numpy as np

from itinera.llm.topk import top_products, usable
from itinera.llm.vector_links import RECALL, _audit, link_vectors


def vectors(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(30, 12))
    rows = [(k, (centres[k % 30] + pick.normal(size=12) * 0.12 * (k % 4)).tolist()) for k in range(300)]
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12), (404, rows[0][1])]
    return rows, spark.createDataFrame([*rows, *odd], "id long, vector array<double>")


def test_links_match_brute_force(spark):
    rows, df = vectors(spark)
    ids = [*range(300), 404]
    unit = np.array([v for _, v in rows] + [rows[0][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component = np.array(ids)
    for _ in ids:
        component = np.array([min(component[k], *component[linked[k]]) if linked[k].any() else component[k]
                              for k in range(len(ids))])
    got = {r.id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert got == {**{k: (0, k) for k in (400, 401, 402, 403)},
                   **{i: (int(linked[k].sum()), int(component[k])) for k, i in enumerate(ids)}}


def test_links_between_groups_of_copies_are_found(spark):
    across = [0.96, (1 - 0.96 ** 2) ** 0.5]
    exact = [(k, [1.0, 0.0, 0.0, 0.0] if k % 2 else [*across, 0.0, 0.0]) for k in range(16)]
    near = [(k, [0.0, 0.0, 1.0, k / 1e5] if k % 2 else [0.0, 0.0, across[0], across[1] + k / 1e5])
            for k in range(20, 44)]
    got = link_vectors(spark.createDataFrame([*exact, *near], "id long, vector array<double>")).collect()
    assert {(r.id, r.n_links, r.component_id) for r in got} == {
        *((k, 15, 0) for k in range(16)), *((k, 23, 20) for k in range(20, 44))}


def test_audit_sees_missing_links_beside_a_large_group(spark):
    turns = [(300 + k, 300 + k, np.pi * (k // 2 + 1) / 30) for k in range(40)]  # 20 pairs, each vector left alone
    rows = [(k, 0, 0.0) for k in range(300)] + turns
    members = spark.createDataFrame([(i, c, np.array([np.cos(x), np.sin(x)]).tobytes()) for i, c, x in rows],
                                    "id long, component long, unit binary")
    assert _audit(members, 0.9999) < RECALL


def test_top_products_match_brute_force(spark):
    rows, df = vectors(spark)
    whole = df.where(usable("vector")).selectExpr("id", "transform(vector, x -> double(floor(8 * x))) AS vector")
    table = {r.id: np.array(r.vector) for r in whole.collect()}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(whole.where("id % 10 = 0"), whole).collect()}
    for q in (k for k in table if k % 10 == 0):
        best = sorted((-float(v @ table[q]), k) for k, v in table.items() if k != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(k, -s) for s, k in best]
    assert top_products(whole.limit(0), whole).count() == 0
