"""Links and classes against cosines of all pairs."""

import math

import numpy as np

from floe.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, key string, id string, caps int"


def plain(rows, similarity=0.93):
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, float) / max(abs(x) for x in v)
        return v / np.linalg.norm(v)
    units = [unit(v) if label is not None else None for _, v, label in rows]
    links = [{j for j, (v, other) in enumerate(zip(units, rows, strict=True))
              if i != j and u is not None and v is not None and len(u) == len(v) and rows[i][2] == other[2] and u @ v >= similarity}
             for i, u in enumerate(units)]
    out = []
    for i, (name, _, _) in enumerate(rows):
        seen, ahead = {i}, [i]
        while ahead:
            new = links[ahead.pop()] - seen
            seen |= new
            ahead += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((str(name), len(links[i]), str(least), name == least))
    return sorted(out)


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, label, "k", "i", 1) for i, v, label in rows], SCHEMA).repartition(3)
    got = near_vectors.near_vector_classes(table, **options).collect()
    return sorted((str(x.id), x.n_links, str(x.component_id), x.kept) for x in got)


def around(r, centre, cosine):
    aside = r.standard_normal(len(centre))
    aside -= (aside @ centre) / (centre @ centre) * centre
    return cosine * centre / np.linalg.norm(centre) + math.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside)


def test_links_equal_all_pairs(spark):
    r = np.random.default_rng(2)
    rows = []
    for group in range(40):
        centre = r.standard_normal(32)
        for _ in range(int(r.choice([1, 2, 5, 40]))):
            v = around(r, centre, r.choice([0.9, 0.96, 0.98, 1.0])) * r.choice([1e-3, 1.0, 50.0])
            rows.append((len(rows) * 7 % 1009, v.tolist(), group % 3))
    expected = plain(rows)
    assert max(n for _, n, _, _ in expected) > 5
    # Pairs just at the limit may be missed; with a higher recall none of these is.
    assert found(spark, rows, recall=0.9999) == expected
    # Parts of four vectors split every larger bucket.
    assert found(spark, rows, recall=0.9999, part=4) == expected


def test_odd_vectors(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v, 0), (2, [2.0, 4.0, 6.0], 0), (3, v, 1), (4, v, None), (5, v, None), (6, None, 0), (7, [], 0), (8, [0.0, 0.0, 0.0], 0),
            (9, [1.0, None, 3.0], 0), (10, [1.0, math.nan, 3.0], 0), (11, [math.inf, 2.0, 3.0], 0), (None, v, 0), (2, v, 0),
            (12, [1e200, 2e200, 3e200], 0), (13, [1e-200, 2e-200, 3e-200], 0), (14, [1.0, 2.0], 0), (15, [-1.0], 2), (16, [-3.0], 2), (17, [3.0], 2),
            (None, v, 5), (None, v, 5)]
    assert found(spark, rows) == [(a, n, c, kept or c == "None") for a, n, c, kept in plain(rows)]


def test_recall_at_the_limit(spark):
    r = np.random.default_rng(4)
    rows = []
    for i in range(400):
        v = r.standard_normal(64)
        rows += [(2 * i, v.tolist(), 0), (2 * i + 1, around(r, v, 0.9301).tolist(), 0)]
    assert sum(n for _, n, _, _ in found(spark, rows)) >= 2 * 0.98 * 400


def test_empty_table(spark):
    assert found(spark, []) == []
