"""Periodic runs, repeated lines and whitening against brute force, on small made-up rows."""

import random
from collections import defaultdict

import numpy as np

from barforge.llm import line_runs, repeats, whitening
from barforge.llm.recompression import Grammar
from tests.llm.test_operators import ODD, docs, prose


def test_grammar_extensions_equal_comparing_symbols():
    rng = np.random.default_rng(0)
    for turn in range(300):
        body = rng.integers(0, rng.integers(1, 4), rng.integers(1, 60))
        if turn % 3 == 0:
            body = np.resize(body[:rng.integers(1, 8)], len(body))
        x = np.concatenate([[7], body, [8]])
        left, right = np.triu_indices(len(x) - 1, 1)
        left, right = left[left > 0], right[left > 0]
        grammar = Grammar(x)
        for forward, step in ((True, 1), (False, -1)):
            found = grammar.extend(left, right, forward)
            for a, b, n in zip(left, right, found):
                at = 0
                while x[a + step * at - (not forward)] == x[b + step * at - (not forward)]:
                    at += 1
                assert n == at


def runs_by_hand(words, min_words, min_periods):
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(min_words, min_periods * q):
                found.setdefault((start, at + q - start), q)
            at += at == start
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [*ODD, "x " * 5000, "a b c " * 3 + "a b"]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [f"{prose(i, 5)} {(prose(i, 1 + i % 9) + ' ') * 6} {prose(i + 50, 4)}" for i in range(60)]
    for least in ((6, 4), (2, 2)):
        got = {r.doc_id: r for r in repeats.periodic_runs(docs(spark, enumerate(texts)), *least).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            words = [w.decode() for w in (text or "").encode().split()]
            want = runs_by_hand(words, *least)
            assert [tuple(r) for r in got[i].runs] == want
            gone = {w for s, n, q in want for w in range(s + q, s + n)}
            assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_lines_stay_in_the_last_document(spark):
    rng, shared = random.Random(3), [prose(i, 9) for i in range(12)]
    rows = [*enumerate(ODD), (None, shared[0]), (None, shared[0]), (500, shared[1]), (500, shared[1] + "\n" + shared[2])]
    rows += [(100 + i, "\n".join(rng.choice([f" {s.upper()}\t", s, "short", prose(900 + i, 8)])
                                 for s in rng.choices(shared, k=7))) for i in range(60)]
    key = lambda line: line.strip(line_runs.ENDS).encode().lower()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(line.strip(line_runs.ENDS)) >= 40:
                holders[key(line)].add(i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        want.append((i or -1, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sum(w[2] for w in want) > 50
    for batches in (1, 4, 7):
        got = line_runs.drop_repeated_lines(docs(spark, rows), batches=batches).collect()
        assert sorted((r[0] or -1, *r[1:]) for r in got) == sorted(want)
    assert not spark.sql("SHOW TABLES").where("tableName like 'line_run_%'").count()


def test_components_equal_the_librarys():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.standard_normal((10, 10)))[0]
    cases = [np.zeros((3, 3)), np.eye(4), turn @ np.diag([1., 1, 1, 2, 2, 3, 3, 3, 0, 0]) @ turn.T]
    cases += [x @ x.T for x in (rng.standard_normal((n, n)) for n in (1, 2, 3, 17, 40))]
    for a in cases:
        values, vectors = whitening.components((a + a.T) / 2)
        assert np.allclose(np.sort(values), np.linalg.eigvalsh(a), atol=1e-11 * (1 + np.abs(a).max()))
        assert np.allclose(a @ vectors, vectors * values, atol=1e-11 * (1 + np.abs(a).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    x = np.random.default_rng(5).normal(0, 1, (300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.1]) + 1e6
    x[:, 5] = 3.0  # no variance: five components remain
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [1.0, 2.0]), (904, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    model = whitening.fit(table)
    got = np.array([r.whitened for r in whitening.whiten(table, model).collect()])
    assert got.shape == (300, 5) and model.count == 300
    assert np.abs(np.cov(got.T, bias=True) - np.eye(5)).max() < 1e-6
    assert whitening.identity_error(table, model) < 1e-6
    empty = table.limit(0)
    assert whitening.whiten(empty, whitening.fit(empty)).count() == 0


def test_empty_tables(spark):
    assert repeats.digest(repeats.periodic_runs(docs(spark, []))).count() == 0
    assert line_runs.drop_repeated_lines(docs(spark, [])).count() == 0
