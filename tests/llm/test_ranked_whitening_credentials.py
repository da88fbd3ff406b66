"""Ranked search, whitening and the credential scan against plain versions. All texts and credentials are made up."""

import math
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from convene.llm import credentials, ranked, whitening
from convene.llm.qd import singular

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k):
    """Every text scored for every query."""
    held = [(i, Counter(TERM.findall((x or "").translate(LOWER)))) for i, x in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in items:
        asked, scores = TERM.findall((text or "").translate(LOWER)), []
        for i, c in held:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in asked if c[t])
            scores += [(-score, i)] if score else []
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("shard_rows", [7, 8192])
def test_ranking_equals_scoring_every_text(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(ranked, "SHARD_ROWS", shard_rows)
    rng, words = random.Random(4), [f"w{i}" for i in range(60)] + ["Él", "ÉL", "a1"]
    weight = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weight, k=rng.choice([1, 5, 40])))) for i in range(300)]
    # Copies tie, and odd rows hold no term.
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?! \t"), (2003, "W1,w1;W1 " * 5000)]
    items = [(1, docs[5][1]), (2, "w1 w1 w2 W3"), (3, "nowhere"), (4, None), (5, ""), (6, " ".join(words))]
    found = ranked.ranked(spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, rank int, score int").repartition(3),
                          spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 10))


def test_late_texts_get_no_accumulator():
    """Once the common word can't lift a text into the best, only texts found before go on."""
    queries = ranked.Queries([b"rare common"])
    texts = [b"rare common"] * 3 + [b"rare"] + [b"common"] * 50
    lengths, held = zip(*map(queries.found, texts), strict=True)
    shard = ranked.Shard(list(lengths), list(held), len(texts), sum(lengths))
    rows, scores = shard.search(queries.counts[0], ranked.weights(np.array([4, 53]), len(texts)), k=2)
    assert rows.tolist() == [0, 1, 2, 3] and len(set(scores[:3].tolist())) == 1


def test_ranking_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked.ranked(none, items).count() == 0
    assert ranked.ranked(none, items.where("item_id < 0")).count() == 0


RNG = np.random.default_rng(2)
TURN = np.linalg.qr(RNG.standard_normal((24, 24)))[0]


@pytest.mark.parametrize("matrix", [
    RNG.standard_normal((40, 40)), RNG.standard_normal((24, 24)) * 10.0 ** np.linspace(0, -9, 24), np.zeros((3, 3)), np.eye(9),
    TURN @ np.diag([3.0] * 8 + [2.0] * 16) @ TURN.T, TURN @ np.diag(1 + 1e-9 * np.arange(24)), np.array([[0.0, 2.0], [0.0, 1.0]]),
    np.triu(np.outer(RNG.standard_normal(12), np.ones(12))), RNG.standard_normal((6, 6)) * 1e150,
])
def test_singular_values_and_vectors(matrix):
    values, v = singular(matrix)
    largest = max(values[0], 1e-300)
    np.testing.assert_allclose(values / largest, np.linalg.svd(matrix, compute_uv=False) / largest, atol=1e-13)
    kept = v.shape[1]
    np.testing.assert_allclose(v.T @ v, np.eye(kept), atol=1e-11)
    np.testing.assert_allclose(np.linalg.norm(matrix / largest @ v, axis=0), values[:kept] / largest, atol=1e-13)


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    x = RNG.standard_normal((500, 12)) @ RNG.standard_normal((12, 12))
    rows = [(i, v.tolist(), 5) for i, v in enumerate(x)]
    odd = [(900, None, 5), (901, [None] + [1.0] * 11, 5), (902, [float("nan")] * 12, 5), (903, [float("inf")] * 12, 5), (904, [], 5), (905, [1.0, 2.0], 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int").repartition(40)
    found = whitening.whitened(df, most=5).toPandas()
    steps = np.floor(64 * x) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    wanted = (steps - steps.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = found.pivot(index="id", columns="component", values="whitened")
    assert got.index.tolist() == list(range(500)) and set(found.n) == {500}
    np.testing.assert_allclose(np.abs(got.to_numpy()), np.abs(wanted), atol=1e-9)
    assert (np.sign(got.to_numpy()) * np.sign(wanted)).std(axis=0).max() == 0
    np.testing.assert_allclose(found[found.id == 7].explained, values[::-1][:5] / values.sum())
    deviation = ((500 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.component == 1].sort_values("id").deviation.tolist() == deviation.tolist()
    assert found.identity_error.max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whitened(df).collect()} == {1}
    assert whitening.whitened(df.where("vec_id = 0")).count() == whitening.whitened(df.where("vec_id < 0")).count() == 0
    far = spark.createDataFrame([(1, [1e300]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitening.whitened(far).collect()] == [None, None]


def plain_spans(text):
    """Every match of each pattern, then those that are too short dropped."""
    named = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", named, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    found = [(m.start(), i, k, m.end()) for i, (k, p, group, least) in enumerate(kinds) for m in p.finditer(text) if len(m[group]) >= least]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_strict_spans_equal_plain_matching():
    rng, parts = random.Random(1), ["password", "API_KEY", "api", "secret", "token", ":", " = ", "='", '"', "AKIA", "AKIAX", "ABCDEFGH12345678", "0a1b2c3d",
                                    "4e5f60718293", "é", "ſecret", "\n", " ", "short", "zz-top_long.word", "="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assert credentials.strict_spans(credentials.plain(text)) == plain_spans(text), text


def invented(rng, n):
    """Texts with invented hexadecimal keys, named passwords, and long harmless words."""
    draw = SimpleNamespace(hex=lambda k: "".join(rng.choices("0123456789abcdef", k=k)), mixed=lambda k: "".join(rng.choices("ABCDEFGHkmnpqrstuvwxyz23456789", k=k)),
                           word=lambda: "".join(rng.choices(["water", "haupt", "stelle", "connect", "over", "under"], k=4)))
    kinds = [lambda: f"see {draw.hex(40)} there", lambda: f"password: {draw.mixed(20)} ok", lambda: f"the {draw.word()} and {draw.word()} were"]
    return [kinds[i % 3]() for i in range(n)]


def test_network_finds_credentials_that_no_pattern_names(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame(list(enumerate(invented(rng, 900))), "doc_id long, text string").repartition(4)
    findings = credentials.labelled_findings(docs, most=200)
    assert 100 <= Counter(k for _, k in findings)[0] <= 200
    detector = credentials.learn(findings)
    # The same invented secrets in a form that the patterns miss: parted by a sign, or under another name.
    missed = ["see " + "-".join("".join(rng.choices("0123456789abcdef", k=10)) for _ in range(4)) + " there" for _ in range(50)]
    harmless = [x for x in invented(rng, 300) if x.startswith("the")]
    rows = [(i, x) for i, x in enumerate(missed + harmless)]
    found = {r.id: r.spans for r in credentials.scanned(spark.createDataFrame(rows, "doc_id long, text string"), detector).collect()}
    assert sum(bool(found[i]) for i in range(50)) >= 40
    assert sum(bool(found[i]) for i in range(50, len(rows))) <= 2
    assert all(tuple(s) == ("suspect", 4, 47) for i in range(50) for s in found[i])


def test_credentials_in_odd_rows(spark):
    key = "0123456789abcdef" * 3
    rows = [(1, None), (2, ""), (3, key), (3, key), (None, "é" + key), (4, "Zq9" * 20_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = credentials.scanned(docs, credentials.learn(credentials.labelled_findings(docs)))
    assert sorted((r.id or 0, [tuple(s) for s in r.spans]) for r in found.collect()) == [
        (0, [("hex", 1, 49)]), (1, []), (2, []), (3, [("hex", 0, 48)]), (3, [("hex", 0, 48)]), (4, [])]
    none = docs.where("doc_id < 0")
    assert credentials.scanned(none, credentials.learn(credentials.labelled_findings(none))).count() == 0
