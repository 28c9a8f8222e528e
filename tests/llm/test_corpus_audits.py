"""Near copies, whitening and source comparison against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickbars.llm import divergence, minmax, similarity, whitening
from tickbars.llm.whitening import LANES, Spectra

from test_text_operators import SCHEMA, odd_texts, prose


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Size of the set and least linked id of every document, by comparing all pairs."""
    sets, of = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(of[a], of[b]), min(of[a], of[b])
                of = {i: new if c == old else c for i, c in of.items()}
    return {i: (len(sets[i]), of[i]) for i in texts}


def edited_copies(seed: int, count: int) -> list[str]:
    """One text with up to six words changed in each copy: some copies link, some only through others."""
    pick, words, copies = random.Random(seed), prose(seed, 150).split(), []
    for _ in range(count):
        copy = list(words)
        for at in pick.sample(range(150), pick.randrange(7)):
            copy[at] = f"new{pick.randrange(50)}"
        copies.append(" ".join(copy))
    return copies


@pytest.mark.parametrize("percent,find", [(85, minmax.near_copies), (80, similarity.linked_groups)])
def test_near_copies_equal_all_pairs(spark, percent, find):
    texts = dict(enumerate([*odd_texts(), *edited_copies(3, 60), *edited_copies(4, 30)]))
    rows = [(i, t, "en", "s", 0) for i, t in texts.items()]
    # A repeated row changes nothing; a row without an id is in no component.
    found = find(spark.createDataFrame([*rows, rows[-1], (None, texts[40], None, None, None)], SCHEMA), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == components(texts, percent)
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert find(spark.createDataFrame([], SCHEMA), percent).isEmpty()


def test_crowded_bands_lose_no_link(spark, monkeypatch):
    """With no band small enough to compare directly, an exact join finds the links."""
    monkeypatch.setattr(minmax, "FEW", 1)
    texts = dict(enumerate(edited_copies(5, 80)))
    found = minmax.near_copies(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(texts, 85)


def test_crowded_band_links_a_member_near_its_leader_with_one_far_from_it(spark, monkeypatch):
    """The last text links only with one that has already been merged with the leader."""
    monkeypatch.setattr(minmax, "FEW", 1)
    words = prose(6, 150).split()

    def changed(*places: int) -> str:
        return " ".join(f"new{k}" if k in places else word for k, word in enumerate(words))

    texts = dict(enumerate([changed(), *(changed(k) for k in range(5, 65, 3)), changed(80, 90), changed(80, 90, 110, 120)]))
    want = components(texts, 85)
    assert {component for _, component in want.values()} == {0}
    found = minmax.near_copies(spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want


def test_signature_estimates_similarity():
    signature = minmax.Bands(bands=192, values=3, seed=12).signature
    pool = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 3000)
    for shared in (500, 1000, 1800):
        first, second = pool[:2000], pool[2000 - shared : 4000 - shared]
        alike = (signature(first) == signature(second)).mean()
        assert alike == pytest.approx(len(np.intersect1d(first, second)) / len(np.union1d(first, second)), abs=0.08)


@pytest.mark.parametrize("size", [1, 3, 6])
def test_spectrum_by_single_updates(size):
    """Random, repeated, constant and axis-parallel vectors, which have equal eigenvalues."""
    random_rows = np.floor(np.random.default_rng(size).normal(size=(150, size)) * 50)
    for rows in (random_rows, np.repeat(random_rows[:4], 30, 0), np.ones((9, size)), np.vstack([np.eye(size)] * 40)):
        spectra = Spectra.empty(LANES, size)
        for start in range(0, len(rows), LANES):
            spectra.add(rows[start : start + LANES])
        found, scatter = spectra.merged(), np.cov(rows.T, bias=True).reshape(size, size) * len(rows)
        assert found.n[0, 0] == len(rows)
        assert np.allclose(found.values[0], np.linalg.eigvalsh(scatter)[::-1], atol=1e-4 * (1 + np.trace(scatter)))
        assert np.allclose((found.vectors[0].T * found.values[0]) @ found.vectors[0], scatter, atol=1e-3 * (1 + np.trace(scatter)))


def test_whitening_equals_numpy(spark):
    values = np.random.default_rng(2).normal(size=(300, 12)) * np.linspace(0.2, 2, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [None, [], [1.0], [None] * 12, [math.nan] * 12, [math.inf] * 12]
    repeats = [(1000 + n, rows[0][1]) for n in range(50)]
    table = spark.createDataFrame([*rows, *repeats, *((2000 + n, v) for n, v in enumerate(odd))], "vec_id long, embedding array<double>")
    found = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(values * 256)
    centred = whole - whole.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert len(got) == 350 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-9
    assert np.allclose(np.abs(got[:300]), np.abs(want)) and np.allclose(got[300:], got[0])
    assert np.allclose(found["explained"][:4], variances[::-1][:4] / variances.sum())
    exact = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(row, whole.sum(0))) for row in whole]
    assert found["deviation"].to_numpy()[:1200:4].tolist() == exact


def test_whitening_without_spread(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r["n"], r["deviation"], r["whitened"]) for r in whitening.whiten(one).collect()} == {(1, 0, None)}
    assert whitening.whiten(one.limit(0)).isEmpty()


def audit(rows: list[tuple]) -> set[tuple]:
    """The comparison of sources term by term, in plain Python."""
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        def prices(p, q):
            return {t: (p[t] - q[t]) ** 2 // q[t] for t in kept}

        here, whole = shares(own), Counter()
        others = {s: c for (l, s), c in counts.items() if l == lang}
        for found in others.values():
            whole.update(found)
        there = shares(whole)
        pairs = {s: sum(prices(here, shares(c)).values()) for s, c in others.items() if s != source}
        terms = {t: v for t, v in prices(here, there).items() if own[t] and here[t] > there[t]}
        for part, found in (("pair", pairs), ("term", terms)):
            order = sorted(found, key=lambda item: (-found[item], item.encode()))
            out |= {(lang, source, part, item, found[item], n) for n, item in enumerate(order[: 200 if part == "term" else None], 1)}
    return out


@pytest.mark.parametrize("rare,block", [(64, 1 << 18), (2, 8)])
def test_sources_equal_a_plain_comparison(spark, monkeypatch, rare, block):
    monkeypatch.setattr(divergence, "RARE", rare)
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    pick = random.Random(6)
    rows = [(n, prose(n, pick.randrange(300)), pick.choice(["en", None]), pick.choice(["a", "b", "", None, "ü"]), 0) for n in range(60)]
    rows += [(100 + n, t, "de", "x", None) for n, t in enumerate(odd_texts())]
    rows += [(200, "Über ÜBER uber", "de", "y", None), (201, None, "fr", "alone", 0), (202, "!!", "it", "a", 0), (203, "", "it", "b", 0)]
    assert set(map(tuple, divergence.audit_sources(spark.createDataFrame(rows, SCHEMA)).collect())) == audit(rows)
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
