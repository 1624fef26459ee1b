"""Ranked search, n-gram join and whitening against brute-force versions, odd rows included."""

import math
import random
import re

import duckdb
import numpy as np
import pytest

from tallyhouse.llm import ngram_join, ranked_search, reports, whitening

DOCS = "doc_id long, text string, item string, token int, set_key string"


def sentence(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "TRÉ", "su", "ß"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def corpus():
    """Made-up texts: chains of edited copies, a passage in many texts, and odd rows."""
    rng = random.Random(11)
    base = [sentence(rng, rng.randint(30, 300)) for _ in range(25)]
    texts = base + base[:6] + [edited(rng, t, 2) for t in base]
    crowd = sentence(rng, 150)
    copies = [edited(rng, crowd, rng.randint(1, 4)) for _ in range(60)]
    texts += [crowd, *copies, *[edited(rng, t, rng.randint(1, 4)) for t in copies[:30]]]
    passage = sentence(rng, 40)
    texts += [f"{passage} {sentence(rng, rng.randint(3, 60))}" for _ in range(40)]
    texts += [None, "", " \n\t ", "one", "ONE", "one two", "one two three", "a" * 50_000, "lol " * 5_000, "x\x1cy z", "日本語 ½ Σας"]
    texts.append(sentence(rng, 60_000))
    rows = [(i * 10 + 3, t, "x", 1, "y") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[3], rows[3], (None, base[0], None, None, None), (None, "of no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


def shingle_set(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def expected_components(rows, threshold):
    sets = {i: shingle_set(t) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b]) if a < b else 0
            if common and 100 * common >= threshold * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("block", [400, 16])
@pytest.mark.parametrize("threshold", [70, 90])
def test_join_finds_every_link(docs, monkeypatch, block, threshold):
    """Small blocks make clusters go through the way of large ones."""
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    rows = ngram_join.ngram_join(docs, 3, threshold).collect()
    assert len(rows) == len(corpus())
    want = expected_components([r[:2] for r in corpus()], threshold)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == want
    by_text = {t: i for i, t, *_ in corpus() if i is not None}
    first = next(t for i, t, *_ in corpus() if i is None and t != "of no id")
    assert {r.component_id for r in rows if r.doc_id is None} == {want[by_text[first]][1], None}


def test_sets_chained_by_chance_are_not_all_compared(spark, monkeypatch):
    # Made-up texts: three stock sentences each, and words of their own.
    draw = random.Random(5)
    stock = [" ".join(f"s{i}w{j}" for j in range(8)) for i in range(80)]
    texts = [" ".join([*draw.sample(stock, 3), *(f"own{i}w{j}" for j in range(12))]) for i in range(600)]
    texts.append(texts[0] + " more")
    compared = []

    def counted(groups, sets, threshold_pct, compare=ngram_join.similar_links):
        compared.append(groups.count())
        return compare(groups, sets, threshold_pct)

    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 10)
    monkeypatch.setattr(ngram_join, "HUBS", 1)
    monkeypatch.setattr(ngram_join, "similar_links", counted)
    rows = ngram_join.ngram_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 600 for i in range(601)}
    # Comparing every set with every block of its cluster takes over 40,000 rows.
    assert max(compared) < 10_000


def test_join_of_nothing_and_of_texts_without_words(spark):
    assert ngram_join.ngram_join(spark.createDataFrame([], DOCS)).count() == 0
    blank = spark.createDataFrame([(1, None), (2, " "), (2, " ")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.ngram_join(blank).collect())) == [(1, 0, 1), (2, 0, 2), (2, 0, 2)]


ITEMS = [(1, "ka lo mika one two"), (2, None), (3, " .,"), (4, "日本語 one! ONE Σας"), (4, "sulo misu"), (None, "lolo ka"), (5, "nothinglikeit")]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_matches(rows, items, k):
    held = [(i, terms(t)) for i, t in rows]
    held = [(i, {w: ts.count(w) for w in set(ts) & {w for _, t in items for w in terms(t)}}, len(ts), set(ts)) for i, ts in held if ts]
    n_docs, n_terms, out = len(held), sum(h[2] for h in held), []
    for item, text in items:
        scores = []
        wanted = {w: sum(w in h[3] for h in held) for w in set(terms(text))}
        for doc_id, counts, n, _ in held:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
                for w, df in wanted.items() if w in counts
            )
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        out += [(item, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pairs, cells", [(1_000_000, 4_000_000), (4, 50)])
def test_search_ranks_like_scoring_every_pair(spark, docs, monkeypatch, pairs, cells):
    """A small index takes several passes over the documents, and few cells many steps."""
    monkeypatch.setattr(ranked_search, "INDEX_PAIRS", pairs)
    monkeypatch.setattr(ranked_search, "SCORES", cells)
    items = spark.createDataFrame([(i, t, 7) for i, t in ITEMS], "item_id int, text string, doc_id int")
    got = ranked_search.search(docs, items, 7).collect()
    assert sorted(map(tuple, got), key=str) == expected_matches([r[:2] for r in corpus()], ITEMS, 7)


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0
    assert ranked_search.search(docs, items.where("item_id = 3")).count() == 0


def test_benchmark_matches_equal_their_sql(spark, sf_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    want = con.execute(reports.benchmark_matches_sql()).fetchall()
    assert sorted(map(tuple, reports.benchmark_matches(spark, sf_dir).collect())) == sorted(want)


def vectors():
    """Made-up vectors with correlated dimensions, repeated rows and unusable ones."""
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) / 8
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(mixed)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.5] * 11, [1e30] * 12]
    return rows, [*rows, rows[0], (None, rows[1][1]), *[(1000 + i, v) for i, v in enumerate(odd)]]


def test_whitening_matches_a_dense_covariance(spark):
    usable, rows = vectors()
    usable = [*usable, usable[0], (None, usable[1][1])]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, i int, n int").repartition(4)
    model = whitening.fit(frame)
    x = np.floor(1024 * np.array([v for _, v in usable], np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    assert model.n == n and list(model.sums) == sums.tolist()
    assert np.allclose(model.values, values[::-1], rtol=1e-10)
    white = whitening.whiten(frame, model, 12)
    assert whitening.identity_error(white) < 1e-9
    want = np.abs((x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1]))
    far = ((n * x - sums) ** 2).sum(1)
    order = lambda r: (str(r[0]), r[1])
    got = sorted(((r.vec_id, int(r.deviation), np.abs(r.whitened)) for r in white.collect()), key=order)
    for a, b in zip(got, sorted(zip([i for i, _ in usable], far.tolist(), want), key=order), strict=True):
        assert a[:2] == b[:2] and np.allclose(a[2], b[2], atol=1e-8)


def test_whitening_of_large_entries_is_exact(spark):
    rows = [(i, [9e8 * (-1) ** i, float(i), 3.0]) for i in range(50)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit(frame)
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    far = {i: sum((50 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    got = whitening.whiten(frame, model).collect()
    assert {r.vec_id: int(r.deviation) for r in got} == far
    assert all(r.whitened[2] is None for r in got), "a constant dimension has no variance"


def test_whitening_without_variance_or_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    white = whitening.whiten(same, whitening.fit(same))
    assert [(r.deviation, r.whitened) for r in white.collect()] == [(0, [None, None])] * 2
    assert whitening.identity_error(white) is None
    assert whitening.fit(same.where("false")) is None
    assert whitening.whiten(same, None).count() == 0
