"""Corpus operators against brute-force versions and the tokenizers library, odd rows included."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import (
    archives,
    bpe,
    fingerprints,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    toxicity,
)
from tallyhouse.llm.batches import tokenizer_file
from tallyhouse.session import fresh_dir

WORDS = tokenizer_file("word_bpe_49k.json")
BYTES = tokenizer_file("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, carried string"


def sentence(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tré", "su", "ß"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def corpus():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(7)
    base = [sentence(rng, rng.randint(60, 200)) for _ in range(30)]
    passage = sentence(rng, 70)
    texts = base + base[:5]
    for text in base[5:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{t[:90]}\n{passage}\n{t[-90:]}" for t in base[15:22]]
    texts += [None, "", " \n\t ", "one", "one", "One two", "aaaa" * 200, "lol " * 300, "x" * 3000, "日本語 ½ Σας ΑΣ İ",
              "a <|endoftext|> b\x1cc d  e f's", "# $ % | <> " * 40, "a b\nc d\na b\n\n\na b"]
    rows = [(i * 10, t, rng.choice(["en", "de", None]), rng.choice(["s1", None]), 0, "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_and_decoding_match_the_library(docs, nothing):
    library = Tokenizer.from_file(WORDS)
    rows = bpe.decode_documents(bpe.encode_documents(docs, WORDS), WORDS).collect()
    ids = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids) for r in corpus()]
    want = [(i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.ids, r.decoded)) for r in rows)
    assert bpe.decode_documents(bpe.encode_documents(nothing, WORDS), WORDS).count() == 0


def test_token_counts_match_the_library(docs):
    library = Tokenizer.from_file(BYTES)
    got = sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in token_counts.count_tokens(docs, BYTES).collect())
    texts = [(r[0], r[1] or "") for r in corpus()]
    assert got == sorted(str((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids))) for i, t in texts)


def test_token_counts_of_very_long_words(spark, nothing):
    library, letters = Tokenizer.from_file(BYTES), random.Random(5)
    words = ["".join(letters.choices("etaoinshrdlu", k=100_000)), "a" * 99_999, "é" * 50_001, "ab" * 3_000 + "."]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, BYTES).collect()}
    assert got == {i: len(library.encode(w, add_special_tokens=False).ids) for i, w in enumerate(words)}
    assert token_counts.count_tokens(nothing, BYTES).count() == 0


def test_token_files_hold_the_corpus_in_order(spark, docs):
    path = fresh_dir(spark, "test-token-files")
    token_files.write_token_files(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, WORDS)
    library, start, want = Tokenizer.from_file(WORDS), 0, []
    for i, text in sorted({r[0]: r[1] for r in corpus() if r[0] is not None}.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.token_digests(spark, path).orderBy("doc_id").collect()] == want
    assert token_files.read_token_files(spark, path, [30]).select("doc_id").collect() == [(30,)]


def test_packing_places_every_id_once_with_little_padding(docs, nothing):
    library = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(docs.coalesce(1), WORDS).collect()
    want = collections.Counter()
    for r in corpus():
        want.update([(r[0], (*library.encode(r[1] or "", add_special_tokens=False).ids, 1))])
    parts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        parts[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length, r.context))
    for (doc_id, ids), times in want.items():
        if times == 1:
            assert sum((x for _, x in sorted(parts[doc_id])), []) == list(ids)
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    short = 0
    for pieces in sequences.values():
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        assert at <= pieces[0][2] <= 2048
        short += at < pieces[0][2]
    assert short <= 1
    assert packing.pack_documents(nothing, WORDS).count() == 0


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(windows)
    again = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_quality_statistics_and_verdicts(docs, nothing):
    rows = quality.judge(docs).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert sorted(map(str, got)) == sorted(str((r[0], *statistics(r[1]))) for r in corpus())
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)
    assert not any(r.kept for r in rows if r.base_failed)
    assert all(r.kept for r in rows if r.doc_id is not None and r.doc_id < 300)
    assert quality.judge(nothing).count() == 0


def judged(spark, rows):
    """Whether each made-up text (text, source) of one language is kept, in order."""
    docs = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    return [r.kept for r in quality.judge(docs).orderBy("doc_id").collect()]


def prose(name, symbols=0):
    """80 words of five letters or more, and so many symbols among them."""
    return " ".join([f"{name}word{i}" for i in range(80)] + ["#" * symbols] * bool(symbols))


def test_texts_with_half_their_lines_repeated_are_dropped(spark):
    lines = [" ".join(f"line{i}word{j}" for j in range(8)) for i in range(20)]
    teasers = "".join(f"{line}\nRead more\n" for line in lines)
    assert judged(spark, [(prose(f"t{i}"), "s") for i in range(120)] + [(teasers, "s")]) == [True] * 120 + [False]


def test_bad_texts_are_dropped_from_a_source_that_has_many(spark):
    clean = [(prose(f"c{i:03}"), f"s{i % 2}") for i in range(280)]
    bad = [(prose(f"b{i:03}", 350 + i), "s0") for i in range(60)]
    assert judged(spark, clean + bad) == [True] * 280 + [False] * 60


def test_small_sources_of_another_style_are_kept(spark):
    usual = [(prose(f"u{i:03}"), f"s{i % 2}") for i in range(400)]
    technical = [(prose(f"t{i:03}", 40), "manuals") for i in range(99)]
    bad = [(prose(f"b{i:03}", 400), "tiny") for i in range(3)]
    assert judged(spark, usual + technical + bad) == [True] * 499 + [False] * 3


def test_verdicts_do_not_depend_on_the_partitions(spark):
    """Made-up texts with widely spread symbol shares, judged twice."""
    rng = random.Random(4)
    rows = [(i, prose(f"p{i}", int(rng.paretovariate(1) * 9) % 3000), "en", f"s{i % 3}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    first, second = ([tuple(r) for r in quality.judge(docs.repartition(n)).orderBy("doc_id").collect()] for n in (2, 7))
    assert first == second
    assert 0 < sum(not r[7] for r in first) < 500


def test_quartiles_of_a_sketch_match_sorted_values(spark):
    rng = random.Random(6)
    for values in ([rng.lognormvariate(-3, 1) for _ in range(999)], [0.0] * 30 + [0.5] * 70, [0.25], []):
        table = spark.createDataFrame([(v,) for v in values], "v double").groupBy(quality.bucket_of(F.col("v")).alias("bucket"))
        sketch = table.agg(F.count("*").alias("n")).agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("s"))
        got = sketch.select(quality.quartiles(F.col("s"))).first()[0]
        want = [sorted(values)[-(-len(values) * q // 4) - 1] if values else None for q in (1, 2, 3)]
        assert all(g is None if w is None else w <= g <= w * 1.021 for g, w in zip(got, want))


def shingle_sets(width):
    out = {}
    for doc_id, text, *_ in corpus():
        words = (text or "").encode().lower().split()
        runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)] or [tuple(words)] * bool(words)
        out[doc_id] = set(runs)
    return out


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, nothing, width, percent):
    sets = {i: s for i, s in shingle_sets(width).items() if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    rows = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert len(rows) == len(corpus())
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], r.doc_id == root[r.doc_id])
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_edited_copies_of_one_text_stay_together(spark):
    """Thousands of copies that are similar to the original only, each edited in places of its own."""
    rng = random.Random(11)
    original = [f"w{i}" for i in range(400)]
    texts = [original]
    for i in range(4000):  # made-up edits, each of which changes three shingles
        words = list(original)
        for at in rng.sample(range(5, 395, 5), 10):
            words[at] = f"e{i}x{at}"
        texts.append(words)
    sets = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    assert all(100 * len(s & sets[0]) >= 85 * len(s | sets[0]) for s in sets)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs.repartition(8), 3, 85).collect()
    assert [r.doc_id for r in rows if r.component_id != 0] == []


def test_copies_of_copies_stay_in_large_groups(spark):
    """Copies of edited copies, similar to the copy they were made from but not to the original."""
    rng = random.Random(12)

    def edited(words, name, places):  # made-up edits, each of which changes three shingles
        out = list(words)
        for at in rng.sample(range(5, 395, 5), places):
            out[at] = f"{name}x{at}"
        return out

    original = [f"w{i}" for i in range(400)]
    copies = [edited(original, f"e{i}", 10) for i in range(3000)]
    texts = [original, *copies, *[edited(c, f"f{i}", 10) for i, c in enumerate(copies[:1000])]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs.repartition(8), 3, 85).collect()
    assert [r.doc_id for r in rows if r.component_id != 0] == []


def test_texts_that_share_an_id_are_told_apart(spark):
    """One id on two unlike texts: each has its own near copies."""
    texts = [[f"{name}{i}" for i in range(200)] for name in ("a", "b")]
    rows = [(1, texts[0]), (1, texts[1]), (2, [*texts[0], "end"]), (3, [*texts[1], "end"]), (4, ["c", *texts[0]])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 1)]


def test_copies_of_a_text_list_its_repeated_spans_once(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(text,)] * 500, "text string")
    spans = repeated_passages.repeated_spans(docs, 200).distinct().count()
    left = repeated_passages.remove_repeated(docs.selectExpr("1 AS doc_id", "text")).distinct().collect()
    assert spans < 100
    assert [(r.n_bytes, list(r.starts), list(r.ends), bytes(r.kept)) for r in left] == [(len(text), [0], [len(text)], b"")]


@pytest.mark.parametrize("crowded", [False, True])
def test_repeated_passages_match_all_strings(docs, nothing, monkeypatch, crowded):
    if crowded:  # every group of segments takes the way meant for very common passages
        monkeypatch.setattr(repeated_passages, "GROUP_SEGMENTS", 0)
    texts = [(r[0], (r[1] or "").encode()) for r in corpus()]
    counts = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        gone = {i + j for i in range(len(text) - 199) if counts[text[i : i + 200]] > 1 for j in range(200)}
        want.append((doc_id, len(text), hashlib.md5(bytes(b for i, b in enumerate(text) if i not in gone)).hexdigest()))
    left = repeated_passages.remove_repeated(docs, carry=("carried", "n_words"))
    got = [(r.doc_id, r.n_bytes, hashlib.md5(r.kept).hexdigest()) for r in left.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_fingerprints_of_edited_texts(docs, nothing):
    rows = fingerprints.fingerprint_documents(docs).collect()
    texts = sorted(((r[0] is not None, r[0] or 0, r[1] or "") for r in corpus()))
    want = []
    for (known, doc_id, text), (_, _, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        want.append((doc_id if known else None, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in rows)
    same = {r[0]: r[1] for r in corpus()}
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[same[r.doc_id] or ""].add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    assert fingerprints.fingerprint_documents(nothing).count() == 0


@pytest.mark.parametrize("radius", [7, 39])
def test_every_close_fingerprint_is_found(spark, radius):
    rng = random.Random(3)
    values = [rng.getrandbits(256) for _ in range(40)]
    for v in values[:20]:  # neighbours at 1 to 40 bits
        values += [v ^ sum(1 << b for b in rng.sample(range(256), n)) for n in (*range(1, 13, 2), 38, 39, 40)]
    values += values[:1] * 5
    prints = spark.createDataFrame([(f"{v:064x}",) for v in values], "fingerprint string")
    got = {r.fingerprint: r.n_near for r in fingerprints.count_near(prints, prints, radius).collect()}
    assert got == {f"{v:064x}": sum((v ^ w).bit_count() <= radius for w in values) for v in values}


def test_edited_texts_count_as_near(spark):
    """Texts over 85% alike are near each other, unrelated ones are not."""
    rng = random.Random(9)
    texts, want = [], []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(400)]
        texts.append(" ".join(words))
        for _ in range(group):  # made-up edits: two words, so ten of 396 terms
            edited = list(words)
            for at in rng.sample(range(10, 390, 10), 2):
                edited[at] = f"e{len(texts)}"
            texts.append(" ".join(edited))
        want += [group + 1] * (group + 1)
    prints = fingerprints.Fingerprinter()
    table = spark.createDataFrame([(i, prints(t).hex()) for i, t in enumerate(texts)], "doc_id long, fingerprint string")
    near = table.join(fingerprints.count_near(table, table), "fingerprint")
    assert [r.n_near for r in near.orderBy("doc_id").collect()] == want


def test_archives_give_every_page_once_in_order(spark):
    rng = random.Random(5)
    html = [None, "", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\ny", "é" * 500]
    pages = [(i, f"http://www.h{i % 3}.org/{i % 7}", rng.choice(html), f"2024-01-0{1 + i % 4}T00:00:00Z") for i in range(60)]
    pages.append((60, None, "no address", None))
    path = fresh_dir(spark, "test-archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string, captured_at string").repartition(5)
    archives.write_archives(table, path, records_per_file=4)
    rows = archives.capture_history(spark, path).collect()
    first = {}
    for i, _, text, _ in pages:
        first.setdefault(text or "", i)
    want = []
    for i, _, text, _ in pages:
        raw, low = (text or "").encode(), first[text or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.append((i, len(raw), digest, "response" if low == i else "revisit", None if low == i else low))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == want
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys)


def test_losers_tree_merges_like_sorting():
    rng = random.Random(1)
    for runs in range(9):
        some = [sorted(rng.randrange(20) for _ in range(rng.randrange(6))) for _ in range(runs)]
        assert list(archives.merge_runs(some, lambda x: x)) == sorted(sum(some, []))


def test_toxicity_on_unseen_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_sample(documents, labels.where("doc_id % 2 = 0"))
    assert (np.diff(model.thresholds) > 0).all()
    unseen = toxicity.grade_documents(documents, model).join(labels.where("doc_id % 2 = 1").withColumnRenamed("toxic", "label"), "doc_id")
    found = collections.Counter((r.label, r.toxic) for r in unseen.collect())
    assert found[1, True] >= 0.9 * (found[1, True] + found[1, False])
    assert found[0, True] <= 0.01 * (found[0, True] + found[0, False])


def test_toxicity_of_odd_rows(docs, nothing):
    model = toxicity.fit([], np.array([], int))
    assert toxicity.without_toxic(docs, model).count() == len(corpus())
    assert toxicity.grade_documents(nothing, model).count() == 0
