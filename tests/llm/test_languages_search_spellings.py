"""Language identification, ranked search and spelling groups against brute-force versions.

The documents are made up for the test and include odd rows.
"""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from loyaltylens.llm import languages, ranking, spellings

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, score string, form string"
SYLLABLES = {"aa": ["an", "the", "ing", "or", "st"], "bb": ["ü", "sch", "ein", "keit", "ö"], "cc": ["ção", "que", "las", "ñ", "os"]}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def make_documents():
    """Prose of invented syllables in three languages, with copies, ties, and rows without id or text."""
    rng = random.Random(3)

    def prose(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(n))

    texts = [(prose(lang, rng.randint(5, 120)), lang) for lang in SYLLABLES for _ in range(60)]
    texts += [texts[0], texts[0], ("", "aa"), (None, "bb"), ("12 34 %", None), ("x" * 30_000, None), ("x" * 30_000, None)]
    texts += [("X" * 29_999 + " Éa", "cc"), ("an\n" * 50_000, "aa"), (prose("aa", 30_000), "aa"), ("\U0001F600 中文", None)]
    rows = [(i, text, lang, "other", "column") for i, (text, lang) in enumerate(texts)]
    return rows + [rows[1], (None, texts[2][0], "aa", None, None), (None, texts[2][0], "aa", None, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("words"))
    docs = make_documents()
    items = [(1, docs[0][1]), (2, "an the, AN"), (2, docs[70][1][:90]), (3, None), (4, " "), (None, "Éa x"), (5, "nowhere"), (6, docs[2][1])]
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-words"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_languages_of_held_out_documents(spark, tables):
    folder, docs, _ = tables
    found = languages.document_languages(spark, folder).collect()
    assert len(found) == len(docs)
    known = {i: (text, lang) for i, text, lang, *_ in docs}
    for row in found:
        assert row.held_out == (zlib.crc32(b"" if row.doc_id is None else str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        if row.doc_id is not None and not re.search("[^\\W\\d]", known[row.doc_id][0] or ""):
            assert (row.lang_pred, row.score) == ("und", 0)
    judged = [r.lang_pred == known[r.doc_id][1] for r in found if r.held_out and r.doc_id is not None and r.doc_id < 180]
    assert len(judged) > 20 and sum(judged) / len(judged) > 0.97


def test_a_prediction_depends_on_its_text_alone():
    grams = {x: sum((list(g) for g in languages.gram_buckets(x)), []) for x in ("Ab  c", "ab c", "ab, c!")}
    assert grams["Ab  c"] == grams["ab c"] == grams["ab, c!"]
    import numpy as np

    weights = np.random.default_rng(0).normal(size=(1 << languages.BUCKET_BITS, 3)).astype(np.float32)
    model = languages.LanguageModel(["a", "b", "c"], weights)
    texts = ["one text", None, "", "ä" * 200_000, "1", "another text " * 40]
    together = model.predict(texts)
    for i, text in enumerate(texts):
        name, score = model.predict([text])
        assert (name[0], score[0]) == (together[0][i], pytest.approx(together[1][i]))


@pytest.mark.parametrize("block_bytes, query_bytes", [(ranking.BLOCK_BYTES, ranking.QUERY_BYTES), (2_000, 1_000)])
def test_ranked_search(spark, tables, monkeypatch, block_bytes, query_bytes):
    folder, docs, items = tables
    monkeypatch.setattr(ranking, "QUERY_BYTES", query_bytes)
    terms = [Counter(TERM.findall(lower(d[1] or ""))) for d in docs]
    count, total = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    held_by = Counter(t for own in terms for t in own)
    expected = []
    for item, text in items:
        scores = []
        for (doc_id, *_), own in zip(docs, terms, strict=True):
            score, length = 0, 25 + 75 * sum(own.values()) * count // total
            for term, repeats in Counter(TERM.findall(lower(text or ""))).items():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held_by[term] + 1)))
                score += repeats * weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * length))
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        best = [s for s in sorted(scores, key=lambda s: s[:3]) if s[0]][:10]
        expected += [(item, rank, s[3], -s[0]) for rank, s in enumerate(best, 1)]
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    found = ranking.search_documents(read("documents"), read("benchmark"), block_bytes=block_bytes)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_lists_are_read_until_the_best_are_settled():
    import numpy as np

    rng = np.random.default_rng(4)
    for size in (3, 50, 3_000):
        lists, sums = [], np.zeros(size, np.int64)
        for _ in range(6):
            members = rng.permutation(size)[: rng.integers(1, size + 1)]
            gains = np.sort(rng.integers(1, 9 if size == 50 else 10**9, len(members)))[::-1]
            lists.append((members, gains))
            sums[members] += gains
        members, scores = ranking.best_of_lists(lists, size, 10, 0)
        assert (sums[members] == scores).all()
        last = np.sort(sums)[::-1][:10][-1]
        assert set(np.flatnonzero((sums >= last) & (sums > 0))) <= set(members.tolist())
        assert ranking.best_of_lists(lists, size, 10, int(sums.max()) + 1)[0].size == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("max_group", [spellings.MAX_GROUP, 3])
def test_spelling_variants(spark, tables, max_group):
    folder, docs, _ = tables
    count = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(run)
            chosen = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if chosen % 31 == 0:
                word = word[: chosen % len(word)] + word[chosen % len(word) + 1 :]
            count[word] += 1
    count = {w: n for w, n in count.items() if n > 1 and len(w) >= 7}
    near = {w: [x for x in count if abs(len(x) - len(w)) < 2 and one_apart(w, x)] for w in count if len(w) < 1000}
    longest = "x" * 30_000
    near |= {w: [x for x in count if len(x) > 1000 and x != w] for w in count if len(w) > 1000}
    assert longest in near
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= 10 * count[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = [(w, form[w], root(w), n, len(near[w]), count[form[w]] if form[w] else None) for w, n in count.items()]
    found = spellings.spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"), max_group=max_group)
    assert any(e[1] for e in expected)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_chains_of_forms_end_at_their_root(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)] + [("v", "w3")], "word string, form string")
    assert {tuple(r) for r in spellings.roots(chain).collect()} == {(f"w{i}", "w9") for i in range(9)} | {("v", "w9")}


def test_empty_tables(spark, empty):
    for query in (languages.document_languages, ranking.benchmark_search, spellings.document_spellings):
        assert query(spark, empty).count() == 0
