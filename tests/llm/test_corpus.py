"""The corpus operators against brute-force versions, over small made-up documents with odd rows."""

import gzip
import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from loyaltylens.llm import archives, contamination, lines, mixing, near_duplicates, notices, personal, rules, tokens
from loyaltylens.llm import shingles, weak_labels

ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SOLID = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean, found string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_documents():
    """Made-up prose with copies, near copies, shared lines, notices, junk, and rows without id or text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "the", "or", "É", "in", "st", "Re"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = "A line that many of these documents have in common, word for word."
    texts = [prose(rng.randint(60, 200)) + "\n" + prose(30) for _ in range(60)]
    for i in range(12):
        words = texts[i].split(" ")
        words[i * 3] = "changed"
        texts.append(" ".join(words))
    texts += texts[:4]
    for i in range(20, 32):
        texts[i] += f"\n  {shared.upper() if i % 2 else shared}\t\n{prose(5)}"
    texts[40] += " Licensed under CC BY 4.0. cc-by! All rights\nreserved."
    texts[41] += " GNU General Public Licence, version 3"
    texts[42] += " write to a.b+c@mail.example.com or +1 (555) 010-2345, host 10.0.0.255, card 4111 1111 1111 1111"
    texts += ["### $$$ %%% " * 60, "no no no " * 80, "", None, " \n\t", "two words", "Two  words", "x" * 50_000, "1" * 5000 + "@."]
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", len(t or ""), "r", True, "f") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[25], None, None, None, None, None, None), (7, "another text of a known id", *rows[7][2:])]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = make_documents()
    items = [(1, docs[5][1][:150]), (2, "two words"), (3, None), (4, ""), (5, docs[6][1][40:220]), (5, docs[6][1][40:220])]
    labels = [(i, int(not re.search("[#$%]|no no", t or "")), 0) for i, t, *_ in docs if i is not None] + [(None, 1, 0), (3, None, 0)]
    pages = [(i, f"http://x.example/{i}\r\nX: y", t) for i, t, *_ in docs]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, docs, items


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {
        "documents": SCHEMA,
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def same(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_notices(spark, tables):
    folder, docs, _ = tables
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = []
    for i, text, *_ in docs:
        words, starts, labels = ALNUM.findall(lower(text)), [], set()
        for phrase, label in phrases.items():
            n = len(phrase.split())
            here = [k for k in range(len(words)) if words[k : k + n] == phrase.split()]
            starts += here
            labels |= {label} if here else set()
        expected.append((i, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))))
    found = notices.license_notices(spark, folder)
    same(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"), expected)
    assert found.where("doc_id = 41").first().labels == "gpl"  # one letter differs


def test_notices_take_time_in_proportion_to_a_text():
    """A misspelt notice, over and over: eight times the text may take twice its share, at most."""
    searchers = [notices._Searcher(n) for n in notices.BASE_NOTICES + notices.MORE_NOTICES]

    def seconds(copies):
        data = b"all rights resurved and general public license too " * copies
        start = time.process_time()
        words, matches = notices.find_notices(data, searchers)
        assert (words, len(matches)) == (8 * copies, 2 * copies)
        return time.process_time() - start

    assert min(seconds(8000) for _ in range(2)) < 16 * min(seconds(1000) for _ in range(3))


def test_notice_spans_are_code_points():
    searchers = [notices._Searcher(n) for n in notices.BASE_NOTICES]
    text = "É: All  Rights\nReserved, and all rihgts reserved"
    _, found = notices.find_notices(text.encode(), searchers)
    assert [text[m[3] : m[4]] for m in found] == ["All  Rights\nReserved", "all rihgts reserved"]
    assert [m[5] > 0 for m in found] == [False, True]


def test_quality_counts_and_rules(spark, tables):
    folder, docs, _ = tables
    expected = []
    for i, text, *_ in docs:
        words = SOLID.findall(text or "")
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if seen[tuple(words[k : k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        worded = [x for x in (text or "").split("\n") if SOLID.search(x)]
        failed = len(words) < 50 or 2 * len(covered) > len(words)
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        expected.append((i, len(words), sum(map(len, words)), symbols, len(worded) - len(set(worded)), len(covered), failed))
    found = rules.quality_rules(spark, folder)
    same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert found.where("kept and base_failed").isEmpty()


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(1)
    rows = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (rows["a"] > 0.7) & (rows["b"] < 0.4)
    learned = rules.learn_rules({k: v[:2000] for k, v in rows.items()}, bad[:2000])
    rejected = np.any([r.covers({k: v[2000:] for k, v in rows.items()}) for r in learned], axis=0)
    assert (rejected == bad[2000:]).mean() > 0.97
    assert rules.learn_rules({k: v[:0] for k, v in rows.items()}, bad[:0]) == []


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 20])
def test_passages(spark, tables, block_words):
    folder, docs, items = tables
    windows = defaultdict(set)
    for name, text in items:
        words = ALNUM.findall(lower(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(str(name))
    expected = []
    for i, text, *_ in docs:
        words, hit, names = ALNUM.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names |= windows[tuple(words[k : k + n])]
        expected.append((i, len(words), len(hit), ",".join(sorted(names))))
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    found = contamination.find_passages(read("documents").drop("found"), read("benchmark"), block_words=block_words)
    hits = contamination.span_words(F.col("found.spans"))
    same(found.select("doc_id", "found.n_words", hits, F.array_join(F.array_sort("found.items"), ",")), expected)


def test_passages_are_cut(spark, tables):
    folder, docs, items = tables
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    left = contamination.remove_passages(read("documents"), read("benchmark"))
    assert left.columns == read("documents").columns
    texts = {r.doc_id: r for r in left.collect()}
    assert items[0][1] not in texts[5].text and texts[5].n_chars == len(texts[5].text)
    assert texts[20].text == docs[20][1]


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    sets = []
    for _, text, *_ in docs:
        words = SOLID.findall(lower(text))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(docs)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = lambda i: min((docs[j][0] for j in range(len(docs)) if root[j] == root[i] and docs[j][0] is not None), default=None)
    same(near_duplicates.near_duplicate_groups(spark, folder), [(d[0], len(sets[i]), least(i)) for i, d in enumerate(docs)])


def test_one_of_each_group_stays(spark, tables):
    folder, docs, _ = tables
    left = near_duplicates.keep_one_of_each(spark.read.parquet(f"{folder}/documents.parquet"))
    assert left.columns == SCHEMA.replace(",", "").split(" ")[::2]
    ids = Counter(r.doc_id for r in left.select("doc_id").collect())
    assert ids[3] == 1 and ids[None] == 0 and not any(ids[i] for i in (72, 73, 74, 75)) and ids[7] == 2


def test_words_keep_their_hash_wherever_they_stand(monkeypatch):
    rng = random.Random(4)
    words = [bytes(rng.choice(b"abc\xc3\xa9") for _ in range(rng.choice([1, 3, 30, 150]))) for _ in range(300)]
    alone = [shingles.word_hashes(w)[0] for w in words]
    text = b"".join(w + rng.choice([b" ", b"\n\t", b"   "]) for w in words)
    assert shingles.word_hashes(text).tolist() == alone
    for size in (1, 7, 64, len(text) - 1):  # words begin, end and run on at the edges of blocks
        monkeypatch.setattr(shingles, "BLOCK_BYTES", size)
        monkeypatch.setattr(shingles, "_POWERS", shingles._powers(shingles._BASE, size))
        monkeypatch.setattr(shingles, "_INVERSES", shingles._powers(shingles._INVERSE, size))
        assert shingles._hashes_by_block(np.frombuffer(text, np.uint8)).tolist() == alone
        assert shingles._hashes_by_block(np.frombuffer(text.rstrip(), np.uint8)).tolist() == alone


@pytest.mark.parametrize("unit", [b"%d ", b"%d"])
def test_very_long_texts_take_bounded_memory(unit):
    text = b"".join(unit % i for i in range(2_600_000))  # about 20 MB, as words or as a single one
    tracemalloc.start()
    found = shingles.shingle_set(text, 5)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(found) and peak < 10 * len(text) and held < len(found) * 8 + 1_000_000


def test_prefix_tree_agrees_with_sets():
    rng = random.Random(2)
    for _ in range(200):
        base = rng.sample(range(60), 30)
        sets = [(i, sorted(set(base[rng.randint(0, 6) :]) | set(rng.sample(range(60), rng.randint(0, 5))))) for i in range(12)]
        expected = [i for i, s in sets if 100 * len(set(s) & set(base)) >= 80 * len(set(s) | set(base))]
        assert sorted(near_duplicates.overlapping(sorted(base), sets, 80)) == expected


def test_personal_data(spark, tables):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in personal.personal_data(spark, folder).collect()}
    text, row = docs[42][1], found[42]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    spans = [text[int(a) : int(b)] for _, a, b in (x.split(":") for x in row.spans.split(","))]
    assert spans == ["a.b+c@mail.example.com", "+1 (555) 010-2345", "10.0.0.255", "4111 1111 1111 1111"]
    assert found[20].spans == "" and found[20].base_sha256 == sha("")


def test_proven_personal_data_equals_the_plain_patterns():
    """Made-up strings of the characters that the patterns tell apart."""
    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            found += [(m.start(), 1, m.end())] if all(int(x) <= 255 for x in m[0].split(".")) else []
        for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
            for m in re.finditer(pattern, text):
                digits = [int(x) for x in m[0] if x in "0123456789"]
                doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
                found += [(m.start(), kind, m.end())] if low <= len(digits) <= high and (kind == 3 or doubled % 10 == 0) else []
        return sorted(found)

    rng, kinds = random.Random(11), Counter()
    for alphabet in ("0123456789 -", "12.", "+12 ()-.", "a1@.-é ", "0123456789+@. -a"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert personal.strict_spans(text) == plain(text), text
            kinds.update(kind for _, kind, _ in plain(text))
    assert min(kinds[k] for k in range(4)) > 50


def test_model_finds_personal_data_that_the_patterns_miss(spark):
    """All names and numbers are made up. Those that are looked for, and the words around them, were not learned from."""
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    card = lambda: next(x for x in iter(lambda: "4" + digits(15), None) if personal.luhn(x))
    filler = lambda n: " ".join(rng.choice(["report", "on", "the", "garden", "was", "long", "and", "green"]) for _ in range(n))
    texts = []
    for i in range(400):
        data = (f"ann.{digits(2)}@mail.example.com", f"10.{i % 256}.0.{i % 200}", card(), f"+1 ({digits(3)}) 555-{digits(4)}")[i % 4]
        texts.append(f"{filler(8)} {data} {filler(6)} {digits(16)} {filler(3)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal.fit_model(docs)

    hidden = {
        0: lambda: f"bo{digits(2)} (at) post.example.org",
        2: lambda: ".".join(re.findall("....", card())),
        3: lambda: f"({digits(3)}) 555-{digits(4)}",
    }
    harmless = [
        lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}",
        lambda: f"1{digits(1)}.0{rng.randint(1, 9)}.20{digits(2)}",
        lambda: f"{rng.randint(1, 9)}.{rng.randint(300, 999)}.{rng.randint(300, 999)}.{rng.randint(1, 9)}",
    ]
    for kind, form in hidden.items():
        caught = 0
        for _ in range(100):
            before, data = filler(5), form()
            added = model.added(f"{before} {data} {filler(4)}", [])
            caught += (len(before) + 1, kind, len(before) + 1 + len(data)) in added
        assert caught >= 90, (personal.KINDS[kind], caught)
    wrong = [t for t in (f"{filler(5)} {rng.choice(harmless)()} {filler(4)}" for _ in range(300)) if model.added(t, [])]
    assert len(wrong) <= 6, wrong[:5]


def test_personal_data_is_learned_from_every_document(spark):
    """The addresses are made up. Only documents that come last by the hash of their id have any."""
    ids = spark.range(20_300).withColumn("h", F.row_number().over(Window.orderBy(F.xxhash64("id"))))
    text = F.when(F.col("h") > 20_000, F.format_string("write to ann%d@mail.example.com today", "id")).otherwise("nothing here")
    model = personal.fit_model(ids.select(F.col("id").alias("doc_id"), text.alias("text")))
    assert np.isfinite(model.thresholds[0]) and model.added("write to bob12 (at) mail.example.com today", [])


def test_boosted_trees_separate_held_out_rows():
    rng = np.random.default_rng(3)
    rows = rng.random((2000, 4))
    truth = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    from loyaltylens.llm.boosting import BoostedTrees

    likely = BoostedTrees().fit(rows[:1000], truth[:1000]).probability(rows[1000:])
    assert ((likely > 0.5) == truth[1000:]).mean() > 0.95


def test_archives_round_trip(spark, tables, tmp_path):
    folder, docs, _ = tables
    groups, expected = defaultdict(list), []
    for i, text, *_ in docs:
        groups[text or ""].append(i)
    for i, text, *_ in docs:
        payload = text or ""
        first = min((x for x in groups[payload] if x is not None), default=None)
        original = len(payload.encode()) < 100 or i == first
        expected.append((i, len(payload.encode()), sha(payload), "response" if original else "revisit", None if original else first))
    same(archives.page_archives(spark, folder), expected)
    archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{tmp_path}/warc")
    responses = archives.read_archives(spark, f"{tmp_path}/warc").where("record_type = 'response'").collect()
    assert {bytes(r.payload).decode() for r in responses} == set(groups)
    raw = b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.glob("warc/part-*"))
    kinds = Counter(re.findall(rb"WARC/1.1\r\nWARC-Type: ([a-z]+)\r\n", raw))
    assert kinds == Counter(kind.encode() for *_, kind, _ in expected)


def test_weak_labels_find_junk_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    judged = weak_labels.weak_label_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_accuracies_of_planted_labellers_are_found(share):
    rng, planted = np.random.default_rng(3), np.array([0.95, 0.9, 0.85, 0.8, 0.75])
    good = (rng.random(100_000) < share)[:, None]
    votes = np.where(rng.random((100_000, 5)) < planted, good, ~good).astype(int)
    votes[rng.random(votes.shape) < 0.3] = 2
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = weak_labels.accuracies(patterns, counts, weak_labels.fit_trust(patterns, counts, rounds=2000))
    assert found == pytest.approx(planted, abs=0.015)


def test_mix_reaches_its_targets(spark, tables):
    cells = spark.createDataFrame([("a", "x", 70), ("a", "y", 10), ("b", "x", 15), ("b", "y", 5), ("c", "x", 0)], "source string, lang string, tokens long")
    target = lambda shares: spark.createDataFrame(list(shares.items()), "value string, share double")
    fitted = mixing.fit_weights(cells, {"source": target({"a": 0.5, "b": 0.5}), "lang": target({"x": 0.6, "y": 0.4})})
    for name, value, share in (("source", "a", 0.5), ("lang", "x", 0.6)):
        got = fitted.agg((F.sum(F.when(F.col(name) == value, F.col("tokens") * F.col("weight"))) / 100)).first()[0]
        assert got == pytest.approx(share, abs=1e-5)
    mixed = mixing.source_mix(spark, tables[0])
    assert mixed.count() == len(tables[1]) and mixed.where("weight is null or copies is null").isEmpty()


def test_mix_keeps_columns_of_any_name(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").withColumns({"draw": F.lit("own"), "tokens": F.lit(1)})
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "topic", "weight", "copies"] and mixed.where("draw <> 'own'").isEmpty()


def test_shared_lines(spark, tables):
    folder, docs, _ = tables
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for i, text, *_ in docs:
        for x in (text or "").split("\n"):
            if len(key(x)) >= 40 and i is not None:
                held[key(x)].add(i)
    expected = []
    for i, text, *_ in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        expected.append((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    assert any(e[2] for e in expected)
    same(lines.shared_line_removal(spark, folder), expected)


def test_token_counts(spark, tables):
    from tokenizers import Tokenizer
    import os

    folder, docs, _ = tables
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    count = lambda t: len(whole.encode(t or "", add_special_tokens=False).ids)
    same(tokens.token_counts(spark, folder), [(d[0], len((d[1] or "").encode()), count(d[1]), count(d[1]) > 1024) for d in docs])
    odd = ["  a", "a  b c\n\nd", " \n ", "a\tb c  ", "don't  stop<|endoftext|> x", "\x1c a b  c", "　x y", "a  b"]
    assert tokens.TokenCounter(whole, batch_bytes=4, remembered_bytes=300).counts(odd) == [count(t) for t in odd]


def test_pipeline(spark, tables):
    folder, docs, _ = tables
    left = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "n_chars", "copies"} <= set(left.columns)
    assert 20 < left.count() < len(docs)


def test_empty_tables(spark, empty):
    for query in (
        notices.license_notices, rules.quality_rules, contamination.benchmark_overlap, near_duplicates.near_duplicate_groups,
        personal.personal_data, archives.page_archives, weak_labels.weak_label_quality, mixing.source_mix,
        lines.shared_line_removal, tokens.token_counts, corpus_pipeline.run,
    ):
        assert query(spark, empty).count() == 0
