"""Text jobs against the tokenizers library, brute force and held-out labels, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowtide.llm import byte_pairs, mixing, near_duplicates, quality, token_counts, token_store, toxicity
from rowtide.llm.words import word_hashes

SCHEMA = "doc_id long, text string, source string, copies int, label string"
ODD_TEXTS = [None, "", " \n\t ", "word", "two  words", "Hello, it's we'll 123abc!!  x\n\n\ny ", "<|endoftext|> inside <|startoftext|>",
             "ÉCOLE straße ΣΑΣ İi 漢字 😀\x00　\x85z", "ab" * 40_000, "long " * 30_000, "Repeated row.", "Repeated row."]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", i, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_store_reads_back_what_the_library_encodes(spark, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_tokens(documents(spark, ODD_TEXTS).repartition(3), path, tokenizer("word_bpe_49k.json"))
    model, want, all_ids = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), [], []
    for i, text in enumerate(ODD_TEXTS):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, len(all_ids), np.array(ids, "<u4").tobytes()))
        all_ids += ids
    assert sorted((r.doc_id, r.start, bytes(r.tokens)) for r in token_store.read_tokens(spark, path).collect()) == want
    places = [0, 5, 17, len(all_ids) - 1, len(all_ids)]
    found = token_store.tokens_at(spark, path, spark.createDataFrame([(p,) for p in places], "place long")).collect()
    assert {r.place: r.token for r in found} == {p: all_ids[p] for p in places[:-1]}


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65_535, 65_536, 2**32 - 1], list(range(0, 70_000, 7))])
def test_codes_give_any_token(ids):
    codes = token_store.Codes(token_store.encode_levels(np.array(ids, np.uint32)))
    assert codes.all_tokens().tolist() == ids
    assert [codes.token(i) for i in range(0, len(ids), 3)] == ids[::3]


def test_byte_pairs_and_counts_match_the_library(spark):
    docs, path = documents(spark, ODD_TEXTS), tokenizer("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    ids = [model.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    got = {r.doc_id: r for r in byte_pairs.encode_and_decode(docs, path).collect()}
    assert [got[i].ids for i in range(len(ids))] == ids
    assert [got[i].decoded for i in range(len(ids))] == [model.decode(x, skip_special_tokens=False) for x in ids]
    counts = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, path).collect()}
    assert counts == {i: (len((t or "").encode()), len(x), len(x) > 512) for i, (t, x) in enumerate(zip(ODD_TEXTS, ids, strict=True))}
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return [(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))]


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(4)
    bases = [[f"w{draw.randrange(5000)}" for _ in range(n)] for n in (4, 5, 60, 150)]
    shared, texts = [f"p{k}" for k in range(60)], list(ODD_TEXTS)
    for base in bases * 25:  # copies with more and more words changed, and strangers that share a passage
        copy = [w if draw.random() > draw.choice((0, 0.01, 0.03)) else f"x{draw.randrange(99)}" for w in base]
        texts += [" ".join(copy).upper() if draw.random() < 0.2 else "\n".join(copy),
                  " ".join([*shared, *(f"y{draw.randrange(10**6)}" for _ in range(draw.choice((10, 20, 60))))])]
    docs = documents(spark, texts)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == brute_components(texts)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, _, own in brute_components(texts) if own]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_whose_signatures_agree_little_are_linked(spark):
    draw = random.Random(1357)  # 77% alike, but only 42 of 72 signature values agree
    words = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    other = [f"x{draw.randrange(10**6)}" if k in (15, 45, 75) else w for k, w in enumerate(words)]
    pair = [" ".join(words), " ".join(other)]
    first, second = near_duplicates.signatures(near_duplicates.shingle_sets(pair))
    windows = [" ".join(words[k:k + 5]) for k in range(len(words) - 4)]
    marks = near_duplicates.signatures(near_duplicates.shingle_sets(windows))
    strangers = []  # each is the smallest document of a band that the pair shares
    for k in range(0, len(first), near_duplicates.BAND_VALUES):
        band = slice(k, k + near_duplicates.BAND_VALUES)
        if (first[band] == second[band]).all():
            strangers.append(" ".join(windows[(marks[:, c] == first[c]).argmax()] for c in range(band.start, band.stop)))
            assert (near_duplicates.signatures(near_duplicates.shingle_sets(strangers[-1:]))[0, band] == first[band]).all()
    texts = strangers + pair
    assert strangers and brute_components(texts)[-1][2] == len(strangers)
    assert sorted(map(tuple, near_duplicates.near_duplicates(documents(spark, texts)).collect())) == brute_components(texts)


def test_rows_that_share_an_id_are_told_apart(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    rows = [(5, one), (5, one), (5, other), (3, other + " more"), (7, one + " more"), (8, " "), (8, None), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()))
    assert found == [(3, 57, 3, True), (5, 56, 3, False), (5, 56, 5, True), (5, 56, 5, True), (7, 57, 5, False), (8, 0, 8, True), (8, 0, 8, True)]
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, (r.text or "").strip()) for r in kept) == [(0, one), (0, one), (3, other + " more"), (5, one), (8, "")]


def test_word_hashes_ignore_ascii_case_and_place():
    hashes, offsets = word_hashes([None, "One two", "", "x one\ttwo ONE"])
    assert offsets.tolist() == [0, 0, 2, 2, 6]
    assert hashes[0] == hashes[3] == hashes[5] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    texts = [" ".join("w" * draw.randrange(1, 60)) for _ in range(3000)] + [t for t in ODD_TEXTS if len(t or "") < 1000]
    docs = documents(spark, texts)
    rows = mixing.mix_sources(docs, block_rows=100).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5), block_rows=100).collect())
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    assert list(targets) and targets["s0"] == pytest.approx(2.5 * targets["s1"]) and all(0 <= r.copies <= 3 for r in rows)
    for source, target in targets.items():
        assert abs(sum(r.size * r.copies for r in rows if r.source == source) - target) <= 60
    mixed = mixing.mixed_documents(docs, block_rows=100)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_rows_without_an_id_or_with_the_same_one(spark):
    rows = [(i if i % 3 else None if i % 2 else 1, f"t{i} " + "w " * (i % 9), f"s{i % 3 % 2}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for r in mixing.mix_sources(docs).collect():
        sizes[r.doc_id, r.source] += r.size * r.copies
    mixed = mixing.mixed_documents(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.doc_id, r.source] += len(r.text.split())
    assert taken == +sizes and max(Counter(r.text for r in mixed).values()) <= mixing.MOST_COPIES


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 0), (None, 500)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30, c at 0; b and the null source share the rest 2 : 5
    assert got == pytest.approx({"a": 30, "c": 0, "b": 1480 * 2 / 7, None: 1480 * 5 / 7})


@pytest.mark.parametrize("fit, label, threshold, mark", [(quality.fit_quality, "quality", quality.THRESHOLD, "&&&"),
                                                       (toxicity.fit_toxicity, "toxic", toxicity.THRESHOLD, " zoink")])
def test_classifiers_tell_held_out_texts_apart(spark, fit, label, threshold, mark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(900):  # made-up prose; every other text carries a mark that only one label has
        marked = i % 2 == 0
        text = " ".join(f"{draw.choice('abcdef')}{draw.randrange(300)}" + (mark if marked and k % 4 == 0 else "") for k in range(40))
        rows.append((i, text))
        labels.append((i, int(marked == (label == "toxic"))))
    docs = spark.createDataFrame([*rows, (10_000, None), (None, "")], "doc_id long, text string").withColumnRenamed("x", "y")
    score = fit(docs, spark.createDataFrame(labels, f"doc_id long, {label} int"))
    got = {r[0]: r[1] for r in docs.select("doc_id", score(docs["text"])).collect()}
    held = [i for i, _ in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    right = sum((got[i] >= threshold) == bool(labels[i][1]) for i in held)
    assert right >= 0.97 * len(held) and all(0 <= s <= 1 for s in got.values()) and got[10_000] == got[None]
    empty = fit(docs, spark.createDataFrame([], f"doc_id long, {label} int"))
    assert {r[0] for r in docs.select(empty(docs["text"])).collect()} == {0.5}


def test_digest_of_ids_is_stable():
    model = byte_pairs.load_pairs(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())
    ids = np.frombuffer(b"".join(model.encode_pieces(["Hello", " world"])), "<u4").tolist()
    assert hashlib.sha256(model.decode(ids).encode()).digest() == hashlib.sha256(b"Hello world").digest()
