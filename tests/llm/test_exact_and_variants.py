"""Exact duplicates, spelling variants and token alignment against brute force, on rows made up for the tests."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rowtide.llm import exact_duplicates, spelling_variants, token_alignment

SCHEMA = "doc_id long, text string, row string, key int, word string, pairs string"
ODD_TEXTS = [None, "", " \n\t ", "word", " w o\trd", "<|endoftext|> inside <s> <0x41>", "ÉCOLE straße ×÷ 漢字 😀\x00　\x85z", "not ▁ given back",
             "ab" * 30_000, "long " * 20_000, "Repeated row.", "Repeated row."]


def documents(spark, rows):
    return spark.createDataFrame([(name, text, "extra", 1, "extra", None) for name, text in rows], SCHEMA)


def brute_duplicates(rows):
    groups = defaultdict(list)
    for i, (name, text) in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), name is None, name or 0, i))
    out = []
    for text, members in groups.items():
        first = min(members)
        for _, missing, name, i in members:
            out.append((None if missing else name, None if first[1] else first[2], len(members), i == first[3],
                        hashlib.sha256(text.encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_duplicates_match_brute_force(spark, partitions):
    draw = random.Random(3)
    rows = list(enumerate(ODD_TEXTS)) + [(100 + i, draw.choice(("hot  text" * 40, f"cold {draw.randrange(90)}", "hot\ntext" * 40)))
                                         for i in range(900)] + [(None, "word"), (None, None), (3, "word"), (5000, "only here")]
    docs = documents(spark, rows).repartition(partitions)
    assert Counter(map(tuple, exact_duplicates.exact_duplicates(docs).collect())) == brute_duplicates(rows)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_one_text_over_many_batches_is_merged_in_pages(spark):
    rows = [(i, "same long text " * 50 if i % 2 else f"t{i}") for i in range(400)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        docs = documents(spark, rows).repartition(8)
        assert Counter(map(tuple, exact_duplicates.exact_duplicates(docs).collect())) == brute_duplicates(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_texts_with_equal_hashes_are_told_apart(spark):
    rows = [(e, 9, 1, 1, e, e, text, 0) for e, text in enumerate([b"one", b"two", b"one", b"three"])]
    entries = spark.createDataFrame(rows, "entry long, key long, rows long, keep_chars long, keep_id long, keep_row long, text binary, owner int")
    merged = exact_duplicates._merge(entries, 2, keep_text=False).collect()
    assert {r.entry: (r.rows, r.keep_id) for r in merged} == {0: (2, 0), 1: (1, 1), 2: (2, 0), 3: (1, 3)}


def test_directory_doubles_until_no_bucket_is_overfull():
    loads = np.array([90, 10, 1, 1, 1, 1, 1, 1], float)
    assert exact_duplicates.grow_directory(loads, 20).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_duplicates.grow_directory(loads, 1000).tolist() == [0] * 8


def near_words(word):
    letters = {chr(c) for c in range(0xC0, 0x100)} | set(string.ascii_lowercase)
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
            | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def brute_variants(rows, typo_rate):
    counts = Counter()
    for name, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if name is None else name}:{run}".encode())
            counts[run if h % typo_rate else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out, forms = {}, {}
    for word, n in words.items():
        near = near_words(word) & set(words)
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if near and words[best] >= 5 * n else None
        out[word] = (forms[word], n, len(near), words.get(forms[word]))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, form, root(w), n, near, form_n) for w, (form, n, near, form_n) in out.items()}


@pytest.mark.parametrize("typo_rate", [3, 199])
def test_spelling_variants_match_brute_force(spark, typo_rate):
    draw = random.Random(5)
    stems = ["".join(draw.choice("abcéÀ÷ß") for _ in range(draw.randrange(5, 9))) for _ in range(60)] + ["x" * 60]
    weights = [5 ** draw.randrange(5) for _ in stems]
    rows = list(enumerate(ODD_TEXTS)) + [(None, "Letters letters LETTERS letters letters lettters " * 6)]
    for i in range(300):
        words = draw.choices(stems, weights, k=60)
        words += [w[:3] + draw.choice("abc") + w[4:] for w in draw.choices(stems, weights, k=8)]
        rows.append((1000 + i, "1".join(words)))
    docs = documents(spark, rows).repartition(3)
    got = set(map(tuple, spelling_variants.spelling_variants(docs, typo_rate=typo_rate).collect()))
    assert got == brute_variants(rows, typo_rate)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def brute_alignment(texts, byte_level, pieces):
    a_model, b_model = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_model.encode_special_tokens = True
    letters = {letter: b for b, letter in token_alignment.byte_letters().items()}
    documents, counts = [], Counter()
    for text in texts:
        whole, groups = f" {text or ''}".encode(), []
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := b_model.id_to_piece(i)) else p.replace("▁", " ").encode())
             for i in b_model.encode(text)] if text else []
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        a_ends, b_ends = (np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b))
        common = sorted(set(a_ends) & set(b_ends))
        i = j = 0
        for end in common:
            i_end, j_end = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(([x for x, _ in a[i:i_end]], [y for y, _ in b[j:j_end]]))
            i, j = i_end, j_end
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        counts.update(set(links))
        documents.append((len(a), len(b), groups, links))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = []
    for i, (n_a, n_b, groups, links) in enumerate(documents):
        written = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        out.append((i, n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[0]] for link in links),
                    sum(counts[link] for link in links), hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return out


@pytest.mark.parametrize("table_pairs", [0, 20, 1 << 19])
def test_alignment_matches_brute_force(spark, table_pairs):
    draw = random.Random(6)
    texts = list(ODD_TEXTS) + [" ".join("".join(draw.choice("aeinorst.\n,é") for _ in range(draw.randrange(1, 12))) for _ in range(40)) for _ in range(60)]
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = documents(spark, list(enumerate(texts))).repartition(3)
    got = token_alignment.align_tokenizers(docs, *paths, table_pairs=table_pairs)
    assert sorted(map(tuple, got.collect())) == brute_alignment(texts, *paths)
    assert token_alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_stored_pairs_are_read_in_bounded_parts():
    sizes = [3, 0, 4, 9, 1, 1, 1, 2]
    pairs = pa.array([[10 * i + k for k in range(n)] for i, n in enumerate(sizes)], pa.list_(pa.int64()))
    batch = pa.record_batch({"row": pa.array(range(len(sizes))), "pairs": pairs}).slice(1)
    parts = list(token_alignment._parts(iter([batch]), most=4))
    assert [part["row"].to_pylist() for part in parts] == [[1, 2], [3], [4, 5, 6], [7]]
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
