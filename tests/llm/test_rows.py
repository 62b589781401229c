"""Row numbers, clashing columns, invalid text and the ready-made corpus jobs, on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import mixing, near_duplicates, queries, token_counts
from rowtide.llm.archive_derivatives import derive
from rowtide.llm.pieces import PieceCache, PieceEncoder, forget_pieces, read_tokenizer
from rowtide.llm.rows import numbered, unused_name, with_values
from rowtide.llm.words import chunks


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up tables; good documents end sentences, poor and toxic ones carry marks of their own."""
    root, draw = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    rows, labels = [], []
    for i in range(700):
        words = [f"{draw.choice('abcdef')}{draw.randrange(400)}" for _ in range(30)]
        poor, toxic = i % 5 == 1, i % 7 == 2
        text = " ".join(w + ("&&&" if poor and k % 3 == 0 else " zoink" if toxic and k % 3 == 0 else "") for k, w in enumerate(words))
        rows.append((i, rows[-1][1] if i % 50 == 40 else text, "en", f"s{i % 4}", i, 3 * i, "mine"))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(900, None, None, None, 1, 1, None), (901, "", "en", "s1", 1, 1, None)]
    columns = "doc_id long, text string, lang string, source string, _row int, times int, taken_copy string"
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    vectors = [(i, [draw.random() for _ in range(4)]) for i in range(120)] + [(200, None), (201, [1.0, None, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def test_rows_of_files_keep_their_numbers(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = numbered(docs.where("doc_id % 2 = 0"), "row", stored=True)
    first = {r.doc_id: r.row for r in rows.collect()}
    again = {r.doc_id: r.row for r in rows.select("row", "doc_id").repartition(3).collect()}
    assert first == again and len(set(first.values())) == len(first) and rows.drop("row").columns == docs.columns
    assert unused_name("Row", ["row", "ROW_"]) == "Row__"


@pytest.mark.parametrize("stored", [True, False])
def test_input_columns_come_back_unchanged(spark, tables, stored):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    want = {r.doc_id: tuple(r) for r in docs.collect()}
    for found in (mixing.mixed_documents(docs, stored), near_duplicates.without_near_duplicates(docs, stored)):
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(tuple(r) == want[r.doc_id] for r in rows)


def test_pipeline_keeps_good_clean_single_documents(spark, tables):
    out = corpus_pipeline.run(spark, tables).collect()
    copies = Counter(r.doc_id for r in out)
    marked = sum(i % 5 == 1 or i % 7 == 2 for i in copies)
    assert marked <= 0.02 * len(copies) and max(copies.values()) <= mixing.MOST_COPIES
    assert not {i for i in copies if i % 50 == 40 and i - 1 in copies} and len(copies) > 200
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert all(r.decoded == texts[r.doc_id] and r.ids == model.encode(r.decoded, add_special_tokens=False).ids for r in out)


def test_pipeline_of_empty_tables_is_empty(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert queries.stored_tokens(spark, str(tmp_path)).count() == queries.byte_pair_round_trip(spark, str(tmp_path)).count() == 0


def test_a_large_document_does_not_keep_a_source_from_its_target(spark):
    draw = random.Random(9)
    sizes = [(i, 20_000 if i % 40 == 0 else draw.randrange(1, 400), f"s{i % 3}") for i in range(240)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, n, s in sizes], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    for source in ("s0", "s1", "s2"):
        own = [r for r in rows if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert all(0 <= r.copies <= mixing.MOST_COPIES for r in rows)


def test_invalid_text_is_repaired_first(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                 F.unhex(F.lit("41ff42")).cast("string").alias("text"))  # made-up: A, a stray byte, B
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert {r.n_bytes for r in token_counts.count_tokens(docs, path).collect()} == {5}
    assert mixing.mix_sources(docs).count() == 3


def test_responses_may_end_lines_with_a_bare_line_feed():
    page = b"<p>Made-up page</p>"
    http = b"HTTP/1.1 200 OK\nContent-Type: text/html\n\n" + page
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:made-up>\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    metadata, conversion = derive(record)
    assert conversion["text"] == "Made-up page" and dict(metadata["http_headers"]) == {"content-type": "text/html"}


def test_ready_made_jobs_return_their_digests(spark, tables):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    folder = os.environ["TOKENIZER_DIR"]
    words, pairs = (Tokenizer.from_file(os.path.join(folder, name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    start, want = 0, {}
    for i in sorted(docs):
        ids = [*words.encode(docs[i], add_special_tokens=False).ids, 1]
        want[i] = (start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in queries.stored_tokens(spark, tables).collect()} == want
    for r in queries.byte_pair_round_trip(spark, tables).collect():
        ids = pairs.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(docs[r.doc_id].encode()).hexdigest())
    scores = queries.quality_scores(spark, tables).collect() + queries.toxicity_scores(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)
    assert [r.predicted for r in scores] == [int(r.score >= (0.3 if k < len(docs) else 0.5)) for k, r in enumerate(scores)]
    mix = queries.source_mix(spark, tables).collect()
    assert {r.doc_id: r.size for r in mix} == {i: len(t.split()) for i, t in docs.items()} and all(r.taken % max(r.size, 1) == 0 for r in mix)


def test_top_inner_products_match_brute_force(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    whole = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in rows if r.embedding and None not in r.embedding}
    want = set()
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        want |= {(query, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert set(map(tuple, queries.top_inner_products(spark, tables).collect())) == want


def test_values_reach_their_rows_without_moving_them(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "repeat('text ', 20) AS packed").repartition(3).write.parquet(str(tmp_path / "rows"))
    rows = numbered(spark.read.parquet(str(tmp_path / "rows")), "row", stored=True)
    values = rows.where("id % 3 > 0").selectExpr("row", "id % 3 AS value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")  # a list of the rows alone would be larger
    try:
        found = with_values(rows, "row", values, "value")
        assert found.where("value <> id % 3").count() == 0 and found.count() == 20_000
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_forgotten_pieces_are_worked_out_again():
    asked = []
    cache = PieceCache(lambda pieces: asked.extend(pieces) or [len(p) for p in pieces], {"known": 0})
    assert cache.look_up(["a", "known"]) == [1, 0]
    forget_pieces()
    assert len(cache.table) == 1 and cache.look_up(["a", "known"]) == [1, 0] and asked == ["a", "a"]


def test_a_cache_keeps_two_generations_of_its_size():
    cache = PieceCache(lambda pieces: [len(p) for p in pieces], size=10)
    for i in range(100):
        assert cache.look_up([f"{i}", "often"]) == [len(f"{i}"), 5]
    assert len(cache.table) + len(cache.older) <= 26 and "often" in cache.table


def test_an_encoder_forgets_its_words_and_gives_the_same_ids_again():
    encoder = PieceEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    pieces = [" unremarkably", "naïveté,", " a"]
    first = encoder.encode(pieces)
    assert encoder.words and encoder.encode(pieces) == first == encoder._full(pieces)
    forget_pieces()
    assert not encoder.words and encoder.encode(pieces) == first


def test_texts_of_an_arrow_array_come_in_groups():
    texts = ["ab", None, "cdef", "g"]
    assert list(chunks(pa.array(texts), 3)) == list(chunks(texts, 3)) == [["ab", None], ["cdef"], ["g"]]
