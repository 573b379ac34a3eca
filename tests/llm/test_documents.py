from __future__ import annotations

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from txmonitor.llm import exact, language, mixing, pieces, simhash, toxicity, vectors
from txmonitor.llm.queries import PIECE_MODEL

# Made up for the tests: blank, missing, repeated and very long texts.
ODD_TEXTS = ["", None, " ", "a  b\n c\t", "日本語 😀 ￿", "▁a▁▁b", "x" * 20_000, "the same", "the same", "The  same ", "12 345"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "en" if i % 2 else None, "s", "clash") for i, text in enumerate(ODD_TEXTS)]
    rows.append((None, "the same", None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keep_id string")


def test_exact_duplicates_equal_reference_sql(spark, sf001):
    path = os.path.join(sf001, "documents.parquet")
    found = {tuple(row) for row in exact.exact_duplicates(spark.read.parquet(path)).collect()}
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        assert found == set(db.execute(exact.EXACT_DUPLICATES_SQL).fetchall())


def test_exact_duplicates_of_odd_rows(odd_docs):
    found = {row.doc_id: row for row in exact.exact_duplicates(odd_docs).collect()}
    assert (found[7].keep_id, found[7].group_size, found[9].kept, found[None].kept) == (7, 3, True, False)
    assert (found[0].keep_id, found[1].keep_id, found[2].keep_id) == (2, 2, 2)  # the blank one is longest
    assert found[0].text_sha256 == hashlib.sha256(b"").hexdigest()
    kept = exact.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert exact.exact_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [exact.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_document_of_each_text_stays_whatever_the_ids(spark, drop):
    # Made up for the test: ids that are missing, repeated, and shared by different texts.
    rows = [(None, "one text here"), (None, "one text here"), (1, "other words there"), (2, "other words there")]
    rows += [(2, "only this one is unique"), (3, "said twice by a row"), (3, "said twice by a row")]
    kept = drop(spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], "doc_id long, text string, _key int"))
    assert kept.columns == ["doc_id", "text", "_key"]
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == sorted((i or 0, t) for i, t in {rows[0], rows[2], rows[4], rows[5]})


def test_encoding_equals_the_library(spark, sf001, odd_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    library = SentencePieceProcessor(model_file=model)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    texts = sorted((row.doc_id or -1, row.text or "") for row in docs.collect())
    found = sorted((row.doc_id or -1, row.decoded, row.ids) for row in pieces.encode_documents(docs, model).collect())
    expected = [library.encode(text, add_eos=True) for _, text in texts]
    assert sorted(ids for *_, ids in found) == sorted(expected)
    assert sorted(decoded for _, decoded, _ in found) == sorted(map(library.decode, expected))


@pytest.mark.parametrize(
    ("blocks", "weights"),
    [
        ([1000, 33_000, 250_000, 716_000], [1, 33, 250, 716]),
        ([500] * 19 + [9500], [0.5 / 19] * 19 + [0.5]),
        ([7000, 900, 41, 8000, 1], [0.3, 0.31, 0.01, 0.1, 2.0]),  # the sources end one after another
        ([3] * 1200, [1 + n % 7 for n in range(1200)]),
    ],
)
def test_every_source_stays_within_a_block_of_its_weight(blocks, weights):
    plan, total = mixing.FairSchedule(blocks, weights), sum(blocks)
    placed = np.array([*plan.run([0] * len(blocks), 0, total)])
    assert np.bincount(placed).tolist() == blocks
    level = np.sort(np.divide(blocks, weights))  # of the ideal, in which all sources flow at once until they end
    slots = [np.minimum(np.multiply(weights, at), blocks).sum() for at in level]
    level = np.interp(np.arange(1, total + 1), [0, *slots], [0, *level])
    for source, (count, weight) in enumerate(zip(blocks, weights, strict=True)):
        assert np.abs(np.cumsum(placed == source) - np.minimum(weight * level, count)).max() < 1 + 1e-6


def test_mixed_documents_follow_the_weights_over_many_periods(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'big', concat('s', id % 19)) AS source")
    mixed = mixing.mix_sources(docs, {"big": 0.5} | {f"s{n}": 0.5 / 19 for n in range(19)}, block_rows=2, period=50)
    slots = sorted(row.mix_slot for row in mixed.where("source = 'big'").select("mix_slot").distinct().collect())
    assert np.abs(np.arange(1, 9001) - (np.array(slots[:9000]) + 1) / 2).max() < 1 + 1e-6


def test_mixing_keeps_every_document(spark, odd_docs):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 7 * (id % 2)) AS source", "id AS mix_slot")
    mixed = mixing.mix_sources(docs, {"s0": 3.0}, block_rows=4, period=50).collect()
    assert sorted(row.doc_id for row in mixed) == [*range(3000)]
    assert len({row.mix_position for row in mixed}) == 3000
    again = mixing.in_mixed_order(odd_docs)
    assert again.columns == [*odd_docs.columns, "mix_position"] and again.count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_token_ids_keep_the_mixed_order_across_files(spark, tmp_path):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "concat('text ', id) AS text")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    order = [row.doc_id for row in mixed.collect()]
    place = mixed.selectExpr("*", "mix_position >= 1000 AS late")
    for name, late in (("a", True), ("b", False)):  # the file that is read first holds the end of the corpus
        place.where(f"late = {late}").drop("late").coalesce(1).write.mode("append").parquet(str(tmp_path / "mixed" / f"part={name}"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    assert [row.doc_id for row in encoded] == order
    assert [row.mix_position for row in encoded] == sorted(row.mix_position for row in encoded)


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "12 345"), (3, None), (4, "слова")], "doc_id long, text string")
    for lang in ("CAST(NULL AS string)", "'und'"):
        kept = language.drop_without_language(docs.selectExpr("*", f"{lang} AS lang"))
        assert sorted(row.doc_id for row in kept.collect()) == [1, 4]


def test_languages_of_held_out_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    truth = {row.doc_id: row.lang for row in docs.select("doc_id", "lang").collect()}
    held = [row for row in language.identify_languages(docs).collect() if row.held_out]
    assert {row.doc_id for row in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in held]) > 0.95
    odd = {row.doc_id: row.lang_pred for row in language.identify_languages(odd_docs).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {0, 1, 2, 10}
    assert sorted(row.doc_id or -1 for row in language.drop_without_language(odd_docs).collect()) == [-1, 3, 4, 5, 6, 7, 8, 9]
    assert language.identify_languages(odd_docs.limit(0)).count() == 0


def test_forward_backward_equals_a_sum_over_all_paths():
    gain, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.2, -0.4], [0.1, 0.9]])
    weight, toxic = 0.0, np.zeros(4)
    for path in np.ndindex(2, 2, 2, 2):
        path = np.array(path)
        own = np.exp((gain * path).sum() + moves[path[:-1], path[1:]].sum())
        weight, toxic = weight + own, toxic + own * path
    found, expected_moves = toxicity.forward_backward(np.tile(gain, 2), np.array([4, 4]), moves)
    assert np.allclose(found, np.tile(toxic / weight, 2)) and expected_moves.sum() == pytest.approx(6)


def test_a_toxic_passage_counts_the_same_anywhere_in_a_text():
    # Made up for the test: "bad" speaks for the toxic state, and "weak" only beside it.
    model = toxicity.ToxicityModel({"bad": 9.0, "weak": 3.5}, -4.0, np.array([[1.0, -2.0], [-2.0, 2.0]]))
    found = []
    for before in range(50, 70):
        chances, lengths = model.marginals(["", "plain " * before + "bad weak weak bad" + " plain" * (150 - before)])
        assert lengths.tolist() == [0, 154]
        found.append(chances[before : before + 4])
    assert np.allclose(found, found[0])


def test_toxic_words_of_held_out_documents(spark, odd_docs):
    # Made up for the test: every seventh text has an insult, which the labels mark.
    text = lambda i: f"some plain words number {i} " * 5 + ("you idiot there " if i % 7 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(600)], "doc_id long, toxic int")
    for row in toxicity.score_toxicity(docs, labels).collect():
        assert row.predicted == (row.doc_id % 7 == 0)
        assert [text(row.doc_id)[span.start : span.end] for span in row.spans][:1] in ([], ["idiot"], ["you idiot there"])
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).count() == odd_docs.count()


def test_near_vectors_equal_a_search_of_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((60, 16))
    near = base[:20].repeat(4, axis=0) + 0.03 * draw.standard_normal((80, 16))
    values = np.concatenate([base, near, base[:5], 7 * base[5:8]])
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(values)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None], 1), (903, [float("nan")] * 16, 1), (904, base[0].tolist(), None)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    same = np.arange(len(values)) % 2
    links = (unit @ unit.T >= 0.98) & (same[:, None] == same) & ~np.eye(len(values), dtype=bool)
    assert sum(found[i].n_links for i in range(len(values))) >= 0.97 * links.sum()
    assert all(found[i].n_links <= links[i].sum() for i in range(len(values)))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 905))


def test_sample_of_a_language_is_its_lowest_hashes(spark):
    ids = spark.range(9000, numPartitions=7).selectExpr("id AS doc_id", "if(id % 30 = 0, 'fr', 'de') AS lang")
    hashes = {row.doc_id: (row.lang, row.hash) for row in ids.selectExpr("*", "xxhash64(doc_id) AS hash").collect()}
    found = {row.doc_id for row in language.lowest_hashes(ids, 400).collect()}
    wanted = [sorted((h, i) for i, (lang, h) in hashes.items() if lang == one)[:400] for one in ("de", "fr")]
    assert found == {i for rows in wanted for _, i in rows}
