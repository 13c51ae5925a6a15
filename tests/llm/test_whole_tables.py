"""The corpus jobs as they run on a folder of tables: columns, learning and held-out documents, and the
whole pipeline, on made-up documents with nulls, empty texts and repeated rows."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from logyard.llm import fingerprints, language, licences, mixing, quality_classifier, quality_rules, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = {"en": "the thing was there and they went home with some of it".split(), "fr": "où est la voilà être dans une forêt très belle".split()}


def made_up_rows():
    random = np.random.default_rng(23)
    rows, labels = [], []
    for i in range(900):
        lang = "en" if i % 3 else "fr"
        words = random.choice(WORDS[lang], int(random.integers(30, 90))).tolist()
        words = [f"{w}{random.integers(40)}" if j % 2 else w for j, w in enumerate(words)]
        poor, toxic = i % 10 == 0, i % 7 == 0
        if poor:
            words = [w + "%%%" for w in words]
        if toxic:
            words[5] = "grombled" if i % 2 else "gr0mbled"  # a made-up insult, every other time disguised
        rows.append((i, " ".join(words), lang, f"s{i % 4}", 0, 0.5))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(900, None, "en", None, None, None), (901, "", None, "s1", 0, None), (902, " \n", "fr", "s1", 3, None), (903, "short", None, None, 5, None)]
    rows += [(904 + i, rows[1][1] + end, "en", "s2", 0, None) for i, end in enumerate(["", " more", " ends"])]
    return rows + rows[20:23], labels


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows, labels = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def crc(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_toxicity_of_held_out_documents(spark, tables):
    found = toxicity.run_toxicity(spark, tables).collect()
    assert len(found) == len(made_up_rows()[0]) and all(r["held_out"] == (crc(r["doc_id"], 3) == 1) for r in found)
    assert all(r["predicted"] == (r["doc_id"] % 7 == 0) for r in found if r["doc_id"] < 900)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)


def test_quality_of_held_out_documents(spark, tables):
    found = quality_classifier.run_quality_classifier(spark, tables).collect()
    assert all(r["held_out"] == (crc(r["doc_id"], 5) == 0) for r in found)
    assert all(r["predicted"] == (r["doc_id"] % 10 != 0) for r in found if r["doc_id"] < 900)


def test_no_held_out_label_is_learned_from(spark, tables, tmp_path):
    """Turning the labels of held-out documents around changes no score."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    turned = labels.selectExpr("doc_id", "if(crc32(cast(string(doc_id) as binary)) % 5 = 0, 1 - quality, quality) as quality", "if(crc32(cast(string(doc_id) as binary)) % 3 = 1, 1 - toxic, toxic) as toxic")
    turned.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{tables}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    for run in (toxicity.run_toxicity, quality_classifier.run_quality_classifier):
        scores = [sorted((r["doc_id"], r["score"]) for r in run(spark, str(folder)).collect()) for folder in (tables, tmp_path)]
        assert scores[0] == scores[1]


def test_languages_of_held_out_documents(spark, tables):
    found = language.run_language(spark, tables).collect()
    assert all(r["held_out"] == (crc(r["doc_id"], 4) == 2) for r in found)
    assert all(r["lang_pred"] == ("en" if r["doc_id"] % 3 else "fr") for r in found if r["doc_id"] < 900)
    assert {r["lang_pred"] for r in found if 900 <= r["doc_id"] < 903} == {"und"}


def test_rules_spare_good_documents(spark, tables):
    found = quality_rules.run_quality_rules(spark, tables)
    assert found.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert {r["doc_id"] for r in found.where("not kept and doc_id < 900").collect()} == set(range(0, 900, 10))
    assert found.where("doc_id between 900 and 903 and base_failed and not kept").count() == 4


def test_every_document_gets_fingerprints_sizes_and_notices(spark, tables):
    rows, _ = made_up_rows()
    prints = fingerprints.run_fingerprints(spark, tables).collect()
    assert sorted(r["doc_id"] for r in prints) == sorted(r[0] for r in rows)
    sizes = mixing.run_source_mix(spark, tables).collect()
    assert sorted((r["doc_id"], r["size"]) for r in sizes) == sorted((r[0], len((r[1] or "").split())) for r in rows)
    assert licences.run_licences(spark, tables).columns


def test_the_pipeline_keeps_clean_documents(spark, tables, tmp_path):
    placed = corpus_pipeline.run(spark, tables)
    kept = {r[0] for r in placed.select("doc_id").distinct().collect()}
    assert not kept & {900, 901, 902, 903, 904, 905, 906}  # without enough words, or copies of document 1
    assert not kept & set(range(0, 900, 10))
    clean = {i for i in range(900) if i % 10}
    # The mix takes one and a half times all words, so hardly any document is left out.
    assert len(kept) > 0.8 * len(clean)
    ends = placed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in ends) <= 4096
    for table in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
