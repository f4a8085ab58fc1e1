"""The corpus pipeline over a small folder of made-up documents, odd rows among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghié") for _ in range(draw.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    # Every second labelled document holds a made-up insult.
    texts = [prose(40) + (" zorgblat zorgblatter " if n % 2 else " ") + prose(20) for n in range(200)]
    passage = prose(60)
    extra = [None, "", " ", texts[0], texts[0], passage + " " + prose(80), prose(70) + " " + passage, "x" * 30_000]
    rows = [(n, t, "en", None if n % 3 else "made", len(t or ""), "clash") for n, t in enumerate(texts + extra)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, class string").write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame([(n, n % 2) for n in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_it_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id: r for r in docs.collect()}
        docs = stage(spark, docs, folder).cache()
        after = docs.collect()
        seen[name] = len(after)
        assert {r.doc_id for r in after} <= set(before)
        if name == "packing":
            assert {r.doc_id for r in after} == set(before)
            continue
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "class"]
        if name == "toxicity":
            toxic = sum("zorgblat" in (r.text or "") for r in after)
            assert toxic <= 10 and len(after) - toxic >= 0.9 * (len(before) - 100)
        if name == "near duplicates":
            assert 203 not in {r.doc_id for r in after} and 204 not in {r.doc_id for r in after}
            assert all(r.text == before[r.doc_id].text for r in after)
        if name == "repeated passages":
            assert {r.doc_id for r in after} == set(before)
            assert all(r.n_chars == len(r.text) for r in after if r.text is not None)
            assert len({r.doc_id: r for r in after}[206].text) < len(before[206].text) - 50
    assert set(seen) == {name for name, _ in corpus_pipeline.STAGES}


def test_the_run_returns_the_last_stage_and_takes_an_empty_table(spark, folder, tmp_path):
    found = corpus_pipeline.run(spark, folder)
    assert found.agg(F.max("length")).first()[0] <= 4096
    empty = str(tmp_path)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
