"""The corpus pipeline on odd rows, which are made up for the test, and on a table."""

from __future__ import annotations

import random

import corpus_pipeline

draw = random.Random(6)
SYLLABLES = ["the", "an", "er", "in", "on", "re", "st", "ou"]


def prose(count: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(2, 5))) for _ in range(count))


def stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        yield name, docs


def test_stages_drop_what_they_should_and_nothing_else(spark):
    clean = {i: prose(150) for i in range(40)}
    passage = prose(60)
    long = prose(20_000)
    rows = [*clean.items(), (100, None), (101, ""), (102, "too short"), (103, "again and again " * 50), (104, "1234 5678 " + " ".join(map(str, range(900, 950)))), (105, " ".join(chr(0x4E00 + 37 * i) * 3 for i in range(40)))]
    rows += [(106, clean[3]), (107, clean[3] + " more"), (108, prose(50) + " " + passage + " " + prose(100)), (109, prose(90) + " " + passage), (110, long), (0, clean[0]), (None, prose(80))]
    docs = spark.createDataFrame([(i, t, "en" if i is not None and i < 40 else None) for i, t in rows], "doc_id bigint, text string, lang string")
    docs = docs.selectExpr("*", "1 as n_bytes", "'x' as kept", "length(text) as n_chars").repartition(4)
    found = dict(stages(spark, docs))
    ids = {name: sorted((r["doc_id"] for r in df.select("doc_id").distinct().collect()), key=str) for name, df in found.items()}
    kept = sorted([*range(40), *range(104, 111), None], key=str)
    assert ids["quality"] == kept
    assert ids["language"] == [i for i in kept if i not in (104, 105)]  # no letters; a language never learned
    assert ids["near copies"] == [i for i in kept if i not in (104, 105, 106, 107)]
    assert found["near copies"].where("doc_id = 0").count() == 1
    assert ids["repeated strings"] == ids["near copies"]
    for name in list(found)[:-1]:
        assert found[name].columns == docs.columns, name
    texts = {r["doc_id"]: r for r in found["repeated strings"].collect()}
    assert all(texts[i]["text"] == clean[i] for i in range(40))
    assert passage not in texts[109]["text"] and texts[109]["n_chars"] == len(texts[109]["text"]) and texts[109]["n_bytes"] == 1
    pieces = found["packing"].groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert sorted((r[0] for r in pieces), key=str) == ids["near copies"] and all(r[1] == r[2] for r in pieces)


def test_run_packs_a_table_and_an_empty_one(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").where("offset + length > 2048").count() == 0
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    assert [df.count() for _, df in stages(spark, docs)] == [0] * 5
