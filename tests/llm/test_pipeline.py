"""The stages one after another over documents made for the test."""

import random

import corpus_pipeline


def test_unknown_languages_are_dropped(spark, tmp_dir):
    rng = random.Random(3)
    words = {"en": "the house with over which there were they".split(), "de": "der nicht auch über werden zwischen und ein".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=30)), lang) for k, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, "это предложение написано на другом языке", None), (101, "tämä lause on kirjoitettu toisella kielellä", None), (102, "the house there", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), tmp_dir)
    assert {r.doc_id for r in kept.collect()} == {*range(60), 102}


def test_stages(spark, tmp_dir):
    rng = random.Random(12)
    words = {"en": ["the", "house", "with", "over", "which", "there"], "de": ["der", "nicht", "auch", "über", "werden", "zwischen"]}
    text = lambda lang, n=150: " ".join(f"{rng.choice(words[lang])}" + rng.choice(["", "s", "en", "ly", "th"]) for _ in range(n))
    rows = [(k, "Menu of the site\n" + text(lang), lang, "site", 5) for k, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, rows[4][1], "en", "other", 5), (101, rows[4][1] + " more", "en", "other", 5), (102, "123 456", None, "site", 7), (103, None, "en", None, None)]
    rows += [(None, text("en"), "en", None, 5), rows[6]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert {102, 103}.isdisjoint(seen[0]) and len(seen[0]) == 63
    assert not any("Menu of the site" in seen[1][k] for k in range(60))
    assert 100 not in seen[2] or 101 not in seen[2]
    assert set(range(60)) | {None} <= set(seen[2]) and docs.where("doc_id = 6").count() == 1
    assert seen[3].keys() == seen[2].keys()
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen[3])


def test_rows_without_a_key_of_their_own(spark, tmp_dir):
    rng = random.Random(4)
    text = lambda: " ".join(f"w{rng.randrange(9000)}" for _ in range(80))
    copied, other, unnamed = text(), text(), text()
    rows = [(7, copied), (7, other), (7, other), (3, copied), (None, copied), (None, unnamed), (None, unnamed), (9, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, rest string, `a b` int")
    kept = corpus_pipeline.one_of_each(spark, docs, tmp_dir)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [(3, copied), (7, other), (None, unnamed), (9, None)]))
    cleaned = corpus_pipeline.without_repeats(spark, kept, tmp_dir)
    assert cleaned.columns == docs.columns
    assert {(r.text, r.rest, r["a b"]) for r in cleaned.collect()} == {(t or "", "x", 1) for t in (copied, other, unnamed, None)}
