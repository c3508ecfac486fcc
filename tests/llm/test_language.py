"""Held-out accuracy on sentences made up from each language's commonest words."""

import random

from retentio.llm import language

WORDS = {
    "en": "the of and to in that was with for this not are which from have they were their one all would there been".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split(),
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas sur plus par avec".split(),
}


def sentences(seed, n):
    rng = random.Random(seed)
    return [(f"{lang}{k}", " ".join(rng.choices(words, k=rng.randint(6, 60))), lang) for lang, words in WORDS.items() for k in range(n)]


def test_held_out_accuracy_and_odd_rows(spark):
    model = language.fit(spark.createDataFrame([*sentences(1, 40), ("a", None, "de"), ("b", "text", None)], "doc_id string, text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    held = sentences(2, 40)
    odd = [("n", None, "en"), ("e", "", "en"), ("s", "123 !? ½", "en"), ("u", "THE MAN WAS THERE WITH THEM", None), (None, "il est dans la maison avec elle", None), ("l", "und der die das " * 90_000, None)]
    got = {r.doc_id: r for r in language.classify(spark.createDataFrame(held + odd, "doc_id string, text string, score string"), model).collect()}
    assert len(got) == len(held) + len(odd)
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.97 * len(held)
    assert [got[k].lang_pred for k in ("n", "e", "s", "u", None, "l")] == ["und"] * 3 + ["en", "fr", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_not_learned_are_unfamiliar(spark):
    model = language.fit(spark.createDataFrame(sentences(1, 40), "doc_id string, text string, lang string"))
    others = [("fi", "tämä lause on kirjoitettu toisella kielellä jota kukaan ei tunne"), ("ru", "это предложение написано на другом языке"), ("ja", "これは別の言語で書かれた文章です")]
    held = [(i, text) for i, text, _ in sentences(2, 40)]
    got = {r.doc_id: r.familiar for r in language.classify(spark.createDataFrame(held + others, "doc_id string, text string"), model).collect()}
    assert {i for i, share in got.items() if share < model.least_familiar} == {"fi", "ru", "ja"}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit(empty)
    assert [r.lang_pred for r in language.classify(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).collect()] == ["und"]
    assert language.classify(empty, model).collect() == []
