import random

import pytest

from areastats.llm import jobs, toxicity

FILLER = "the a of to river stone house light over under many few green table".split()
# Made-up insults.
INSULTS = ["blorko", "snivelt", "grumpel"]


def text(chance, words, extra=()):
    found = chance.choices(words, k=chance.choice([20, 60, 150])) + list(extra)
    chance.shuffle(found)
    return " ".join(found)


@pytest.fixture(scope="module")
def model(spark):
    chance = random.Random(5)
    rows = [(text(chance, FILLER, chance.choices(INSULTS, k=4)), 1) for _ in range(60)]
    rows += [(text(chance, FILLER) + " snivelt soup" * (chance.random() < 0.2), 0) for _ in range(200)]
    rows += [(None, 0), ("", 0), ("no label", None), (None, 1)]
    return toxicity.learn(spark.createDataFrame(rows, "text string, label int"), "text", "label")


def test_toxic_words_are_learned_and_others_are_not(model):
    assert {"biorko", "sniveit", "grumpei"} <= set(model.weights)
    assert not set(FILLER) & set(model.weights)
    assert model.chance("the river is over the stone") < 0.2
    assert model.chance("you blorko grumpel the river is over the stone") > 0.7


def test_disguised_spellings_count(model):
    plain = model.chance("you blorko grumpel " + "river " * 30)
    for disguised in ("BL0RKO grumpe1", "blоrkо grυmpel", "ｂｌｏｒｋｏ, GRUMPEL!"):
        assert model.chance(f"you {disguised} " + "river " * 30) == pytest.approx(plain)


def test_harmless_phrases_are_spared(model):
    assert model.density(toxicity.fold("hot snivelt soup")) == 0
    assert model.density(toxicity.fold("soup you snivelt")) > 0
    assert model.density(toxicity.fold("snivelt snivelt soup")) == model.density(toxicity.fold("snivelt"))


def test_long_texts_need_more(model):
    assert model.chance("blorko " + "river " * 5000) < model.chance("blorko " + "river " * 100)


def test_odd_texts_get_the_chance_of_texts_without_toxic_words(spark, model):
    rows = spark.createDataFrame([(None,), ("",), ("...",), ("中文",), ("river",)], "text string")
    scores = [r[0] for r in rows.select(model.score(rows["text"])).collect()]
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.2


def test_without_toxic_texts_nothing_is_toxic(spark):
    for rows in ([], [("blorko", None)], [("blorko", 0)] * 5):
        learned = toxicity.learn(spark.createDataFrame(rows, "text string, label int"), "text", "label")
        assert not learned.weights and learned.chance("blorko") <= 0.5


def test_accuracy_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    found = jobs.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out").join(labels, "doc_id").filter("toxic IS NOT NULL").collect()
    hits = sum(r.toxic and r.predicted for r in found)
    assert hits >= 0.9 * sum(r.toxic for r in found)
    assert hits >= 0.95 * sum(r.predicted for r in found)
