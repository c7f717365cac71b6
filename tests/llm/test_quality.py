import base64
import random

from pyspark.sql import functions as F

from areastats.llm import quality
from tests.llm import brute


def judged(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return [r.v for r in rows.select("id", quality.judge(F.col("text")).alias("v")).orderBy("id").collect()]


def test_measures_equal_brute_force(spark, texts):
    made = texts + ["a b c a b c a b c", "x y z\nx y z\n\n x y z\n", "# a* $b\n|\n|", "w\x1cv \x85 u\x0bt", "a a a a"]
    for text, found in zip(made, judged(spark, made)):
        assert tuple(found)[:6] == brute.measures(text), text
        assert not (found.kept and found.base_failed)


def test_repetitive_and_random_text_goes_and_prose_stays(spark):
    # Made-up prose: a growing vocabulary with a few very common words, as in real texts.
    chance = random.Random(3)
    common = "the of and to in a is that for it as was with be by on not he his but at are this have from".split()
    rare = ["".join(chance.choices("eeeetttaaaooiinnsshhrrddllcumwfgypbvk", k=chance.randint(3, 9))) for _ in range(1500)]
    prose = [" ".join(chance.choice(common) if chance.random() < 0.5 else chance.choice(rare) for _ in range(n)) for n in (80, 300, 1500)]
    noise = base64.b64encode(chance.randbytes(6000)).decode()
    noise = " ".join(noise[k:k + 9] for k in range(0, len(noise), 9))
    echo = "\n".join(f"Click here {k} to read more of this page and accept the terms" for k in range(300))
    mixed = prose[2] + " " + noise[:5000] + " " + prose[2][::-1]
    assert [v.kept for v in judged(spark, [*prose, noise, echo, mixed])] == [True, True, True, False, False, False]


def made_up_prose(words, seed=5):
    """Prose with a growing vocabulary and a few very common words, as in real texts."""
    chance = random.Random(seed)
    common = "the of and to in a is that for it as was with be by on not he his but at are this have from".split()
    rare = ["".join(chance.choices("eeeetttaaaooiinnsshhrrddllcumwfgypbvk", k=chance.randint(3, 9))) for _ in range(max(1500, words // 5))]
    return " ".join(chance.choice(common) if chance.random() < 0.5 else chance.choice(rare) for _ in range(words))


def test_other_alphabets_are_judged_like_latin_ones(spark):
    latin = "abcdefghijklmnopqrstuvwxyz"
    prose = made_up_prose(2500)
    echo = "\n".join(f"click here {k} to read more of this page and accept the terms" for k in range(300))
    for first in "\u0430", "\u03b1", "\u0915", "\u10d0":  # Cyrillic, Greek, Devanagari, Georgian
        letters = str.maketrans(latin, "".join(chr(ord(first) + k) for k in range(26)))
        found = judged(spark, [prose.translate(letters), prose[:3000].translate(letters), echo.translate(letters)])
        assert [v.kept for v in found] == [True, True, False], first


def test_long_prose_may_hold_a_table_or_a_list_but_not_consist_of_them(spark):
    prose = made_up_prose(8000)
    chance = random.Random(9)
    table = "\n".join(f"{year} | {chance.randint(100, 999)} | {chance.randint(10, 99)} | total" for year in range(1750, 2010))
    names = "\n".join(f"{chance.choice(['Ann', 'Ben', 'Carla', 'Dmitri'])} {chance.choice(['Aster', 'Birch', 'Cedar', 'Dogwood', 'Elm'])}"
                      for _ in range(450))
    texts = [f"{prose[:20000]}\n{part}\n{prose[20000:]}" for part in (table, names)]
    assert [v.kept for v in judged(spark, [prose, *texts, f"{prose[:6000]}\n{table}\n{names}"])] == [True, True, True, False]


def test_encoded_end_of_a_long_text_is_found(spark):
    prose = made_up_prose(9000)[:40960]
    noise = base64.b64encode(random.Random(4).randbytes(2700)).decode()  # made up: stands for an attachment
    texts = [prose, prose + noise, prose[:38500] + noise, prose[:4096] + noise]
    assert [v.kept for v in judged(spark, texts)] == [True, False, False, False]


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(quality.judge(F.col("text"))).collect() == []
