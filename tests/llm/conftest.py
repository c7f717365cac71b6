import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose in many sizes, copies, near copies and odd ones."""
    chance = random.Random(7)
    words = ["".join(chance.choices("abcdefghij\u00e9\u4e2d", k=chance.randint(1, 8))) for _ in range(400)]
    found = [" ".join(chance.choices(words, k=chance.choice([1, 3, 5, 8, 60, 200]))) for _ in range(120)]
    found += chance.choices(found, k=30)
    for text in chance.choices(found, k=60):
        parts = text.split(" ")
        parts[chance.randrange(len(parts))] = chance.choice(["new", "Words", "x\ty"])
        found.append(chance.choice([" ", "\n", "  "]).join(parts))
    hub = chance.choices(words, k=150)
    found += [" ".join(hub[:k] + ["other", str(k)] + hub[k:]) for k in range(0, 150, 3)]
    return [*found, None, None, "", " \n\t", "a", "a", "A", "one two", "One  Two", "\u00a0 \u2003", "it's 12 o'clock\r\n\r\n  now!!",
            "emoji \U0001f469\u200d\U0001f680 end<|endoftext|>x <|endoftext|", "\x00\x1f odd \ufffd", "ab " * 3000, "z" * 5000]
