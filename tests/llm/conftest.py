import random

import pytest

ODD_TEXTS = [None, "", " ", "\n", "\n\n", "one", "one two", "Ünï çödé 漢字 🎉", "a\x00b", "x" * 3000, "  lead and trail \t\n  LEAD AND TRAIL"]


@pytest.fixture(scope="session")
def texts():
    """Documents made up for the tests: odd ones, copies, near copies and shared lines."""
    rnd = random.Random(7)
    words = ["".join(rnd.choice("abcdeéiorst") for _ in range(rnd.randint(1, 8))) for _ in range(400)]
    shared = [" ".join(rnd.choices(words, k=rnd.randint(4, 12))) for _ in range(12)]
    out = list(ODD_TEXTS)
    for _ in range(150):
        lines = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(rnd.randint(1, 6))]
        lines += rnd.choices(shared, k=rnd.randint(0, 3))
        rnd.shuffle(lines)
        out.append("\n".join(lines))
    for k in range(60):  # copies, some with one more word
        text = out[rnd.randrange(len(ODD_TEXTS), len(out))]
        out.append(text if k % 2 else text + " " + rnd.choice(words))
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(n * 3 + 1, t, n) for n, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, id long").repartition(5)
