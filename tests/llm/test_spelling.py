"""Spelling variants against a plain comparison of all words."""

import random
import uuid

import pytest

from headline_analytics.llm.spelling import count_words, spelling_variants


@pytest.fixture
def work(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_all_pairs(spark, work):
    rng = random.Random(5)
    words = {"aaaaa": 9, "aaaaaa": 9, "aaaaaaa": 40, "élève": 3, "eleve": 50, "élèves": 3}
    # Few letters, so that many words are near each other and many share all their letters.
    words |= {"".join(rng.choice("abcdé") for _ in range(rng.randint(5, 8))): rng.randint(3, 200) for _ in range(700)}
    near = {a: [b for b in words if _one_edit_apart(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b and words[b] >= 2 * words[a] else None for a, b in best.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: (r.form, r.form_n, r.n_near, r.root) for r in spelling_variants(table, work).collect()}
    assert got == {a: (form[a], words.get(form[a]), len(near[a]), root(a)) for a in words}
    assert any(form[a] and root(a) != form[a] for a in words)


def test_only_ascii_capitals_are_lowered_and_rare_or_short_words_left_out(spark):
    texts = ["Straße straße, STRAßE!", "Éclair Éclair éclair's Éclair", None, "", "tiny tiny tiny", "rare-words rare-words", "x" * 50_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"straße": 3, "Éclair": 3}


def test_no_words_give_no_variants(spark, work):
    assert spelling_variants(spark.createDataFrame([], "word string, n long"), work).count() == 0
