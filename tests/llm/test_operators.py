"""Each operator against a plain version of itself, on small rows with odd ones among them."""

import itertools
import random
import re
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from headline_analytics.llm.components import connected_components
from headline_analytics.llm.dialogues import rotate_perspectives
from headline_analytics.llm.encoding import TextEncoder
from headline_analytics.llm.mixing import fair_order, mix_sources
from headline_analytics.llm.near_duplicates import near_duplicates, tied
from headline_analytics.llm.near_vectors import near_vectors
from headline_analytics.llm.packing import best_cuts, pack_documents
from headline_analytics.llm.personal_data import find_personal_data, mask_personal_data
from headline_analytics.llm.queries import tokenizer_file
from headline_analytics.llm.repeated_passages import WINDOW, remove_repeated_passages
from headline_analytics.llm.token_planes import from_planes, read_token_planes, to_planes, write_token_planes
from headline_analytics.llm.toxicity import SEED_TERMS, learn_model, score_toxicity
from headline_analytics.llm.vector_search import nearest_by_product

END = 1


@pytest.fixture
def work(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _texts():
    """Made-up texts: copies, near copies, shared passages, odd and very long ones."""
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = some(300), some(80)
    near = base[:100] + ["changed"] + base[101:]
    return [None, "", " \n", "one two", "Éte, it's 12.5.\x1c.\u00a0x!", " ".join(base), " ".join(base), " ".join(near),
            " ".join(some(40) + passage + some(30)), " ".join(some(10) + passage), " ".join(some(9000)), " ".join(passage * 3),
            "the the the " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 3 else "s%d" % (i % 2), 1, "kept", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, searched int")


@pytest.fixture(scope="module")
def encoded():
    plain = Tokenizer.from_str(tokenizer_file())
    return [plain.encode(t or "", add_special_tokens=False).ids + [END] for t in _texts()]


def test_words_and_marks_of_all_scripts_have_the_ids_of_the_tokenizer():
    rng = random.Random(8)
    letters = [chr(c) for c in range(0x41, 0x2FFF) if chr(c).isalpha()]
    coder, plain = TextEncoder(tokenizer_file()), Tokenizer.from_str(tokenizer_file())
    texts = ["ALİ, ali. İ. İ,"] + [" ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) + rng.choice([",", ".", "", "!"])
                                            for _ in range(40)) for _ in range(300)]
    for text in texts:
        assert np.frombuffer(coder.encode(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1001, np.uint64).astype(np.uint32).tobytes()
    assert from_planes(to_planes(ids, 100)) == ids and from_planes(to_planes(b"")) == b""


def test_token_files_hold_every_id_in_order(spark, docs, encoded, work):
    write_token_planes(docs, tokenizer_file(), END, work, chunk_ids=500, block_ids=64)
    start = 0
    for row, ids in zip(read_token_planes(spark, work).orderBy("doc_id").collect(), encoded, strict=True):
        assert row.start == start and np.frombuffer(row.ids, np.uint32).tolist() == ids
        start += len(ids)
    write_token_planes(docs.limit(0), tokenizer_file(), END, f"{work}-empty")
    assert read_token_planes(spark, f"{work}-empty").count() == 0


def test_best_cuts_equal_exhaustive_search():
    rng = random.Random(1)
    for _ in range(200):
        ends = sorted(rng.sample(range(1, 30), 8))
        penalties, size = [rng.randint(0, 5) for _ in ends], max(np.diff([0, *ends]).max(), rng.randint(5, 15))
        cost = {0: 0}
        for e, p in zip(ends, penalties):
            cost[e] = min(cost[s] + size - (e - s) + p for s in cost if e - s <= size)
        cuts = best_cuts(ends, penalties, size)
        paid = sum(size - (b - a) + penalties[ends.index(b)] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == ends[-1] and paid == cost[ends[-1]]


def test_packing_lays_out_every_token_once(docs, encoded):
    pieces = pack_documents(docs.coalesce(1), tokenizer_file(), END, size=128).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, ids in enumerate(encoded):
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), np.uint32).tolist() == ids and own[0].doc_tokens == len(ids)
    lengths = []
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        lengths.append(at)
    padding = sum(128 - n for n in lengths if n & (n - 1))
    assert max(lengths) <= 128 and padding < 0.1 * sum(lengths)


# Made-up addresses and numbers.
PII = ("Write to a.b+c@mail.example.com_d@x.org or 10.0.0.256, 1.2.3.4.5; card 4111 1111 1111 1111, "
       "call +1 (555) 010-9999. é IBAN GB82 WEST 1234 5698 7654 32; amex card 378282246310005 x@y")


def test_personal_data_places_match_plain_patterns(spark):
    rows = [(1, PII), (2, None), (3, ""), (4, "9" * 30_000), (5, "a" * 30_000), (6, "1-" * 9_000 + "2@b.c")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = {k: [(s.start, s.end) for s in found[1].pii_spans if s.kind == k] for k in ("email", "ip", "card", "phone", "iban", "short_card")}
    plain = lambda pattern: [m.span() for m in re.finditer(pattern, PII)]
    assert spans["email"] == plain(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+") and len(spans["email"]) == 2
    assert spans["ip"] == [(PII.index("1.2.3.4"), PII.index("1.2.3.4") + 7)]
    assert [PII[a:b] for k in ("card", "phone", "iban", "short_card") for a, b in spans[k]] == [
        "4111 1111 1111 1111", "+1 (555) 010-9999", "GB82 WEST 1234 5698 7654 32", "378282246310005"]
    assert found[2].pii_spans == found[3].pii_spans == [] and len(found[6].pii_spans) == 1


def test_masking_replaces_spans_only(spark):
    masked = mask_personal_data(spark.createDataFrame([(1, "é a@b.cd, 1.2.3.4!"), (2, None), (3, "x")], "doc_id long, text string"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["é [EMAIL], [IP]!", None, "x"]


@pytest.mark.parametrize("weights", [[50.0, 30.0, 17.0, 2.0, 1.0], [0.61803, 0.31415, 0.0673, 0.00041, 0.00011], [1 / 3, 1e-4, 0.7, 0.7]])
def test_fair_order_stays_within_a_block_of_the_exact_share(weights):
    places = 60_000
    shares = np.array(weights) / sum(weights)
    order = np.array([i for i, _ in itertools.islice(fair_order(weights, [places] * len(weights)), places)])
    for i, share in enumerate(shares):
        assert np.abs(np.cumsum(order == i) - share * np.arange(1, places + 1)).max() < 1


def test_fair_order_runs_every_block_once():
    blocks = [5, 0, 300, 1]
    order = list(fair_order([1.0, 2.0, 1e-9, 3.0], blocks))
    assert sorted(order) == [(i, k) for i, n in enumerate(blocks) for k in range(n)]


def test_mixing_meets_weights_that_are_no_round_share(spark):
    weights = {"a": 0.7003, "b": 0.2993, None: 0.0004}
    docs = spark.range(12_000).selectExpr("id AS doc_id", "CASE WHEN id % 40 = 0 THEN NULL WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS source",
                                          "repeat('x', 9) AS text")
    targets = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = sorted((r.mix_slot, r.source) for r in mix_sources(docs, targets, block_chars=10).select("mix_slot", "source").collect())
    assert [slot for slot, _ in mixed] == list(range(12_000))
    for source, weight in weights.items():
        met = np.cumsum([s == source for _, s in mixed[:10_000]])
        assert np.abs(met - weight * np.arange(1, 10_001)).max() < 1


def test_mixing_keeps_every_row(docs):
    mixed = mix_sources(docs, block_chars=500).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(len(_texts())))
    assert all(r.mix_slot is not None and r.row == "kept" for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0


def test_dialogues_turn_to_every_speaker(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, "cy", "yo"), (1, 3, "cy", "yo"),
            (1, 4, None, "?"), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    out = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == 3 * 6 and {r.perspective for r in out} == {"ann", "bob", "cy"}
    for r in out:
        assert (r.chat_role == "assistant") == (r.speaker == r.perspective) == (r.train_start is not None)
        if r.train_start is not None:
            assert r.rendered[r.train_start:r.train_end] == {"ann": "hi", "bob": "", "cy": "yo"}[r.speaker] + "<|im_end|>"
        else:
            assert r.chat_role == "system" or f"name={r.speaker or 'unknown'}" in r.rendered


def test_toxicity_folds_learns_and_excuses(spark):
    rng = random.Random(2)
    clean = lambda: " ".join("word%d" % rng.randrange(300) for _ in range(40))
    # Made-up labelled texts; the unknown insult appears with many endings.
    rows = [(clean(), 0) for _ in range(300)] + [(clean() + " blorgz%d" % i, 1) for i in range(40)] + [(None, 0), ("", None)]
    model = learn_model(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["you BLORGzen", "what an 1d1ot", "аn idiоt", "the trash can", "good day", "", None]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model)
    assert [r.toxicity >= 0.3 for r in scored.orderBy("doc_id").collect()] == [True, True, True, False, False, False, False]
    assert learn_model(spark.createDataFrame([], "text string, toxic int")).terms == SEED_TERMS


def test_passages_leave_all_but_their_first_document(docs, work):
    texts = _texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for a in range(len(w) - WINDOW + 1):
            first.setdefault(tuple(w[a:a + WINDOW]), i)
    for row in remove_repeated_passages(docs, work).collect():
        w = words[row.doc_id]
        gone = {a + k for a in range(len(w) - WINDOW + 1) if first[tuple(w[a:a + WINDOW])] < row.doc_id for k in range(WINDOW)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_near_duplicates_equal_all_pairs(docs, work):
    def grams(t):
        w = (t or "").split()
        return frozenset(tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))) if w else None
    sets = [grams(t) for t in _texts()]
    for row in near_duplicates(docs, work).collect():
        own = sets[row.doc_id]
        linked = {s for s in sets if own and s and s != own and len(s & own) / len(s | own) >= 0.8}
        least = min([row.doc_id] + [i for i, s in enumerate(sets) if s and (s == own or s in linked)])
        assert (row.n_links, row.class_id) == (len(linked), least)


def test_near_duplicates_at_the_threshold_among_texts_that_share_a_passage(spark, work):
    """Made-up texts of 180 word runs; four changed words leave 160 of 200, a similarity of exactly 0.8."""
    rng = random.Random(11)
    some = lambda n: ["w%d" % rng.randrange(10**6) for _ in range(n)]
    passage, rows = some(70), []
    for i in range(500):
        words = passage + some(114)
        changed = [f"new{k}" if k in (80, 100, 120, 140) else w for k, w in enumerate(words)]
        rows += [(i, " ".join(words)), (999 - i, " ".join(changed))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), work).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(i, min(i, 999 - i), 1) for i in range(1000)]


def test_ties_join_all_rows_that_agree_directly_or_through_others():
    sketches = np.array([[1, 1, 1, 1], [9, 9, 9, 9], [1, 1, 2, 2], [9, 9, 8, 8], [3, 3, 2, 2], [5, 5, 5, 5]], np.uint8)
    assert sorted(tied(sketches, 0.5)) == [(0, 2), (1, 3), (2, 4)]


def test_components_of_a_long_chain(spark, work):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "x long, y long")
    assert {r.id: r.component for r in connected_components(links, work).collect()} == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with a group of near copies, other lengths and unusable ones."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((700, 16)) * rng.uniform(0.5, 2, (700, 1))
    x[100:160] = x[100] + rng.standard_normal((60, 16)) * 0.02
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(x)]
    rows += [(700, 0, None), (701, 0, [0.0] * 16), (702, 0, [float("nan")] * 16), (703, None, x[100].tolist()), (704, 0, [None] * 16)]
    return spark.createDataFrame(rows, "id long, label int, vector array<double>"), rows


def test_near_vectors_equal_all_pairs(vectors, work):
    frame, rows = vectors
    usable = {i: np.array(v) / np.linalg.norm(v) for i, label, v in rows if label is not None and i < 700}
    found = near_vectors(frame, work).collect()
    assert len(found) == len(rows)
    for r in found:
        near = [j for j, v in usable.items() if r.id in usable and j != r.id and (j - r.id) % 2 == 0 and v @ usable[r.id] >= 0.93]
        assert r.n_links == len(near) and r.component_id == min([r.id, *near])


def test_near_vectors_link_tight_groups_with_each_other(spark, work):
    """Each made-up group alone fills the neighbour lists of its members."""
    rng = np.random.default_rng(6)
    x = rng.standard_normal((600, 16))
    first, other = np.eye(16)[:2]
    x[:40] = first + rng.standard_normal((40, 16)) * 0.002
    x[40:80] = 0.95 * first + np.sqrt(1 - 0.95 ** 2) * other + rng.standard_normal((40, 16)) * 0.002
    frame = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "id long, label int, vector array<double>")
    found = {r.id: (r.n_links, r.component_id) for r in near_vectors(frame, work).collect()}
    assert all(found[i] == (79, 0) for i in range(80))


def test_near_vectors_find_rare_links_and_count_copies(spark, work):
    """Made-up vectors: 20 linked pairs among thousands without links, and one vector 3,000 times."""
    rng = np.random.default_rng(7)
    x = rng.standard_normal((12_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((20, 32))
    aside -= (aside * x[:20]).sum(axis=1, keepdims=True) * x[:20]
    x[100:120] = 0.94 * x[:20] + np.sqrt(1 - 0.94 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    x[9000:] = x[100]
    frame = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "id long, label int, vector array<double>")
    found = {r.id: (r.n_links, r.component_id) for r in near_vectors(frame, work).collect()}
    assert found[0] == (3001, 0) and found[100] == found[9000] == found[11_999] == (3001, 0)
    assert sum(found[i] == found[100 + i] == (1, i) for i in range(1, 20)) >= 18
    assert sum(n > 0 for n, _ in found.values()) <= 3002 + 38


def test_vector_search_finds_nine_in_ten(vectors, work):
    frame, rows = vectors
    x = {i: np.array(v) for i, _, v in rows if i < 700 or i == 703}
    found = {}
    for r in nearest_by_product(frame, "id % 20 = 0", 20, work).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
        assert r.score == pytest.approx(x[r.query_id] @ x[r.id], abs=1e-12)
    assert set(found) == {i for i in x if i % 20 == 0}
    hits = [len(set(sorted((j for j in x if j != q), key=lambda j: (-(x[q] @ x[j]), j))[:20]) & set(ids)) for q, ids in found.items()]
    assert sum(hits) >= 0.9 * 20 * len(hits)
