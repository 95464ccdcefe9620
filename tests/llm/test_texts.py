"""Operators that look at one text at a time, against plain Python and the tokenizer library."""

import math
import os
import random

import pytest
from tokenizers import Tokenizer

from ordermend.llm import bpe, private_data, quality, queries, secrets
from plain_python import PRIVATE_FORMS, SECRET_FORMS, sha256, spans

# All credentials and personal data here are made up for the tests.
TEXTS = [
    None, "", " \t\n", "plain words only",
    'token = "27660c51feb63980dfaee7464f96210544c03fc3" API_KEY: abcdef secret=short',
    "AKIA" + "A1B2" * 5 + " and AKIASHORT, 😀 password: 'hunter22'",
    "a@b.example.c_d@e.example f@g 1.2.3.4.5.6.7.8 300.1.1.1 010.0.0.255",
    "card 4111 1111 1111 1111, 4111111111111112, +1 (168) 555-5254 and +12 or +1-2",
    "9" * 50_000 + " " + "a." * 50_000 + "@", "1 " * 20_000, "İI ΑΣ don't <|endoftext|> x\x1cy é é ٣٤",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, spans string, _row string")


@pytest.mark.parametrize("find, forms", [
    (secrets.scan_secrets, SECRET_FORMS), (private_data.find_private_data, PRIVATE_FORMS)], ids=["secrets", "private"])
def test_known_forms(docs, find, forms):
    got = queries.span_report(find(docs), tuple(forms)).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        known = spans(TEXTS[row["doc_id"]], forms)
        assert row["base_sha256"] == sha256(",".join(known))
        assert set(known) <= set(row["spans"].split(",")) | {""}
    assert find(docs.limit(0)).count() == 0


def test_random_strings_are_found_and_words_are_not():
    draw = random.Random(3)
    alphabet = secrets.UPPER + secrets.LOWER + secrets.DIGITS
    found = sum(bool(secrets.find_secrets("see " + "".join(draw.choices(alphabet, k=48)))) for _ in range(200))
    assert found >= 190
    for text in ("counterrevolutionaries-and-others2024", "g1" * 30, "0123456789abcdefghijABCDEFGHIJ", "one" * 20):
        assert not secrets.find_secrets(text)


def test_short_random_keys_are_found():
    draw = random.Random(8)
    alphabet = secrets.UPPER + secrets.LOWER + secrets.DIGITS
    found = sum(bool(secrets.find_secrets("see " + "".join(draw.choices(alphabet, k=24)) + " there")) for _ in range(500))
    assert found >= 400
    for text in ("MyVeryLongClassName2Factory", "IMG_20240102_123456_edited_2", "session-2024-10-05-backup-final", "getElementsByClassName0and1",
                 "Windows10ProfessionalEdition64", "www/static/v2/images/header1", "AAAA1111bbbb2222CCCC3333dddd"):
        assert not secrets.find_secrets(text), text


def test_a_pattern_needs_other_evidence(spark):
    """Made-up lines in which times outnumber addresses after the same words."""
    rows = [(i, f"last seen at 10.0.0.{i} today") for i in range(10)] + [(20 + i, f"last seen at {i}:30 today") for i in range(14)]
    long = "w" * 60
    rows += [(100 + i, f"{long} to mail{i}@shop.example") for i in range(30)] + [(200, f"{long} \t  \n to member#4711"), (201, f"x{long} to member#4711")]
    found = {r["doc_id"]: len(r["spans"]) for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, n in found.items() if n] == [i for i in found if i < 10 or 100 <= i <= 200]


def test_context_finds_other_identifiers(spark):
    rows = [(i, f"please write to mail{i}@shop.example today") for i in range(30)]
    rows += [(100, "please write to member#4711 today"), (101, "we sold 4711 of them")]
    found = {r["doc_id"]: r["spans"] for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[100]] == [("context", 16, 27)]
    assert found[101] == []


def test_tokens_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_decode(docs, bpe.read_spec(path)).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_all_characters_are_split_like_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordBpe(bpe.read_spec(path))
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(letters), 1 << 16):
        texts = [f"a{c}a" for c in letters[start:start + (1 << 16)]]
        encoded = library.encode_batch(texts, add_special_tokens=False)
        assert [t for t, e in zip(texts, encoded) if e.ids != own.encode(t)] == []


def test_quality_equals_plain_votes(spark):
    """Every latent vector compared by itself, and the nearest ones counted one by one."""
    draw = random.Random(6)
    texts = ["".join(draw.choices("ab cd EF12.", k=draw.randint(0, 300))) for _ in range(90)]
    model = quality.fit(texts[:60], [i % 2 for i in range(60)], dimensions=8, neighbours=5)
    for text, score in zip(texts, model.score(texts)):
        own = model.project(quality.features([text]))[0]
        near = sorted(((float(own @ v), label) for v, label in zip(model.vectors, model.labels)), reverse=True)[:5]
        weights = [math.exp(model.sharpness * (cosine - 1)) for cosine, _ in near]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights), abs=1e-3)


def test_quality_on_held_out_texts(spark):
    draw = random.Random(5)
    words = [a + b for a in ("lo", "ma", "ti", "ren", "sa") for b in ("n", "ve", "ra", "st", "")]
    good = [" ".join(draw.choices(words, k=60)).capitalize() + "." for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in draw.choices(words, k=60)) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)] + [(1000, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, docs.where("doc_id % 2 = 0"), labels).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(1, 240, 2))
    unlabelled = quality.score_quality(docs, docs, labels.limit(0))
    assert {r["score"] for r in unlabelled.collect()} == {0.5}
