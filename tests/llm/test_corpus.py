"""Operators that compare documents with each other, against brute force over small tables."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermend.execution import shared_folder
from ordermend.llm import decontamination, exact_dedup, language_model, near_dedup, sharding, warc

WORDS = [a + b for a in ("lo", "ma", "ti", "ren", "sa", "ku") for b in ("n", "ve", "ra", "st", "mi", "do")]


def texts():
    """Made-up documents: copies, near copies, a passage that many share, odd ones."""
    draw = random.Random(11)
    passage = " ".join(draw.choices(WORDS, k=30))
    out = [None, "", " \n", "one", "One", "two words"]
    for _ in range(25):
        out.append(" ".join(draw.choices(WORDS, k=60)) + " " + passage)
    for base in out[6:11]:
        out += [base, base + " ", base.upper()]
        for _ in range(12):
            words = base.split()
            for _ in range(draw.randrange(1, 5)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            out.append(" ".join(words))
    return out


TEXTS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, value long, digest string")


def squeezed(text):
    return "".join((text or "").split())


def test_exact_copies(docs):
    index = exact_dedup.new_index(docs)
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs, index).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[squeezed(t)].append(i)
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in members:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(members), i == keep)
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert index.table().count() == len(groups)
    # A later batch meets the index: known texts go, new ones are appended once.
    later = docs.limit(0).unionByName(docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text", "value", "digest").limit(5))
    later = later.union(docs.selectExpr("5000L", "'quite new'", "1L", "''").limit(1))
    assert [r["doc_id"] for r in exact_dedup.deduplicate(later, index).where("kept").collect()] == [5000]
    assert index.table().count() == len(groups) + 1
    assert exact_dedup.deduplicate(docs.limit(0), index).count() == 0


def shingles_and_groups(texts):
    """Each text's four-word shingles, and the first text of its group of near copies."""
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return sets, [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("list_rows", [50, 4])
def test_near_copies(docs, monkeypatch, list_rows):
    monkeypatch.setattr(near_dedup, "LIST_ROWS", list_rows)
    sets, groups = shingles_and_groups(TEXTS)
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, width=4).collect()}
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(groups))


def test_near_copies_of_near_copies(spark, monkeypatch):
    """A large group whose members mostly resemble only a few others, compared in several blocks."""
    monkeypatch.setattr(near_dedup, "LIST_ROWS", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 100)
    draw = random.Random(5)
    versions = [draw.choices(WORDS, k=120)]
    for _ in range(400):
        words = list(draw.choice(versions))
        for at in draw.sample(range(len(words)), draw.choice([2, 2, 2, 6])):
            words[at] = draw.choice(WORDS)
        versions.append(words)
    texts = [" ".join(words) for words in versions]
    _, groups = shingles_and_groups(texts)
    assert 1 < len(set(groups)) < len(texts) / 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(rows, width=4).collect()}
    assert got == dict(enumerate(groups))


def test_word_frequencies_and_context_tree(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.02)  # so that rare words take their own way
    learns = F.col("doc_id") % 3 != 0
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, learns).collect()}
    counts = Counter()
    for i, t in enumerate(TEXTS):
        if i % 3:
            counts.update([*(t or "").lower().split(), ""])
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(TEXTS):
        tokens = [*(t or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
    held = [i for i in range(30) if i % 3 == 0 and TEXTS[i]]
    # Far fewer bits than eight a byte on texts that it hasn't seen.
    assert -sum(got[i]["score"] for i in held) / math.log10(2) < 4 * sum(len(TEXTS[i]) for i in held)


def test_shards(docs):
    got = sharding.assign_shards(docs, 16).collect()
    by_shard = defaultdict(list)
    for r in got:
        text = (TEXTS[r["doc_id"]] or "").encode()
        assert r["size"] == len(text) + 1
        assert r["grown_shard"] in (r["shard"], 16)
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values()) and len(got) == len(TEXTS)


def test_shards_are_even(spark):
    keys = spark.range(40_000)
    counts = [r["count"] for r in keys.groupBy(sharding.jump_shard(F.col("id"), 16)).count().collect()]
    assert len(counts) == 16 and max(counts) < 1.1 * 2500 and min(counts) > 0.9 * 2500
    moved = keys.where(sharding.jump_shard(F.col("id"), 16) != sharding.jump_shard(F.col("id"), 17)).count()
    assert 0.8 * 40_000 / 17 < moved < 1.2 * 40_000 / 17


def test_archives_with_record_marks_inside_payloads(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabcde\r\n\r\n"
    html = [None, "", "small", "small", "é" * 80, "é" * 80, fake * 3, "x" * 200 + fake, "WARC/1.1\r\n" * 20]
    html += [fake.replace("24", size) for size in ("9" * 20, "", "-1", "many", "²", "0" * 30)]
    html += [fake.replace("OK\r\n", f"OK\r\nContent-Length: {size}\r\n").replace("response", kind) for size in ("x", "9" * 40) for kind in ("response", "revisit")]
    pages = spark.createDataFrame([(i, "http://a.example/\r\nx", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    folder = shared_folder(spark)
    warc.write_archives(pages.coalesce(2), folder)
    got = {int(r["page_id"]): r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", "4") if i == 5 else ("response", None))
    empty = shared_folder(spark)
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_benchmark_passages(spark, docs):
    draw = random.Random(2)
    item = draw.choices(WORDS, k=30)
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    around = " ".join(draw.choices(WORDS, k=40))
    rows = [(900, f"{around} {' '.join(item).upper()} {around}"), (901, f"{around} {', '.join(changed)}. {around}"),
            (902, " ".join(item[:12]) + " " + around), (903, None)]
    held = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in decontamination.find_passages(held, bench).collect()}
    assert found == {(900, 1): 30, (901, 1): 26}
    assert decontamination.find_passages(held.limit(0), bench).count() == 0


def test_part_of_a_benchmark_passage(spark):
    item = [f"w{i}" for i in range(59)]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(["before", *item[10:50], "after"])), (2, " ".join(changed[:24])), (3, " ".join(item[:15])),
            (4, " ".join([*item[:10], "between", *item[30:40]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r["doc_id"]: (r["matched_words"], r["item_words"]) for r in decontamination.find_passages(docs, bench).collect()}
    assert found == {1: (40, 59), 2: (20, 59)}


def test_windows_are_hashed_in_compiled_code(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f"), (3, None)], "_id long, text string")
    windows = decontamination.windows(docs.select("_id", decontamination.words(F.col("text")).alias("_words")), decontamination.MASKS)
    steps = [line for line in windows._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate" in line]
    assert steps and all("*(" in line.split("Generate")[0] for line in steps)
    assert sorted((r["_id"], r["place"]) for r in windows.collect()) == [(1, 0), (1, 0), (1, 1), (1, 1)]
