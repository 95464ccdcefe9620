"""The context tree against a recursive one in plain Python that holds every context."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermend.llm import language_model
from ordermend.llm.language_model import DEPTH

# Made-up texts: repeated ones, an empty one, one of a single letter run, and a long one.
DRAW = random.Random(3)
TEXTS = ["the cat sat on the mat", "The cat sat on the mat", None, "", "aaaaaaaaaaaa", "été à la mer", "the dog sat", "\x00\x01 zebra",
         " ".join(DRAW.choices(["river", "stone", "the", "on", "sat", "cloud"], k=3000)), "qq xx the cat"]


def predicted(text):
    """Each byte of a text, and the zero byte after it, with the bytes before it."""
    data = bytes(DEPTH) + (text or "").lower().encode() + b"\0"
    return [(data[i - DEPTH:i], data[i]) for i in range(DEPTH, len(data))]


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainTree:
    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, byte in predicted(text):
                bits = f"{byte:08b}"
                for i, bit in enumerate(bits):
                    for d in range(DEPTH + 1):
                        self.counts[context[DEPTH - d:], bits[:i]][int(bit)] += 1
                        if d:
                            self.longer[context[DEPTH - d + 1:], bits[:i]].add(context[DEPTH - d:])
        self.whole, self.stops = {}, {}

    def weigh(self, context, prefix):
        if (context, prefix) not in self.whole:
            own = log_kt(*self.counts[context, prefix])
            if len(context) == DEPTH:
                self.whole[context, prefix], self.stops[context, prefix] = own, 1.0
            else:
                split = sum(self.weigh(c, prefix) for c in self.longer[context, prefix])
                high = max(own, split)
                both = high + math.log(math.exp(own - high) + math.exp(split - high))
                self.whole[context, prefix], self.stops[context, prefix] = both - math.log(2), math.exp(own - both)
        return self.whole[context, prefix]

    def score(self, text):
        total = 0.0
        for context, byte in predicted(text):
            bits = f"{byte:08b}"
            for i, bit in enumerate(bits):
                one, left, last = 0.0, 1.0, 0.5
                for d in range(DEPTH + 1):
                    node = context[DEPTH - d:], bits[:i]
                    if node not in self.counts:
                        break
                    self.weigh(*node)
                    last = (self.counts[node][1] + 0.5) / (sum(self.counts[node]) + 1)
                    one, left = one + left * self.stops[node] * last, left * (1 - self.stops[node])
                one += left * last
                total += math.log10(one if bit == "1" else 1 - one)
        return total


@pytest.mark.parametrize("share, rows", [(language_model.FREQUENT_SHARE, language_model.TREE_ROWS), (0.01, 50)])
def test_scores_equal_a_plain_context_tree(spark, monkeypatch, share, rows):
    """Also when most words and sequences are joined, and subtrees are weighed a few at a time."""
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
    monkeypatch.setattr(language_model, "TREE_ROWS", rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, key string, n int")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    learned = [t for i, t in enumerate(TEXTS) if i % 4 != 1]
    tree = PlainTree(learned)
    words = Counter(w for t in learned for w in [*(t or "").lower().split(" "), None] if w != "")
    total = sum(words.values())
    for i, text in enumerate(TEXTS):
        assert math.isclose(got[i]["score"], tree.score(text), rel_tol=1e-6), i
        tokens = [w for w in [*(text or "").lower().split(" "), None] if w != ""]
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in tokens)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(w in words for w in tokens), total)


def test_every_sequence_of_a_larger_corpus_is_learned(spark):
    docs = spark.range(400).select(F.lit(True).alias("_learns"), F.sha2(F.col("id").cast("string"), 256).alias("_text"), "id")
    few, many = (language_model.count_corpus(docs.where(F.col("id") < size)).where("not is_word") for size in (100, 400))
    assert language_model.sequence_probabilities(many).count() == many.count() > 3.5 * few.count()


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab"), (2, None)], "doc_id long, text string")
    got = language_model.score_texts(docs, F.lit(False)).collect()
    assert sorted(round(r["score"] / math.log10(1 / 256), 6) for r in got) == [1, 3, 3]
    assert {(r["n_known"], r["train_tokens"]) for r in got} == {(0, 0)}
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
