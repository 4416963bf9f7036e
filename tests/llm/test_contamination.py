"""Shared passages against a plain search of every window."""

import random
import re
from hashlib import sha256

import pytest

from replicant.llm import contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(texts, items):
    """Per text: number of words, words inside shared windows, ids of the items."""
    windows = {}
    for name, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(name)
    sizes, results = {len(w) for w in windows}, []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i : i + size]))
                if names:
                    hit |= set(range(i, i + size))
                    found |= names
        results.append((len(words), len(hit), sorted(str(n) for n in found if n is not None)))
    return results


def test_every_shared_passage_is_found(spark):
    rng = random.Random(6)

    def prose(n, vocabulary=40):
        return " ".join(rng.choice(["é", "É", "Go", "go", "no-one", "x7"] + [f"w{i}" for i in range(vocabulary)]) for _ in range(n))
    items = [(i, prose(rng.randrange(10, 40))) for i in range(20)] + [(20, prose(9)), (21, "W1  w2; w3"), (22, None), (23, "..."), (24, "w5"), (25, "a b " * 12), (25, "a a a a a a a b"), (None, prose(15))]
    items.append((99, items[3][1].upper().replace("É", "é")))
    texts = [None, "", "--", "short", "a " * 30 + "b", "a b " * 9, prose(4000)]
    for _ in range(150):
        words = words_of(prose(rng.randrange(60), rng.choice([3, 40])))
        own = words_of(rng.choice(items)[1])
        if own:
            at, start = rng.randrange(len(words) + 1), rng.randrange(len(own))
            words[at:at] = own[start : start + rng.randrange(7, 25)]
        texts.append(",".join(words))
    texts += texts[-30:]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, items string, digest int").repartition(3)
    found = {r.doc_id: r for r in contamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, (n, hit, names) in enumerate(plain(texts, items)):
        own = {at for span in found[i].spans for at in range(span.start, span.stop)}
        assert (found[i].n_words, len(own), found[i]["items"]) == (n, hit, names), texts[i]
    assert len(found) == len(texts)
    nothing = contamination.contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.count() == len(texts) and nothing.filter("size(spans) > 0").count() == 0
    assert contamination.contaminated(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_texts_are_read_once_and_not_shuffled(spark, small, monkeypatch):
    plans, written = [], contamination.written

    def noted(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return written(rows, path)
    monkeypatch.setattr(contamination, "written", noted)
    result = contamination.document_contamination(spark, small)
    reading = [plan for plan in [*plans, result._jdf.queryExecution().executedPlan().toString()] if "/documents.parquet" in plan]
    assert len(reading) == 1 and "SortMergeJoin" not in reading[0] and "BroadcastHashJoin" in reading[0]


def test_null_and_repeated_ids_keep_their_rows(spark):
    # Made up for the test.
    passage = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(None, passage), (None, None), (1, passage), (1, passage), (1, "other"), (2, "")], "doc_id long, text string")
    found = contamination.contaminated(docs, spark.createDataFrame([(5, passage), (5, passage)], "item_id long, text string")).collect()
    whole = [(0, 10)]
    want = [(None, 10, whole, ["5"]), (None, 0, [], []), (1, 10, whole, ["5"]), (1, 10, whole, ["5"]), (1, 1, [], []), (2, 0, [], [])]
    assert sorted(((r.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("size", ["small", "odd"])
def test_given_documents(spark, request, size):
    folder = request.getfixturevalue(size)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = [(i, n, hit, len(names), sha256(",".join(names).encode()).hexdigest(), hit > 0) for (i, _), (n, hit, names) in zip(docs, plain([t for _, t in docs], items), strict=True)]
    got = contamination.document_contamination(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(want) and any(row[-1] for row in want)
