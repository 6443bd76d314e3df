"""Removal of earlier passages against a brute-force version on made-up texts."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import pytest

from shoplake.llm import passages
from shoplake.llm.tables import SHUFFLE_CLEANUP, written


def made_up_texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéß.", k=rng.randint(1, 6))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    notice, form = text(45), text(120)
    changed = form.split()
    changed[60] = "changed"
    texts = [None, "", " \n ", "one", text(19), text(20), form, form, form.upper(), " ".join(changed),
             form.replace(" ", " \t\n"), "ha " * 300, "ho hi " * 90, text(30_000), text(5) + " " + text(30) * 3]
    texts += [f"{text(rng.randint(0, 25))} {notice} {text(rng.randint(0, 25))}" for _ in range(60)]
    # Parts of the notice that are long enough only together with what follows.
    texts += [f"{text(9)} {' '.join(notice.split()[a:a + 19 + a % 3])} {text(9)}" for a in range(12)]
    return texts + [text(rng.randint(1, 60)) for _ in range(30)]


def removed(rows, words):
    """Spans and digest of each row, with the first place of every window looked up."""
    first, rows = {}, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    split = [(i, (t or "").encode().split()) for i, t in rows]
    result = []
    for i, own in split:
        gone = set()
        for at in range(len(own) - words + 1):
            window = tuple(own[at:at + words])
            if window in first:
                gone.update(range(at, at + words))
            first.setdefault(window, (i, at))
        kept = b" ".join(w for at, w in enumerate(own) if at not in gone)
        result.append((i, len(own), len(gone), hashlib.sha256(kept).hexdigest()))
    return Counter(result)


def found(docs, **options):
    return Counter((r["id"], r["n_words"], sum(s["to"] - s["from"] for s in r["spans"]), r["kept_sha256"])
                   for r in passages.remove_passages(docs, **options).collect())


@pytest.mark.parametrize("words", [20, 12])
def test_earlier_passages_go(spark, words):
    texts = made_up_texts()
    ids = random.Random(3).sample(range(1000), len(texts))
    rows = list(zip(ids, texts)) + [(None, texts[6] + " and more")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, start int, block string")
    assert found(docs.repartition(5), words=words) == removed(rows, words)


def test_spans_and_kept_words(spark):
    form = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(form)), (2, "new " + " ".join(form[:20]) + "  end"), (3, "nothing shared")]
    got = {r["id"]: r for r in passages.remove_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[2]["spans"]] == [(1, 21)] and bytes(got[2]["kept"]) == b"new end"
    assert got[1]["spans"] == [] and got[1]["kept"] is None and got[3]["kept"] is None


def test_repeated_rows_get_one_result(spark):
    form = " ".join(f"w{i}" for i in range(50))
    rows = [(1, form), (1, form), (1, form + " more"), (2, form)]
    got = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = Counter((r["id"], r["n_words"], sum(s["to"] - s["from"] for s in r["spans"])) for r in got)
    assert by_id[(2, 50, 50)] == 1 and sorted(by_id.values()) == [1, 1, 2]
    # Of the two texts of id 1, one stays whole.
    assert sum(not r["spans"] for r in got) in (1, 2)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_passages(docs).isEmpty()


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString(" ").split() if "/shuffle_" in name}

    before = shuffle_files()
    table = written(spark.range(1000).repartition(4), "numbers")
    end = time.time() + 20
    while shuffle_files() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP, None) is None
