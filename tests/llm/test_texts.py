"""Text operators on small made-up tables, against brute-force versions and round trips."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import (
    bpe, chat, components, exact, licenses, mixing, near_duplicates, neighbours, repeats,
    tables, token_counts, toxicity)

SCHEMA = "doc_id long, text string, source string, row long, name string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    """Words of random letters, with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    base, passage = text(200), text(60)
    near = base.split()
    near[50] = "changed"
    return [None, "", " \n ", "one", "Two Words", "TWO words", "ÉCOLE a", "école A", base, base.upper().lower(),
            base.title(), " ".join(near), passage + text(40), text(30) + passage, "ab " * 400,
            "z" * 500, text(20_000), "it's <|endoftext|> a  test\n\n x", "🙂 é Σας", *(text(80) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Read from files, with columns whose names the operators use themselves.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i, "x") for i, t in enumerate(made_up_texts())]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows + [rows[9], (None, "two words", None, None, None)], SCHEMA).repartition(
        3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def plain(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def by_rows(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_match_the_library(docs, plain, name):
    library = Tokenizer.from_file(tokenizer(name))
    got = bpe.decode(bpe.encode(docs, tokenizer(name)), tokenizer(name)).collect()
    expected = []
    for i, text in plain:
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append((i, bytes(bpe.pack(ids)), library.decode(ids, skip_special_tokens=False)))
    assert Counter((r[0], bytes(r[1]), r[2]) for r in got) == Counter(expected)


def test_token_counts_match_the_library(docs, plain):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    assert by_rows(token_counts.count_tokens(docs, path).collect()) == Counter(
        (i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in plain)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_table_of_whole_words_agrees_with_the_library(name):
    library = Tokenizer.from_file(tokenizer(name))
    table = token_counts.whole_words(token_counts.vocabulary.load(tokenizer(name)))
    assert len(table) > 40_000 and table[" the"] == 1
    words = sorted(table)[::50]
    assert [table[w] for w in words] == [
        len(e.ids) for e in library.encode_batch(words, add_special_tokens=False)]


@pytest.mark.parametrize("common", [1, exact.COMMON_BLOCKS])
def test_equal_texts(docs, plain, monkeypatch, common):
    monkeypatch.setattr(exact, "COMMON_BLOCKS", common)
    groups = defaultdict(list)
    for i, t in plain:
        groups[lower(t)].append(-1 if i is None else i)
    got = exact.equal_texts(docs, block_bytes=64).collect()
    assert Counter((r["id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == Counter(
        (i, max(groups[lower(t)]), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest())
        for i, t in plain)
    assert sum(r["kept"] for r in got) == len(groups)


def shingles(text):
    words = lower(text).encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, plain):
    got = {r["id"]: r for r in near_duplicates.near_duplicates(docs).collect() if r["id"] is not None}
    sets = {i: shingles(t) for i, t in plain if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), root[i]) for i, s in sets.items()}


def test_corpus_keeps_one_of_texts_that_are_similar_by_four_fifths(spark):
    # Made-up texts: the second shares 82 % of its shingles with the first, the third 78 %.
    form = " ".join(f"w{i}" for i in range(204))
    rows = [(i, form + "".join(f" v{i}x{k}" for k in range(n))) for i, n in enumerate((0, 44, 56))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_similar(spark, docs, "").collect()) == [0, 2]


def test_corpus_keeps_other_texts_of_a_repeated_id(spark):
    # Made-up texts: id 2 stands for a near copy of the first text and for a text of its own.
    form = " ".join(f"w{i}" for i in range(100))
    rows = [(2, form + " more"), (2, "a text of its own"), (1, form), (None, form + " again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in corpus_pipeline.drop_similar(spark, docs, "").collect()) == [
        (1, form), (2, "a text of its own")]


def test_large_nodes_branch_without_losing_groups(spark, monkeypatch):
    # Made-up near copies of one text, more than a node may hold.
    monkeypatch.setattr(near_duplicates, "NODE_TEXTS", 20)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[:5 * i % 400] + [f"new{i}"] + words[5 * i % 400 + 1:])) for i in range(90)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_large_nodes_keep_links_between_blocks(spark, monkeypatch):
    # A made-up form and versions of it that are similar to the form only. All share
    # one node that never gets small, and the form is not its smallest id.
    monkeypatch.setattr(near_duplicates, "NODE_TEXTS", 10)
    monkeypatch.setattr(near_duplicates, "STEPS", 0)
    monkeypatch.setattr(near_duplicates, "_describe", same_tokens(near_duplicates._describe))
    form = " ".join(f"w{i}" for i in range(200))
    rows = [(i, form if i == 50 else form + "".join(f" v{i}x{k}" for k in range(24))) for i in range(80)]
    rows += [(100 + i, f"another{i} text{i} of{i} few{i} words{i}") for i in range(5)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["id"]: r["component_id"] for r in got.collect()} == {i: 0 if i < 80 else i for i, _ in rows}


def same_tokens(describe):
    """``describe`` with the same minwise tokens for every text."""
    def described(batches):
        for batch in describe(batches):
            tokens = pa.array([[7] * near_duplicates.TOKENS] * len(batch), pa.list_(pa.int32()))
            yield batch.set_column(3, "tokens", tokens)
    return described


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101)]
    got = components.connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["id"]: r["root"] for r in got} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passages_at_odd_places(spark):
    # Made-up notice that many texts share, each with words of its own around it.
    rng = random.Random(8)
    own = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(120)]
    notice = "".join(rng.choices("ijklmnop ", k=500))
    texts = [own[2 * i] + "<" + notice + ">" + own[2 * i + 1] for i in range(60)]
    # Parts of just under, exactly and just over the length, at every place of the notice.
    texts += [f"{i}({notice[i:i + n]}){i}" for i, n in zip(range(0, 300, 7), itertools.cycle((199, 200, 201, 230)))]
    # Patterns that hold one string many times, alone and between other text.
    texts += ["xyz" * 80, "q" * 199, "q" * 200, "r" * 201, own[0][:150] + "uv" * 120 + own[1][:150],
              own[2][:90] + "vu" * 101, "w".join([own[3][:97]] * 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    test_repeated_passages(docs, list(enumerate(texts)))


def test_repeated_passages_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_passages(docs, plain):
    seen = Counter(t.encode()[i:i + 200] for _, t in plain for i in range(len(t.encode()) - 199))
    expected = []
    for doc, text in plain:
        raw = text.encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1:
                covered[i:i + 200] = True
        kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
        runs = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        expected.append((doc, len(raw), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r["id"], r["n_bytes"], sum(s["to"] - s["from"] for s in r["spans"]), len(r["spans"]),
                    r["kept_sha256"]) for r in got) == Counter(expected)


def test_rows_stay_the_same_when_files_are_dealt_anew(spark, tmp_path, monkeypatch):
    # Made-up texts in many files; after each table that is written, Spark packs files differently.
    texts = [" ".join(f"t{i % 30}w{k}" for k in range(60)) + f" end{i % 30}" for i in range(60)]
    texts += [" ".join(f"single{i}w{k}" for k in range(60)) for i in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(
        24).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    cost, costs = "spark.sql.files.openCostInBytes", itertools.cycle(["1", "64m"])
    before = spark.conf.get(cost)

    def written(df, name):
        result = tables.written(df, name)
        spark.conf.set(cost, next(costs))
        return result

    for module in (exact, repeats, corpus_pipeline):
        monkeypatch.setattr(module, "written", written)
    try:
        kept = corpus_pipeline.drop_equal(spark, docs, "")
        for size in ("1", "64m"):
            spark.conf.set(cost, size)
            assert sorted(r["doc_id"] for r in kept.collect()) == list(range(30, 120))
        left = {r["id"]: r["kept"] for r in repeats.remove_repeats(docs).collect()}
        assert {i: k if k is None else bytes(k) for i, k in left.items()} == {
            i: b"" if i < 60 else None for i in range(120)}
    finally:
        spark.conf.set(cost, before)


def test_licence_places(spark):
    rows = [(1, "Under the MIT License. mit license; CC-BY 4.0"), (2, None), (3, "the mit; a license"),
            (4, "...GNU General Public License"), (5, "gnu general public"), (5, "gnu general public")]
    got = {r["id"]: r for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [
        10, 3, 2, 6, "cc-by,mit"]
    assert (got[2]["n_words"], got[2]["n_base"], got[2]["score"]) == (0, 0, 0.0)
    assert (got[3]["base_labels"], got[4]["base_labels"], got[4]["first_word"]) == ("", "gpl", 0)
    assert got[5]["n_base"] == 0 and 0 < got[5]["score"] < 1


def test_mixture_repeats_small_sources(docs, spark):
    mixed = mixing.mix(docs, max_repeats=2.0)
    assert mixed.count() == docs.count() and mixed.where("uses < 1 or uses > 2").isEmpty()
    # Made-up sources of 900 and 100 equal texts; the small one is used twice.
    rows = [(i, "abcd", "big" if i % 10 else "small") for i in range(1000)]
    uses = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), 1.5)
    got = {r["source"]: r["n"] for r in uses.groupBy("source").agg(F.sum("uses").alias("n")).collect()}
    assert got["big"] == 900 and abs(got["small"] - 150) <= 1


def test_mixture_reaches_an_entropy_in_even_order(spark):
    # Made-up sources of 3000, 900 and 100 documents of as many tokens each, of which some have none.
    sizes = {"a": 3000, "b": 900, None: 100}
    rows = [(i, None, s, 10) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(-1, None, "a", None)], "doc_id long, places string, source string, n int")
    goal = 0.7

    def evenness(counts):
        shares = np.array(list(counts)) / sum(counts)
        return -(shares * np.log(shares)).sum() / np.log(len(shares))

    assert evenness(sizes.values()) < goal - 0.05
    mixed = mixing.mix(docs, 50, text_col="places", evenness=goal, tokens_col="n").collect()
    uses = Counter()
    for r in mixed:
        assert len(r["places"]) == r["uses"] >= 1 and r["places"] == sorted(r["places"])
        uses[r["source"]] += r["uses"] * (r["n"] is not None)
    assert uses["a"] == 3000 and abs(evenness(uses.values()) - goal) < 0.002
    # Each tenth of the order holds the sources at about their weights.
    places = [(p, r["source"]) for r in mixed for p in r["places"]]
    for tenth in range(10):
        part = Counter(s for p, s in places if tenth <= 10 * p < tenth + 1)
        assert all(abs(part[s] - n / 10) < 5 * (n / 10) ** 0.5 for s, n in uses.items())
    # The limit of repeats goes first.
    assert max(r["uses"] for r in mixing.mix(docs, 1.5, text_col="places", evenness=1.0, tokens_col="n").collect()) == 2


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 12)).astype(np.float32)
    vectors[:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10, shard_rows=250).orderBy(
            "query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    wide, hits = vectors.astype(float), 0
    for q in range(0, 600, 20):
        score = wide @ wide[q]
        want = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:10]
        hits += len(set(want) & set(got[q]))
    assert len(got) == 30 and hits >= 0.95 * 300


def test_toxicity_finds_misspelled_words(spark):
    rng = random.Random(2)
    calm = [f"calm{i}" for i in range(200)]
    # Made-up labelled texts: two invented insults mark the toxic ones.
    rows = [(i, " ".join(rng.choices(calm, k=30) + (["grobnik", "fulzark"] if i % 4 == 0 else [])),
             int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    tests = [(1, "you grobnik calm3"), (2, "calm1 calm2"), (3, None), (4, "you fulzark")]
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.add_toxicity(
        spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 and got[4] > 0.5 and got[2] < 0.5 and got[3] == got[2]
    assert model.lexicon.find("grobnlk")[1] is False and model.lexicon.find("calm1") is None


def test_chats_are_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", r"\### a: </turn>"), (1, 1, "assistant", "### b: \\"), (2, 0, "assistant", None),
             (None, None, None, "x"), (1, 2, "user", "")]
    got = {r["conv_id"]: r for r in chat.summarise_chats(chat.format_chats(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"))).collect()}
    said = "user\n\\### a: </turn>\nassistant\n### b: \\\nuser\n\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"### b: \\").hexdigest()
    assert (got[1]["valid"], got[2]["valid"], got[2]["loss_chars"], got[None]["n_turns"]) == (True, False, 0, 1)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = tokenizer("byte_bpe_50k.json")
    for result in (bpe.encode(docs, path), token_counts.count_tokens(docs, path), exact.equal_texts(docs),
                   near_duplicates.near_duplicates(docs), repeats.remove_repeats(docs),
                   licenses.scan_licenses(docs), mixing.mix(docs), neighbours.nearest(vectors, vectors),
                   toxicity.add_toxicity(docs, toxicity.learn(docs, docs.selectExpr("doc_id", "1 toxic")))):
        assert result.count() == 0
