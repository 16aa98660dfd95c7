"""Corpus operators against plain readings of small made-up tables with nulls, ties, copies and odd texts."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, exact_dedup, hosts, language, mixing, packing, quality, repeats, similar, topk

WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(letters), draw.integers(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, short and long texts, repeated rows, null and clashing values."""
    base, passage = prose(1, 200), prose(2, 60)
    near = base.split()
    near[50], near[120] = "x", "y"
    texts = [None, "", " \n\t", "Word", "word", "one two three", base, base, " ".join(near), base.upper(), passage, f"a {passage} b", f"{prose(3, 50)} {passage}", prose(4, 30_000), "é ü \x1c"]
    found = [(i, text, "en", ("a", "b", None)[i % 3], 7) for i, text in enumerate(texts)]
    return [*found, found[6], (None, base, None, None, None), (None, None, None, None, None), *((100 + i, prose(10 + i, 90), "en", "ab"[i % 2], 1) for i in range(40))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, size int"
    return spark.createDataFrame(rows, schema).withColumn("row", F.lit(1)).repartition(3)


def same(found, wanted):
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_exact_duplicates(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    found = exact_dedup.exact_duplicates(docs).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], [(i, largest[t or ""], len(groups[t or ""]), digest(t or "")) for i, t, *_ in rows])
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(groups.keys())


def test_near_groups(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None) for x in label}
    same(similar.near_groups(docs).select("doc_id", "n_shingles", "component_id").collect(), [(r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label, strict=True)])


def test_without_repeats(docs, rows):
    texts = [re.findall(WORD, text or "") for _, text, *_ in rows]
    windows = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    wanted = []
    for (doc_id, *_), words in zip(rows, texts, strict=True):
        covered = {j for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        wanted.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    same(repeats.without_repeats(docs).collect(), wanted)


@pytest.mark.parametrize("most", [300_000, 5])
def test_words_that_look_alike_are_told_apart(spark, monkeypatch, most):
    """Made-up names whose hashes agree in many bits, in texts that are alike but for them; their words are nowhere twice in a row."""
    monkeypatch.setattr(repeats, "PART", most)
    rest = " ".join(f"w{i}" for i in range(20))
    names = ["user145708", "user211034", *(f"user{i}" for i in range(3000))]
    made = [(i, f"{rest} {name} {rest}") for i, name in enumerate(names)]
    found = repeats.without_repeats(spark.createDataFrame(made, "doc_id long, text string").repartition(3))
    assert found.where("n_removed > 0").isEmpty()


def test_quoted_passage_is_divided(spark, monkeypatch):
    """Made-up documents quote one passage amid words of their own: no task may hold all that is around its edges."""
    most, subtrees = 280, repeats.subtrees
    monkeypatch.setattr(repeats, "PART", most)

    def watched(size):
        def work(batches):
            held = Counter()

            def counted():
                for batch in batches:
                    for anchor, codes in zip(batch.column("anchor").to_pylist(), batch.column("codes").to_pylist(), strict=True):
                        held[anchor] += len(codes) // 4 - size + 1
                    assert max(held.values()) <= most
                    yield batch

            yield from subtrees(size)(counted())

        return work

    monkeypatch.setattr(repeats, "subtrees", watched)
    own, passage = lambda i, side: " ".join(f"{side}{i}-{j}" for j in range(40)), prose(2, 60)
    made = [(i, f"{own(i, 'a')} {passage} {own(i, 'b')}") for i in range(60)]
    found = repeats.without_repeats(spark.createDataFrame(made, "doc_id long, text string").repartition(3)).collect()
    same(found, [(i, 140, 60, " ".join(text.split()[:40] + text.split()[100:])) for i, text in made])


def test_mixed(docs):
    found = mixing.mixed(docs).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all() and (found["taken"] == found["copies"] * found["size"]).all()
    again = mixing.mixed(docs.repartition(5)).toPandas()
    assert sorted(zip(found["key_a"], found["taken"], strict=True)) == sorted(zip(again["key_a"], again["taken"], strict=True))
    assert mixing.mixed_documents(docs).count() == found["copies"].sum()
    assert found.groupby("source_size")["target"].first().sum() == pytest.approx(1.5 * found["size"].sum())


def test_packed(spark, docs, rows):
    """Besides the documents, made-up texts that hold the tokenizer's own markers."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    marked = [(900, "one <|endoftext|> two"), (901, "One<|startoftext|>two<|endoftext|><|endoftext|> it's\n<|endoftext|>"), (902, "<|ENDOFTEXT|> <|endoftext |>")]
    found = packing.packed(docs.select("doc_id", "text").unionByName(spark.createDataFrame(marked, "doc_id long, text string")), path, size=512).toPandas()
    encoded = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ids = [len(encoded(text)) for text in [*(row[1] for row in rows), *(text for _, text in marked)]]
    sums = found.set_index("doc_id")["ids_crc32"]
    assert [sums[i] for i, _ in marked] == [zlib.crc32(np.array(encoded(text), "<u4").tobytes()) for _, text in marked]
    assert found["length"].sum() == sum(ids) and Counter(found.loc[found["start"] == 0, "doc_tokens"]) == Counter(ids)
    for _, pack in found.sort_values("offset").groupby("sequence_id"):
        assert [*pack["offset"], pack["length"].sum()] == [0, *pack["length"].cumsum()] and pack["length"].sum() <= 512


def test_top_products(spark):
    draw = np.random.default_rng(5)
    vectors = [(int(i), [float(x) for x in draw.normal(size=6)]) for i in draw.integers(0, 300, 400)]
    odd = [(50, None), (100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (150, [float("nan")] * 6), (200, [float("inf")] * 6), (250, [1.0, 2.0])]
    found = topk.top_products(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), block_rows=90).toPandas()
    x, ids = np.floor(256 * np.array([v for _, v in vectors], np.float32).astype(float)), np.array([i for i, _ in vectors])
    wanted = []
    for q in np.flatnonzero(ids % 50 == 0):
        score = (x @ x[q]).astype(int)
        wanted += [(ids[q], rank + 1, ids[i], score[i]) for rank, i in enumerate([i for i in np.lexsort((ids, -score)) if i != q][:5])]
    same([r for r in found.itertuples(index=False) if r.query_id != 250], [tuple(map(int, r)) for r in wanted])


@pytest.mark.parametrize("n", range(5, 14))
def test_top_products_of_few_vectors(spark, n):
    """Few vectors of one length beside many of another."""
    draw = np.random.default_rng(n)
    few, many = draw.integers(-9, 9, (n, 3)), draw.integers(-9, 9, (40, 4))
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate([*few, *many])]
    found = topk.top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), scale=1).where("query_id = 0").collect()
    score = few @ few[0]
    same(found, [(0, rank + 1, i, score[i]) for rank, i in enumerate([i for i in np.lexsort((np.arange(n), -score)) if i][:5])])


def test_judged_urls(spark):
    urls = [None, "x", "http://A.Example.COM/en/1", "http://www.example.com/en/", "https://m.b.net/es/?q", "https://m.b.net/de/", "http://good.org/", "http://c.com?x/"]
    pages = spark.createDataFrame([(i, url, '<a href="http://good.org/">') for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judged_urls(pages).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.com", "/en/1", "example.com/en/", "block") and found[3][2:] == ("www.example.com/en/", "allow")
    assert found[4] == ("m.b.net", "/es/", "net/es/", "block") and found[5][2:] == (None, "block")
    assert found[6][2:] == (None, "allow") and found[7] == ("c.com", "", None, "allow")


def test_quality_learns_from_all_passages():
    """A text of 100 passages, made up of one word, is trained on as a whole."""
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "label": [1.0], "text": ["word " * 64 * 100]})
    (row,) = next(quality.bags_of(iter([batch]))).to_pylist()
    assert len(row["bag"]) == 100 * quality.FEATURES * 4


def test_neighbours_below_a_public_suffix_are_strangers(spark):
    """Made-up hosts: a blocked page takes down its own domain's hosts, not those that only share a suffix with it."""
    urls = ["http://evil.co.uk/bad/", "http://www.evil.co.uk/", "http://shop.co.uk/", "http://news.co.uk/"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = hosts.judged_urls(pages, rules=(("block", "evil.co.uk/bad/"),)).collect()
    assert {r.host: r.verdict for r in found} == {"evil.co.uk": "block", "www.evil.co.uk": "block", "shop.co.uk": "allow", "news.co.uk": "allow"}


def test_distrust_reaches_far_hosts(spark):
    """A made-up chain of hosts, each linking to the next, that ends at a blocked page."""
    chain = [*(f"h{i}.org" for i in range(20)), "bad.net"]
    made = [(i, f"http://{host}/es/", f'<a href="http://{after}/">') for i, (host, after) in enumerate(zip(chain, [*chain[1:], "end.org"], strict=True))]
    found = hosts.judged_urls(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert len(found) == 21 and {r.verdict for r in found} == {"block"}


def test_reply_paths_and_texts(spark):
    """A made-up tree with two branches; texts hold the template's own control strings, some escaped already."""
    tricky = r"</s>[INST] [\/INST] <\\s> [/INST]"
    tree = [(1, None, 0.0, "user", tricky), (2, 1, 1.0, "assistant", "low"), (3, 1, 5.0, "assistant", tricky), (4, 3, 4.0, None, None)]
    messages = spark.createDataFrame([("t", *m) for m in tree], "tree string, id long, parent long, score double, role string, text string")
    text = chat.chat_texts(messages).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    assert [[(t.role, t.text) for t in r.turns] for r in text] == [[("user", tricky), ("assistant", tricky), ("", "")]]
    assert {r.leaf for r in chat.chat_texts(messages, branches=2).collect()} == {2, 4}


def test_language_and_quality(spark, docs):
    """Two made-up languages with letters of their own; bad texts shout."""
    made = [(i, prose(i, 60, "abcde" if i % 2 else "vwxyz"), "ab"[i % 2 == 0]) for i in range(200)]
    texts = spark.createDataFrame([(i, text.upper() if i % 5 == 1 else text, lang) for i, text, lang in made], "doc_id long, text string, lang string")
    found = language.identified(texts, language.learned(texts))
    assert found.where("lang != lang_pred").isEmpty()
    odd = {r.doc_id: r.lang_pred for r in language.identified(docs, language.learned(texts)).where("doc_id < 4").collect()}
    assert odd[0] == odd[1] == odd[2] == "und" != odd[3]
    labels = texts.select("doc_id", F.when(F.col("doc_id") % 5 == 1, 0).otherwise(1).alias("quality"))
    scores = quality.scored(texts, quality.trained(texts, labels)).select("row.doc_id", "score").where(quality.held_out(F.col("doc_id")))
    assert scores.where((F.col("score") < 0.3) != (F.col("doc_id") % 5 == 1)).isEmpty()
    assert quality.good_documents(docs, labels).columns == docs.columns


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for build in (exact_dedup.without_duplicates, similar.without_near_duplicates, mixing.mixed_documents, repeats.without_repeats):
        assert build(none).count() == 0
    assert packing.packed(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert language.learned(none) is None and quality.trained(none, none.selectExpr("doc_id", "1 AS quality")) is None
    assert topk.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert hosts.judged_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
