"""Token files, alignment and the manifest against plain readings of small made-up tables."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F

from tidemark.llm import alignment, manifest, token_files

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, size int"


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with nulls, copies, odd white space, the tokenizers' own markers, and a long text."""
    texts = [
        None, "", " ", "One  two\tthree\r\n", "it's naïve   ▁ x", "▁", "日本語 text <s> <0x41> </s>", "a <|endoftext|> b", "one two three", "one two three",
        "\x00 \x1c", "x" * 300, "word " * 7_000 + "end", "🙂🙂 ok ", "\n\n  indented\n    more",
    ]
    made = [(i * 3, ("s", None)[i % 2], ("de", "en", None, "zz")[i % 4], None if i == 5 else i, text, 1) for i, text in enumerate(texts)]
    return [*made, made[9], (None, None, None, None, None, None), *((1000 + i, "s", "en", i, f"text {i} of many", 1) for i in range(150))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def same(found, wanted):
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_token_files(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, path = Tokenizer.from_file(file("word_bpe_49k.json")), str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, file("word_bpe_49k.json"))
    wanted, start = [], 0
    for doc_id, *_, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.append((doc_id, start, len(ids), ids))
        start += len(ids)
    same(token_files.read_tokens(spark, path).collect(), wanted)
    same(token_files.read_tokens(spark, path, [1003, 36, 5]).collect(), [r for r in wanted if r[0] in (1003, 36)])
    sums = token_files.read_tokens(spark, path).mapInArrow(token_files.checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
    same(sums.collect(), [(i, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, s, n, ids in wanted])


def test_stripes_are_read_apart_and_pruned(spark, tmp_path, capsys):
    """Many made-up texts in small stripes: several tasks share a file, and the reader is told which documents are wanted."""
    path = str(tmp_path / "tokens")
    made = spark.range(60_000).selectExpr("id AS doc_id", "repeat(sha2(string(id), 256), 2) AS text").coalesce(1)
    token_files.write_tokens(made, path, file("word_bpe_49k.json"), **{"orc.stripe.size": 1 << 20})
    files = [orc.ORCFile(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".orc")]
    assert sum(f.nrows for f in files) == 60_000 and max(f.nstripes for f in files) > 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        rows = token_files.read_tokens(spark, path)
        assert rows.select(F.spark_partition_id()).distinct().count() > len(files) and rows.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert token_files.read_tokens(spark, path, [777, 59_000]).count() == 2
    token_files.read_tokens(spark, path, [777]).explain("formatted")
    assert "PushedFilters: [In(doc_id, [777])" in capsys.readouterr().out.replace("EqualTo(doc_id,777)", "In(doc_id, [777])").replace("IsNotNull(doc_id), ", "")


def plain_alignment(texts):
    """Counts, digests and links of each text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    alphabet, names = alignment.byte_alphabet(), {i: t for t, i in first.get_vocab().items()}
    found = []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in names[i])) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = f" {text}".encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append((0, 0, 0, "", []))
            continue
        ends = [np.cumsum([len(t) for _, t in x]).tolist() for x in (a, b)]
        shared, links, groups = sorted({*ends[0]} & {*ends[1]}), [], []
        for low, high in zip([0, *shared], shared, strict=False):
            own = [[(i, e - len(t), e) for (i, t), e in zip(x, y, strict=True) if low < e <= high] for x, y in zip((a, b), ends, strict=True)]
            groups.append("|".join(",".join(str(i) for i, *_ in x) for x in own))
            links += [(i, j) for i, s, e in own[0] for j, t, f in own[1] if s < f and t < e]
        found.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    return found


@pytest.mark.parametrize("pairs", [alignment.PAIRS, 100])
def test_alignment(docs, rows, pairs, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS", pairs)
    plain = plain_alignment([r[4] for r in rows])
    count = Counter(link for *_, links in plain for link in links)
    highest = defaultdict(int)
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    wanted = [(r[0], a, b, g, len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), digest) for r, (a, b, g, digest, links) in zip(rows, plain, strict=True)]
    assert sum(not w[1] for w in wanted) < 8
    found = alignment.aligned(docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    same(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect(), wanted)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row[0], row[1], row[2], row[3], row[4])))


def climb(nodes):
    """The root over some digests, and what stands beside the way of each."""
    beside, place, level = [[] for _ in nodes], [*range(len(nodes))], nodes
    while len(level) > 1:
        for i, p in enumerate(place):
            beside[i] += [(p % 2, level[p ^ 1])] if p ^ 1 < len(level) else [(None, "")]
            place[i] = p // 2
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], beside


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest(docs, rows, levels):
    """Made-up tampering: some sizes grow, one text is lost."""
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    names = sorted(trees, key=lambda x: (x is not None, x or ""))
    climbed = {}
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        climbed[name] = climb([leaf(r) for r in trees[name]])
    root, above = climb([climbed[n][0] for n in names])
    wanted = []
    for name, up in zip(names, above, strict=True):
        for row, beside in zip(trees[name], climbed[name][1], strict=True):
            changed = row[0] is not None and row[0] % 5 == 0 and row[3] is not None
            folded = leaf((*row[:3], row[3] + 1, row[4])) if changed else leaf(row)
            for right, other in beside + up:
                folded = digest(other, folded) if right else digest(folded, other)
            wanted.append((row[0], leaf(row), climbed[name][0], root, digest(*(x for _, x in beside + up)), folded, not changed))
    now = F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")).alias("n_chars")
    pairs = docs.select(F.struct(*manifest.FIELDS).alias("recorded"), F.struct("doc_id", "source", "lang", now, "text").alias("found"))
    same(manifest.checked(pairs, levels).collect(), wanted)
    lost = manifest.checked(pairs.withColumn("found", F.when(F.col("recorded.doc_id") != 3, F.col("found")))).where("doc_id = 3").first()
    assert lost.folded_root is None and lost.verified is False


def test_empty_tables(spark, docs, tmp_path):
    none, path = docs.limit(0), str(tmp_path / "tokens")
    token_files.write_tokens(none, path, file("word_bpe_49k.json"))
    assert token_files.read_tokens(spark, path).count() == 0
    assert alignment.aligned(none, file("byte_bpe_50k.json"), file("piece_bpe_32k.model")).count() == 0
    assert manifest.checked(none.select(F.struct(*manifest.FIELDS).alias("recorded"), F.struct(*manifest.FIELDS).alias("found"))).count() == 0
