import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm import token_links
from eventlens.llm.tokens import PieceEncoder, tokenizer_path

TEXTS = ["Plain words, and more words.", " lead", "trail ", "a   b", "a\n\n\n b", "a\t \tb c", "x \n y\r\n z", "naïve 漢字 𓀀", "<s> </s> <|endoftext|>",
         "x▁y words", "", None, "=" * 100, "words, and"]


@pytest.fixture(scope="module")
def linker():
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as a, open(tokenizer_path("piece_bpe_32k.model"), "rb") as b:
        return token_links.Linker(a.read(), b.read())


def tokens(texts):
    """Ids and bytes of both tokenizers by their own libraries."""
    first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(pieces) != (" " + text).encode():
            out.append(([], []))
            continue
        ends = [0]
        for i in a.ids:  # visible characters stand for one byte each
            ends.append(ends[-1] + len(first.id_to_token(i)))
        out.append(([*zip(a.ids, ends[1:])], [*zip(b, np.cumsum([*map(len, pieces)]).tolist())]))
    return out


def test_pieces_of_words_equal_those_of_whole_texts(linker):
    second = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    draw = random.Random(8)
    made_up = ["".join(draw.choices("aeinrst   \n\t\r.,'é漢 　​0", k=draw.randint(1, 40))) for _ in range(4000)]
    made_up += ["".join(chr(draw.randrange(1, 0xD800)) for _ in range(30)) for _ in range(300)]
    for text, ids in zip(made_up, linker.b.encode(made_up)):
        if "▁" not in text:
            assert np.frombuffer(ids, "<u4").tolist() == second.encode(text), repr(text)
    assert PieceEncoder(linker.b.model).encode(["x▁y", "", None]) == [b""] * 3


def test_products_equal_those_of_dense_matrices():
    draw = np.random.default_rng(1)
    for _ in range(50):
        cut = lambda: np.diff(np.concatenate([[0], np.sort(draw.choice(np.arange(1, 40), draw.integers(1, 20), False)), [40]]))
        a, b = cut(), cut()
        links = token_links.link(a, b)
        dense = [np.repeat(np.eye(len(x), dtype=int), x, axis=1) for x in (a, b)]
        found = np.zeros((len(a), len(b)), int)
        found[links.overlaps.rows, links.overlaps.columns] = links.overlaps.values
        assert (found == dense[0] @ dense[1].T).all()
        shared = links.shared()
        assert {*zip(shared.rows.tolist(), shared.columns.tolist())} == {
            (i, j) for i, g in enumerate(links.groups_a) for j, h in enumerate(links.groups_b) if g == h}


def brute_force(texts):
    rows, pairs = [], []
    for a, b in tokens(texts):
        ends = sorted({e for _, e in a} & {e for _, e in b})
        own = [(i, j) for i, e in a for j, f in b if e == f]
        groups = [",".join(str(i) for i, e in a if low < e <= high) + "|" + ",".join(str(i) for i, e in b if low < e <= high)
                  for low, high in zip([0, *ends], ends)]
        pairs.append(own)
        rows.append([len(a), len(b), len(ends), len(own), sha256(";".join(groups).encode()).hexdigest() if a else ""])
    counts = Counter(p for own in pairs for p in own)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [(*row[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), row[4]) for row, own in zip(rows, pairs)]


def test_links_of_documents_equal_comparing_all_tokens(spark, linker, monkeypatch):
    texts = TEXTS + TEXTS[:1]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, pair string")
    for block in (10, 3_000_000):  # many blocks, and one for each task
        monkeypatch.setattr(token_links, "BLOCK_CHARS", block)
        found = token_links.rate_links(token_links.stage(token_links.link_blocks(docs, linker), "test-links")).orderBy("doc_id").collect()
        assert [tuple(r)[1:8] for r in found] == brute_force(texts)
    groups = {r["doc_id"]: r["groups"] for r in token_links.token_groups(docs, linker).collect()}
    assert [sha256(groups[i].encode()).hexdigest() if groups[i] else "" for i in range(len(texts))] == [r["groups_sha256"] for r in found]
    assert token_links.rate_links(token_links.stage(token_links.link_blocks(docs.where("false"), linker), "test-links")).count() == 0


def test_rows_of_blocks_hold_one_document_each(spark, linker):
    """Files and batches are cut by rows, so a row must not hold a whole block."""
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('words, and more words. ', 20) AS text").coalesce(1)
    rows = token_links.link_blocks(docs, linker).selectExpr("block", "doc_id", "length(links) AS size", "pairs IS NOT NULL AS counted").collect()
    assert sorted(r["doc_id"] for r in rows) == [*range(300)]
    assert len({r["size"] for r in rows}) == 1 and sum(r["counted"] for r in rows) == len({r["block"] for r in rows})
