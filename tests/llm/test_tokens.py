import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventlens.llm import id_files, packing, word_aligned
from eventlens.llm.tokens import ByteLevelEncoder, WordEncoder, tokenizer_path

TEXTS = ["Plain words, and more.", " lead", "trail  ", "a   b", "a\n\n\n b", "a\t \tb", "x \n y\r\n z", "\r\rx.", "it's <|endoftext|> 12", "ΑΣ. İa",
         "", None, "é ́x　 q", "!\x1c  x", "foo\n\n", "\n\n", "a \rb"]


def expected(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_ids_equal_those_of_whole_texts():
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as ranks, open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as words:
        encoders = {"byte_bpe_50k.json": ByteLevelEncoder(ranks.read()), "word_bpe_49k.json": WordEncoder(words.read())}
    for name, encoder in encoders.items():
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)] == expected(name)


@pytest.mark.parametrize("ids", [[], [5], [2**63, 1, 2**60, 0] * 70, list(range(1000)), [0] * 129, [2**32 - 1, 2**31] * 3])
def test_words_decode_to_their_ids(ids):
    words, first = word_aligned.encode(np.array(ids, np.uint64))
    assert word_aligned.decode(words, first, len(ids)).tolist() == ids


def test_id_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        id_files.write_ids(docs, str(tmp_path / "ids"), WordEncoder(file.read()))
    rows = id_files.check_sums(id_files.read_ids(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect()
    at = 0
    for row, ids in zip(rows, reversed(expected("word_bpe_49k.json")), strict=True):
        ids = np.array([*ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_packing_is_gapless_and_tight(spark):
    docs = spark.createDataFrame([(i, "word " * (37 * i % 3000)) for i in range(300)] + [(None, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    bins = {}
    for row in rows:
        bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for own in bins.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert len(bins) <= -(-sum(r["length"] for r in rows) // packing.CAPACITY) + 2


def test_crossover_keeps_every_piece_once():
    packer = packing.Packer([700, 1348, 2000, 48, 1024, 1024, 5], 2048)
    one, other = packer.best_fit([0, 4, 1, 5, 2, 6, 3], []), packer.best_fit([2, 3, 0, 1, 4, 5, 6], [])
    child = packer.cross(one, other)
    assert sorted(i for own in child for i in own) == list(range(7))
    assert all(sum(packer.lengths[i] for i in own) <= 2048 for own in child)


def test_pipeline_over_all_stages(spark, data_dir):
    placed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < placed.select("doc_id").distinct().count() < 200


def test_word_ids_equal_those_of_the_whole_tokenizer():
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    draw = random.Random(3)
    # made-up words of letters, accents, combining marks, digits and punctuation
    texts = ["".join(draw.choices("aehlst'sßéöÿªºıſńÅǅΣσж漢e\u0301\u00a0\u00ad79.,$$&-_|<> \n\t", k=draw.randint(1, 12))) for _ in range(20_000)]
    texts += ["<|endoftext|>", "naïve$$$ l'été, it's", "a" * 5000, ""]
    with open(path, encoding="utf-8") as file:
        found = WordEncoder(file.read()).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
