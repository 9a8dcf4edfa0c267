import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from eventlens.llm import prefix_bpe
from eventlens.llm.tokens import BYTE_LEVEL_WORDS, tokenizer_path

TEXTS = [None, "", " ", "  two  spaces ", "it's we'll I'd 'tis", "naïve Äpfel 漢字かな مرحبا", "a\n\n\n b\r\n", "\u0085\x1c　x", "1234567 ½ ²³",
         "!!!???...", "<|endoftext|>", "=" * 700, "ab" * 3000, "\U0001f600\U0001f468‍\U0001f469", "࢏՘₏\U00011de0"]


@pytest.fixture(scope="module")
def encoder():
    return prefix_bpe.encoder_from(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(encoder):
    whole = tiktoken.Encoding("whole", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=encoder.ids, special_tokens={})
    return whole.encode_ordinary


def ids(encoder, text):
    return np.frombuffer(encoder.encode([text])[0], "<u4").tolist()


def test_ids_equal_those_of_the_tokenizer_library(encoder, expected):
    draw = random.Random(5)
    letters = "aeinrst  'lBÉßйик中文字あ한글अक्षर09½.,!-\n\t ́\U0001f600"
    made_up = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(5000)]
    made_up += ["".join(chr(draw.choice([draw.randrange(0x3000), draw.randrange(0xE000, 0x20000)])) for _ in range(40)) for _ in range(500)]
    for text in [*TEXTS, *made_up]:
        assert ids(encoder, text) == expected(text or ""), repr(text)
        assert encoder.decode(encoder.encode([text])[0]) == (text or "").encode()


def test_a_long_word_grows_token_by_token(encoder, expected):
    draw = random.Random(6)
    word = "".join(draw.choices("abcdeinorst", k=400))
    last = None
    for end in range(0, 400, 7):
        last = encoder.last_tokens(word[:end].encode(), last)
        assert encoder.walk_back(word[:end].encode(), last) == expected(word[:end])


def test_edits_keep_ids_exact_and_work_near_the_edit(encoder, expected):
    draw = random.Random(7)
    text = prefix_bpe.EditedText(encoder, "It's one of the words   that we'll change.\n " * 40)
    for _ in range(600):
        start = draw.randint(0, len(text.text))
        end = min(len(text.text), start + draw.choice([0, 0, 1, 5]))
        new = "".join(draw.choices("aest 'l \n.9é", k=draw.choice([0, 1, 1, 6])))
        whole = text.text[:start] + new + text.text[end:]
        worked = text.replace(start, end, new)
        assert text.text == whole and text.ids == expected(whole)
        assert worked < 80
    text.append("'")
    text.append("ll  ")
    text.append("x")
    assert text.ids == expected(text.text)


def test_round_trip_of_documents(spark, encoder, expected, tmp_path):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, "a b", None), (3, TEXTS[3], "own")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = prefix_bpe.document_round_trips(spark, str(tmp_path)).collect()
    wanted = [(i, len(e := expected(t or "")), sha256(np.array(e, "<u4").tobytes()).hexdigest(), sha256((t or "").encode()).hexdigest())
              for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert prefix_bpe.encode_texts(docs.where("false"), encoder).count() == 0
