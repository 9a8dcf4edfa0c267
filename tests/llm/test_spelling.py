import random
from collections import Counter

from eventlens.llm import spelling


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_error(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[word] = [form, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.append(root)
    return out


def test_index_finds_all_words_with_one_error():
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(900)})
    index = spelling.PositionIndex(words)
    for word in [*words, "aaaaaaaa", "b"]:
        assert [words[i] for i in spelling.members(index.one_error_from(word))] == [w for w in words if one_error(word, w)]


def test_variants_match_comparing_all_words(spark, monkeypatch):
    draw = random.Random(2)
    stems = ["".join(draw.choices("abcé", k=draw.randint(5, 9))) for _ in range(40)]
    tokens = []
    for _ in range(6000):  # made-up words with up to two slips
        word = draw.choice(stems[: draw.randint(1, 40)])
        for _ in range(draw.choice([0, 0, 1, 2])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", word[at] * 2]) + word[at + 1 :]
        tokens.append(word)
    texts = [" ".join(tokens[i : i + 50]).upper() for i in range(0, len(tokens), 50)] + [None, "", "12 ,,", "Straße"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = Counter(w for t in texts for w in spelling.words_of(t))
    wanted = brute_force({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert len({row[-1] for row in wanted.values()}) < len(wanted) > 300
    for limit in (spelling.SLICE, 7):  # with one index for many halves, and with halves in slices
        monkeypatch.setattr(spelling.near_words, "__defaults__", (limit,))
        found = spelling.spelling_variants(docs).collect()
        assert {r["word"]: [r["form"], r["n"], r["n_near"], r["form_n"], r["root"]] for r in found} == wanted


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.where("false")).count() == 0
