import re

from eventlens.llm import exact_dedup, leaks, near_copies
from eventlens.operators.components import components

SCHEMA = "doc_id long, text string"
WORDS = [f"word{i}" for i in range(200)]


def test_equal_texts_differ_in_white_space_only(spark):
    rows = [(1, "a b"), (2, "ab\n"), (3, "a  b"), (4, "A b"), (5, None), (6, " \t"), (7, " "), (None, "x"), (8, "x"), (3, "a  b")]
    for support in (0.001, 0.3):  # with and without frequent digests
        out = exact_dedup.find_copies(spark.createDataFrame(rows, SCHEMA), support=support).collect()
        assert len(out) == len(rows)
        by_id = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in out}
        assert by_id == {1: (3, 4), 2: (3, 4), 3: (3, 4), 4: (4, 1), 5: (6, 2), 6: (6, 2), 7: (7, 1), None: (8, 2), 8: (8, 2)}
        assert sorted(r["doc_id"] for r in out if r["kept"]) == [3, 4, 6, 7, 8]


def test_dropping_copies_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x", 5), (2, "a", "y", 6), (3, None, None, None)], SCHEMA + ", lang string, n int")
    for own in (["lang", "n"], ["_winner", "_copies"], ["_digest", "_rank"], ["_first", "_beaten"], ["row", "short"]):
        named = docs.toDF("doc_id", "text", *own)
        for support in (0.001, 0.6):  # with and without frequent digests
            kept = exact_dedup.drop_copies(named, support=support)
            assert kept.columns == named.columns and {tuple(r) for r in kept.collect()} == {(1, "a", "x", 5), (3, None, None, None)}
    assert exact_dedup.drop_copies(docs.where("false")).count() == 0


def brute_components(rows):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_match_comparing_all_pairs(spark):
    rows = [(100 - k, " ".join(WORDS[k : k + 80])) for k in range(0, 60, 5)]  # a chain of overlapping texts
    rows += [(200, "One two"), (201, "one  TWO"), (202, "one two three"), (203, ""), (204, None), (205, " ".join(WORDS[:80] + ["end"]))]
    found = near_copies.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(rows)


def test_near_copies_of_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], SCHEMA)
    assert near_copies.similar_documents(docs.where("false")).count() == 0
    assert {r["doc_id"] for r in near_copies.keep_one_each(docs).collect()} == {None, 1}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 45), (9, 9)], "a long, b long")
    found = {r["vertex"]: r["component"] for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 45: 40, 50: 40}


def test_items_are_found_anywhere_in_long_texts(spark):
    item, other = " ".join(WORDS[:30]), " ".join(WORDS[100:112])
    filler = " ".join(f"filler{i}" for i in range(5000))
    docs = [(1, f"{filler} {item} {filler}"), (2, f"{other.upper()} {filler}"), (3, filler), (4, None), (5, ""),
            (6, f"{filler} {' '.join(WORDS[:14])}"), (7, " ".join(WORDS[2:30])), (None, other)]
    docs, items = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.leaks(docs, items).collect()} == {(1, 1), (2, 2), (7, 1), (None, 2)}
    assert {r["doc_id"] for r in leaks.drop_leaking(docs, items).collect()} == {3, 4, 5, 6}
    assert leaks.leaks(docs, items.where("false")).count() == 0


def test_items_of_few_words_are_found_inside_texts(spark):
    items = ["one", "Two words", "now three words", "these are four words", "and here there are five", "one one one one one one one"]
    filler = " ".join(f"filler{i}" for i in range(3000))
    docs = [(i, f"{filler} {item.upper()} {filler}") for i, item in enumerate(items)] + [(10, filler), (11, "words Two"), (12, "Two words"), (13, None)]
    found = leaks.leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {*((i, i) for i in range(6)), (5, 0), (12, 1)}
