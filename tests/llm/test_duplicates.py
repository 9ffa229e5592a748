"""De-duplication and decontamination against brute force over all pairs of small rows."""

import random
import re

import pytest

from tessera.llm import decontamination, line_dedup, near_dedup
from tessera.llm.components import connected_components
from tessera.llm.similar import in_blocks

WORDS = [f"w{k}" for k in range(400)]


def classes(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies(spark):
    """Invented word salads: a large group of edited copies, small groups, exact copies and odd rows."""
    draw, texts = random.Random(8), [None, "", " \n", "one", "one", "One", "a b c", "a b c d e f g", "z " * 20_000]
    for size in (60, 5, 3, 1, 1):
        base = draw.choices(WORDS, k=90)
        for _ in range(size):
            own = list(base)
            for _ in range(draw.randint(0, 3)):
                own[draw.randrange(90)] = draw.choice(WORDS)
            texts.append(" ".join(own))
    rows = [(t, k * 3 % 1000, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], ("one", None, "x", "y")], "text string, doc_id long, id string, component string")


def test_near_duplicates_equal_all_pairs(copies):
    sets = {r["doc_id"]: shingles(r["text"]) for r in copies.where("doc_id is not null").collect()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b]))]
    expected = classes(sorted(sets), links)
    for row in near_dedup.near_duplicates(copies).collect():
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), expected[row["doc_id"]])
            assert row["kept"] == (row["doc_id"] == row["component_id"])
    assert near_dedup.near_duplicates(copies.limit(0)).count() == 0
    assert near_dedup.without_near_duplicates(copies).columns == copies.columns


def test_one_row_of_each_group_of_copies_stays(spark):
    draw = random.Random(5)
    a, b, c, d = (" ".join(draw.choices(WORDS, k=60)) for _ in range(4))
    rows = [(None, a, 1), (None, f"{b} end", 2), (3, b, 3), (5, c, 4), (5, f"{b} last", 5), (7, d, 6), (7, d, 6), (None, f"{a} end", 7), (8, "", 8), (9, None, 9)]
    left = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted(r["n"] for r in left if r["n"] not in (1, 7)) == [3, 4, 6, 8, 9]
    assert len([r for r in left if r["n"] in (1, 7)]) == 1


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(3, 3), (5, None), (9, 2), (2, 9)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 2 for k in [2, *range(7, 60)]}


def test_every_pair_of_a_large_group_meets(spark):
    units = in_blocks(spark.range(23).selectExpr("1L as group", "id"), block=5).collect()
    together = {}
    for u in units:
        together.setdefault((u["low"], u["high"]), set()).add(u["id"])
    assert all(any({a, b} <= unit for unit in together.values()) for a in range(23) for b in range(a))
    assert max(map(len, together.values())) < 23


def test_one_of_each_group_of_lines_stays(spark):
    line = "The quick brown fox jumps over the lazy dog near the river bank today"
    rows = [
        (2, f"{line}\nunlike anything else in here\n\n{line}", 9), (1, f"first of all\n{line.replace('today', 'todax')}", 9), (3, "  \n\n", 4), (4, None, None),
        (5, "", 0), (6, "FIRST of all", 9), (2, "another text under a known id", 9), (7, "solo\r", 5),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    removed = {(r["doc_id"], r["n_lines"]): r["removed"] for r in line_dedup.repeated_lines(docs).collect()}
    assert removed == {(2, 4): [0, 3], (1, 2): [], (3, 3): [], (4, 1): [], (5, 1): [], (6, 1): [0], (2, 1): [], (7, 1): []}
    left = {(r["doc_id"], r["text"], r["n_chars"]) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left == {(2, "unlike anything else in here\n", 29), *((a, b, c) for a, b, c in rows if a != 6 and (a, c) != (2, 9)), (2, "another text under a known id", 9)}
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_with_a_change_in_the_middle_are_linked(spark):
    draw = random.Random(3)
    lines = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in range(29, 110)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(f"{x[:len(x) // 2]}7{x[len(x) // 2 + 1:]}" for x in lines))], "doc_id long, text string")
    assert {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(docs).collect()} == {1: [], 2: list(range(len(lines)))}


def test_leaked_items_are_found(spark):
    draw = random.Random(2)
    items = [(k, " ".join(draw.choices(WORDS, k=n))) for k, n in enumerate((20, 35, 50, 50, 3))]
    words = items[2][1].split()
    edited = " ".join([*words[:25], "changed", *words[26:]])
    other = lambda n: " ".join(draw.choices(WORDS, k=n))
    docs = [(1, f"{other(80)} {items[1][1].upper()}! {other(30)}"), (2, edited), (3, other(300)), (4, None), (5, ""), (6, f"{other(40)} {items[0][1].replace(' ', ', ')} {items[3][1]}"), (7, " ".join(words[:20]))]
    docs, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (9, None), (10, ""), items[0]], "item_id long, text string")
    for characters in (16_000_000, 100):
        found = {r["doc_id"]: r["items"] for r in decontamination.benchmark_leaks(docs, bench, characters=characters).collect()}
        assert found == {1: [1], 2: [2], 3: [], 4: [], 5: [], 6: [0, 3], 7: []}
    assert {r["doc_id"] for r in decontamination.without_benchmark_leaks(docs, bench).collect()} == {3, 4, 5, 7}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).where("size(items) > 0").count() == 0
