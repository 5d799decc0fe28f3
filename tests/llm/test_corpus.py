"""Operators that compare documents with each other, against brute force on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from etalage.llm import decontamination, line_dedup, near_duplicates, repeated_passages
from etalage.llm.components import linked_classes
from tests.llm import brute
from tests.llm.conftest import table


def passages(seed: int, n: int = 40) -> dict[int, str | None]:
    """Texts of few different words, so that long runs repeat within and across documents."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choices("abcdef", k=rng.randrange(5, 40))) for _ in range(6)]
    texts = {3 * i: "\n".join(rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices("abcdefgh", k=12))
                              for _ in range(rng.randrange(6))) for i in range(n)}
    return texts | {1: None, 2: "", 4: "a  b\tc", 5: texts[3], 7: "a " * 300}


def test_repeated_passages_equal_brute_force(spark):
    texts = passages(1)
    found = repeated_passages.remove_repeated(table(spark, texts.items()), window=12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == brute.kept_without_repeats(texts, 12)
    assert repeated_passages.remove_repeated(table(spark, [])).count() == 0
    unnamed = repeated_passages.remove_repeated(table(spark, [(None, "a " * 60), (1, "a " * 60)])).collect()
    assert all(r.n_removed == 0 for r in unnamed)


def test_benchmark_passages_equal_brute_force(spark):
    texts = passages(2) | {100: "Éa É, a-b: C d e f"}
    items = {"10": texts[6], "9": "A b, c", "8": "h", "7": "", "6": None, "5": "é a", "4": texts[9]}
    rows = spark.createDataFrame([*items.items(), (None, "a b"), ("9", "A b, c")], "item_id string, text string")
    found = decontamination.mark_passages(table(spark, texts.items()), rows)
    assert found.columns == ["doc_id", "text", "class_id", "lang", "passages"]
    got = {r.doc_id: (r.passages.n_words, r.passages.hits, r.passages.items) for r in found.collect()}
    assert got == brute.shared_passages(texts, items, 10)
    clean = decontamination.mark_passages(table(spark, texts.items()), rows.limit(0))
    assert clean.where(F.size("passages.hits") > 0).count() == 0 and clean.count() == len(texts)


def test_similar_documents_share_a_class(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=120)) for _ in range(30)]
    texts = dict(enumerate(base)) | {100: base[4], 101: base[5] + " more", 102: "first " + base[5], 103: None, 104: "",
                                     105: "two words", 106: "two words", 107: " ".join(base[6].split()[:60])}
    texts |= {200 + i: base[7] + f" end{i}" for i in range(60)}
    found = {r.doc_id: r for r in near_duplicates.join_similar(table(spark, texts.items())).collect()}
    classes = {i: r.class_id for i, r in found.items()}
    expected = {4: 4, 100: 4, 5: 5, 101: 5, 102: 5, 105: 105, 106: 105, 7: 7} | {200 + i: 7 for i in range(60)}
    assert classes == expected
    assert found[101].n_links == 2 and found[100].n_links == 0
    assert near_duplicates.join_similar(table(spark, [])).count() == 0


@pytest.mark.parametrize("block", [16, 512])
def test_every_pair_of_a_large_group_is_compared(spark, block):
    """Texts on one template, too different but for a few close pairs, and many texts that are all alike."""
    rng = random.Random(8)
    template = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(0, 160, 2):
        words = list(template)
        for k in rng.sample(range(5, 195), 4):
            words[k] = f"own{i}at{k}"
        texts[i] = " ".join(words)
        if i % 8 == 0:
            texts[i + 1] = texts[i] + f" end{i}"
    alike = " ".join(f"v{i}" for i in range(100))
    texts |= {i: f"{alike} end{i}" for i in range(300, 420)}
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    expected = {i: sum(len(x & y) / len(x | y) >= 0.8 for j, y in sets.items() if j != i) for i, x in sets.items()}
    found = near_duplicates.join_similar(table(spark, texts.items()), block=block).collect()
    assert {r.doc_id: r.n_links for r in found} == {i: n for i, n in expected.items() if n}


def test_prefixes_shorten_until_the_recall_is_met():
    length = near_duplicates.prefix_length(0.8, 16, 8, 0.995)
    assert 1 - (1 - 0.8 ** length) ** 16 >= 0.995 > 1 - (1 - 0.8 ** (length + 1)) ** 16


def test_classes_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 55), (55, 60), (70, 70)]
    found = dict(linked_classes(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 55: 50, 60: 50}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = line[:i] + rng.choice(["", "z", "é"]) + line[i + rng.randrange(2):]
    return line


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_banded_distance_equals_the_full_table(edits):
    rng = random.Random(edits)
    for _ in range(1500):
        a = "".join(rng.choices("abz", k=rng.randrange(12)))
        b = edited(rng, a, rng.randrange(5))
        assert line_dedup.within_edits(a, b, edits) == (distance(a, b) <= edits)


@pytest.mark.parametrize("block", [3, 512])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, block):
    """The made-up lines include a large group that are nearly alike, dealt into many blocks or one."""
    monkeypatch.setattr(line_dedup.line_neighbours, "__defaults__", (line_dedup.EDITS, line_dedup.SHORTEST, block))
    rng = random.Random(9)
    stock = ["".join(rng.choices("abcde fg", k=rng.randrange(15, 50))) for _ in range(12)]
    texts = {i: "\n".join(edited(rng, rng.choice(stock), rng.randrange(4)) for _ in range(rng.randrange(6))) for i in range(40)}
    texts |= {60 + i: f"line {i} of a large group that differs in its number" for i in range(90)}
    texts |= {50: None, 51: "", 52: "\n \n", 53: "short\nshort", 54: "shorx"}
    lines = [(d, n, line) for d, t in sorted(texts.items()) for n, line in enumerate((t or "").split("\n")) if line.strip(" ")]
    expected = {}
    for k, (d, n, line) in enumerate(lines):
        near = {o for _, _, o in lines if o != line and min(len(o), len(line)) >= 20 and distance(o, line) <= 2}
        expected[d, n] = len(near), any(o == line or o in near for _, _, o in lines[:k])
    found = line_dedup.find_repeated_lines(table(spark, texts.items())).collect()
    assert {(r.doc_id, r.line_no): (r.n_links, r.repeated) for r in found} == expected


def test_stock_lines_go_and_copies_stay_whole(spark):
    stock = "All rights reserved by the makers of this page."
    texts = {1: f"{stock}\nfirst own line\nsecond own line", 2: f"another text\n{stock}x\nwith more to say", 4: None,
             3: f"{stock}\nfirst own line\nsecond own line"}
    rows = line_dedup.drop_repeated_lines(table(spark, texts.items()))
    assert rows.columns == table(spark, []).columns
    assert {r.doc_id: r.text for r in rows.collect()} == texts | {2: "another text\nwith more to say"}
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_repeated_lines_go_whatever_their_share(spark):
    menus = {i: "\n".join(f"menu entry {word} of the {page}" for word in ("home", "contact", "basket"))
             for i, page in ((1, "shop"), (2, "magazine"))}
    own = "a line that only this page has"
    texts = menus | {3: f"{menus[1]}\n{menus[2]}\n{own}", 4: "\n".join(["said over and over again"] * 5),
                     5: menus[1].split("\n")[0]}
    rows = line_dedup.drop_repeated_lines(table(spark, texts.items())).collect()
    assert {r.doc_id: r.text for r in rows} == menus | {3: own, 4: "said over and over again", 5: ""}


def test_a_near_copy_stays_whole_for_the_near_duplicate_join(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(10)]
    texts = {1: "\n".join(lines), 2: "\n".join([*lines[:9], "an ending of its own"])}
    rows = line_dedup.drop_repeated_lines(table(spark, texts.items())).collect()
    assert {r.doc_id: r.text for r in rows} == texts
