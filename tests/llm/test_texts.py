"""Operators that treat each text on its own: tokens, fingerprints, quality, language, placement."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from etalage.llm import byte_bpe, fingerprints, language_id, quality, sharding, token_files
from tests.llm.conftest import table

# Made-up texts with awkward characters, white space and repeats.
ODD_TEXTS = [None, "", " ", "a", "it's  we'll\n\n x", "naïve Ünï 字字 🙂🙂", "same text here", "same text here",
             "1234 $%& ...,, end.\n", "tab\tand\r\nreturn ", "x" * 3000, "word " * 4000]


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return byte_bpe.read_vocabulary(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(vocabulary),
                             special_tokens={})


def test_bpe_equals_the_library_and_decodes_back(spark, vocabulary, library):
    rows = table(spark, enumerate(ODD_TEXTS)).select("doc_id", byte_bpe.encode(vocabulary, F.col("text")).alias("ids"))
    rows = rows.select("doc_id", byte_bpe.unpack(F.col("ids")).alias("ids"), byte_bpe.decode(vocabulary, F.col("ids")).alias("raw"))
    for i, ids, raw in rows.collect():
        text = ODD_TEXTS[i] or ""
        assert ids == library.encode_ordinary(text)
        assert bytes(raw) == text.encode()


def test_bpe_stays_exact_under_edits(vocabulary, library):
    encoder, rng = byte_bpe.BytePairEncoder(byte_bpe.parse_ranks(vocabulary)), random.Random(5)
    for _ in range(200):
        text = byte_bpe.EditableText(encoder, "".join(rng.choices(" \n'abethrsé.0", k=rng.randrange(40))))
        for _ in range(4):
            start = rng.randrange(len(text.text) + 1)
            text.edit(start, min(len(text.text), start + rng.randrange(4)), "".join(rng.choices(" \n'aets.", k=rng.randrange(4))))
            assert text.ids == library.encode_ordinary(text.text)
        text.append(" there")
        assert text.ids == library.encode_ordinary(text.text)


def test_token_files_read_back_in_order(spark, tokenizers, tmp_path):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as file:
        token_files.write_tokens(table(spark, [(90 - 3 * i, t) for i, t in enumerate(ODD_TEXTS)]), file.read(), 2, str(tmp_path / "t"))
    start = 0
    for row in token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        expected = [*library.encode(ODD_TEXTS[(90 - row.doc_id) // 3] or "", add_special_tokens=False).ids, 2]
        assert (row.ids, row.start, row.n_tokens) == (expected, start, len(expected))
        start += len(expected)


def test_words_learned_together_equal_the_library(tokenizers):
    # Made-up texts: borders, marks, special tokens, letters that change with case or combine.
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    library.encode_special_tokens = True
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    rng = random.Random(3)
    parts = list("aÉΣς.,'!12 \n\t\x01\x00\u0301İß각😀") + ["<|endoftext|>", "'t"]
    texts = ["", " ", "\x01", " \x01 a \x01"] + ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    expected = [e.ids + [2] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts, 2)] == expected


def test_marks_after_a_word_make_no_new_words(tokenizers):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = ["before the slice", None, "sea!! SEA?? sea; sea:\nsüß, süß!!", "", "it's sea."]
    ids = encoder.encode_column(pa.array(texts).slice(1), 2).to_pylist()
    assert ids == [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts[1:]]
    assert sorted(w.decode() for w in encoder._words.to_pylist()) == ["", "!!", ",", ".", ":", ";", "??", "it's", "sea", "süß"]


@settings(max_examples=60, deadline=None)
@given(st.text("ab ", max_size=40), st.text("ab ", max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_common_extension_equals_walking(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    length = next((k for k, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))
    assert fingerprints.PrefixHashes(a).common_extension(i, fingerprints.PrefixHashes(b), j) == length


def test_fingerprints_compare_with_the_next_document(spark):
    texts = [*ODD_TEXTS, " ".join(f"word{i}" for i in range(300)), " ".join(f"other{i}" for i in range(300))]
    found = {r.doc_id: r for r in fingerprints.compare_edited(table(spark, enumerate(texts))).collect()}
    assert len(found) == len(texts)
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + plain[(i + 1) % len(plain)][:cut]
        assert found[i].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprints.fingerprint(text)
        assert found[i].edited_fingerprint == fingerprints.fingerprint(edited)
    assert found[6].near_next == 1 and found[12].near_edited > 0.4 > found[12].near_next
    assert fingerprints.compare_edited(table(spark, [])).count() == 0


def test_quality_learns_from_labels_and_scores_every_text(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices("the sea is calm and wide today".split(), k=30)) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    documents = table(spark, enumerate([*good, *bad, *ODD_TEXTS]))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(None, 1), (5, None), (900, 1)],
                                   "doc_id bigint, label int")
    model = quality.train(labels, documents, ["passages"])
    scores = dict(documents.select("doc_id", quality.quality_score(model, F.col("text"), F.col("passages"))).collect())
    assert all((scores[i] > 0.5) == (i < 60) for i in range(120) if i % 3 == 0)
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores.values())
    constant = quality.train(labels.limit(0), documents, ["passages"])
    assert documents.select(quality.quality_score(constant, F.col("text"), F.col("passages")).alias("s")).distinct().count() == 1


def test_pairwise_part_equals_the_double_sum():
    rng = np.random.default_rng(2)
    model = quality.Model(0.3, rng.normal(size=9), rng.normal(size=(9, 4)), 0)
    index, value = np.array([1, 4, 7, 8]), np.array([0.5, 1.0, 2.0, -1.0])
    pairs = sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert quality.raw_score(model, index, value) == pytest.approx(0.3 + model.weights[index] @ value + pairs)


def test_languages_and_texts_without_letters(spark):
    # Made-up sentences of two languages.
    known = [(i, "the cat and the dog went to the house", "en") if i % 2 else (i, "le chat et le chien sont dans la maison", "fr")
             for i in range(20)] + [(20, None, "en"), (21, "no language", None)]
    samples = language_id.language_samples(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    texts = ["The dog and the house", "la maison et le chien", None, "", "12 .. 7", "🙂", "the cat " * 5000]
    found = table(spark, enumerate(texts)).select("doc_id", language_id.predict_language(samples, F.col("text")).alias("p"))
    assert [r.p.lang for r in found.orderBy("doc_id").collect()] == ["en", "fr", "und", "und", "und", "und", "en"]
    assert language_id.LanguageParser({}).predict(["a"]) == (["und"], [0.0])


def test_samples_are_spread_over_whole_texts(spark):
    text = "".join(f"{i:08d}" for i in range(5000))
    rows = [(1, text, "long"), (2, "a" * 401, "short"), (3, "", "short"), (4, "b", "short"), (4, "b", "short")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    whole = language_id.language_samples(labelled)
    assert sorted(whole["long"].split("\n")) == [text[i:i + 400] for i in range(0, len(text), 400)]
    assert sorted(whole["short"].split("\n")) == ["", "a", "a" * 400, "b", "b"]
    few = language_id.language_samples(labelled, 4000)["long"].split("\n")
    assert len(few) == 10 and max(text.index(part) for part in few) > 20_000


def test_transitions_keep_every_step_of_an_automaton():
    rng = random.Random(5)
    steps = language_id.suffix_automaton([3 + int(rng.paretovariate(0.5)) % 500 for _ in range(3000)])
    packed = language_id.Transitions(steps, 503)
    every = np.arange(503)
    for state in range(0, len(steps), 7):
        assert packed.follow(np.full(503, state), every).tolist() == [steps[state].get(c, -1) for c in range(503)]


def test_phrases_equal_greedy_matching():
    sample, rng = "abracadabra banana", random.Random(4)
    parser = language_id.LanguageParser({"x": sample})
    for _ in range(100):
        text, at, phrases = "".join(rng.choices("abrcdn", k=rng.randrange(1, 60))), 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in sample:
                size += 1
            at, phrases = at + size, phrases + 1
        assert parser.phrases([text])[0][0, 0] == phrases


def test_placement_is_even_stable_and_by_key(spark):
    shards = [f"s{i}" for i in range(10)]
    full, fewer = sharding.lookup_table(shards, 5003), sharding.lookup_table(shards[:-1], 5003)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(full, fewer) if a != 9]) < 0.1
    placed = sharding.place(table(spark, [(i % 50 or None, "t") for i in range(100)]), ["doc_id"], shards, 5003, into="class_id")
    assert placed.count() == 100 and placed.select("doc_id", "class_id").distinct().count() == 50
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 5000)
