"""Document operators on small rows, against plain Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeload.llm import bpe, fingerprints, packing, pii, quality, similarity, substrings, vectors, words
from lakeload.llm.grouped import runs

DOCS = "doc_id long, text string, low string, id string"


def _words(rng, n):
    return ["".join(rng.choices("abcde", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, short, very long."""
    rng = random.Random(4)
    base = [_words(rng, rng.randint(15, 120)) for _ in range(25)]
    rows = [" ".join(w) for w in base]
    rows += [rows[3], rows[3], " ".join([*base[5][:-1], "new"]), " ".join(base[6][:30] + base[7][:30])]
    rows += [None, "", " \n\t", "one", "one", "a " * 4000, " ".join(_words(rng, 30_000))]
    return list(enumerate(rows, 1))


def _frame(spark, texts):
    # Further columns with names that the operators use themselves.
    rows = [(i, t, "x", None) for i, t in texts]
    return spark.createDataFrame([*rows, (None, "text without an id", None, None)], DOCS)


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {i: _shingles(t) for i, t in texts}
    links = {
        i: {j for j, b in sets.items() if i != j and a and b and len(a & b) / len(a | b) >= 0.8} for i, a in sets.items()
    }
    got = {r["doc_id"]: r for r in similarity.near_duplicate_documents(_frame(spark, texts)).collect()}
    assert len(got) == len(texts) + 1 and got[None]["kept"] and got[None]["component_id"] is None
    for i, found in links.items():
        assert got[i]["n_links"] == len(found)
        assert got[i]["component_id"] == min({i, *found}) and got[i]["kept"] == (i == min({i, *found}))


def test_repeated_rows_count_as_copies(spark):
    rows = [(1, "a b c d e f", None, None)] * 2 + [(2, "a b c d e f", None, None)]
    got = similarity.near_duplicate_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["n_links"], r["component_id"]) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 10)
    words = _words(random.Random(1), 100)
    rows = [(i, " ".join([*words, str(i)]), None, None) for i in range(45)]
    got = similarity.near_duplicate_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(44, 0)}


def test_passages_equal_brute_force(spark, texts):
    first = {}
    for i, t in texts:
        words = (t or "").split()
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    got = {r["doc_id"]: r for r in substrings.remove_repeated_passages(_frame(spark, texts)).collect()}
    assert got[None]["kept_text"] == "text without an id" and got[1]["low"] == "x"
    for i, t in texts:
        words = (t or "").split()
        covered = {
            at + n for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for n in range(13)
        }
        assert got[i]["kept_text"] == " ".join(w for n, w in enumerate(words) if n not in covered)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(covered))


@pytest.mark.parametrize("probed", [1, 1000])
def test_texts_around_a_common_sentence_are_dealt_out(spark, monkeypatch, probed):
    monkeypatch.setattr(substrings, "PROBED_DOCUMENTS", probed)
    monkeypatch.setattr(substrings, "ANCHOR_PARTS", 10)
    searched = substrings._searched

    def in_small_groups(window):
        search = searched(window)

        def checked(batches):
            batches = list(batches)
            assert all(group.num_rows <= 10 for group in runs(iter(batches), "anchor"))
            return search(iter(batches))

        return checked

    monkeypatch.setattr(substrings, "_searched", in_small_groups)
    rng = random.Random(6)
    sentence = _words(rng, 9)
    rows = [" ".join([*(f"{w}{i}" for w in _words(rng, 15)), *sentence, *_words(rng, 15)]) for i in range(100)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(rows + rows[:50])], DOCS)
    got = {r["doc_id"]: r["kept_text"] for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == dict(enumerate(rows + [""] * 50))


def test_words_are_hashed_at_once_as_the_library_does(monkeypatch):
    rng = random.Random(9)
    parts = ["".join(rng.choices("abé日\0\x85", k=size)) for size in range(70) for _ in range(3)]
    made_up = [None, "", " \t", *("".join(p + rng.choice(" \t\n\v\f\r") for p in parts[n : n + 7]) for n in range(0, 210, 7))]
    split = [(t or "").encode().split() for t in made_up]
    expected = [xxhash.xxh64_intdigest(w) for text in split for w in text]
    single, digest = [], xxhash.xxh64_intdigest
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda word: single.append(word) or digest(word))
    hashes, owner = words.word_hashes(made_up)
    assert hashes.tolist() == expected and owner.tolist() == [n for n, text in enumerate(split) for _ in text]
    assert all(len(word) >= 32 for word in single)


@pytest.mark.parametrize("rows_at_once", [1, 3, 100])
def test_anchors_share_an_index_but_are_never_split(monkeypatch, rows_at_once):
    monkeypatch.setattr(substrings, "SHARD_WORDS", 60)
    built, index = [], substrings.PassageIndex
    monkeypatch.setattr(substrings, "PassageIndex", lambda *a: built.append(len(a[0])) or index(*a))
    # Anchors with one, five and two parts; each part is one passage of 13 words that two documents hold.
    anchors = [1, 2, 3, 3, 3, 3, 3, 4, 5, 5, 6]
    texts = [np.arange(13 * n, 13 * n + 13, dtype="<u4").tobytes() for n in range(len(anchors))]
    ids = list(range(len(anchors)))
    rows = pa.table(
        {"anchor": anchors, "content": ids, "words": pa.array(texts, pa.binary()), "first_id": ids, "last_id": [99] * len(ids)}
    )
    found = pa.Table.from_batches(substrings._searched(13)(iter(rows.to_batches(rows_at_once))))
    assert found.to_pydict() == {"anchor": anchors, "content": ids, "earliest": [[n] for n in ids]}
    assert built == [28, 70, 56]


def test_spacing_can_be_kept(spark):
    passage = " ".join(_words(random.Random(2), 20))
    rows = [(1, passage, None, None), (2, f"first\n\n{passage}\nlast  line", None, None)]
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, DOCS), keep_spacing=True).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == {1: passage, 2: "first\n\nlast  line"}


def test_passages_of_documents_with_negative_ids(spark):
    passage = " ".join(_words(random.Random(7), 20))
    rows = [(i, f"{passage} {i}", None, None) for i in (-(2**63), -7, -1, 0, 5)]
    got = substrings.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == {i: t if i == -(2**63) else str(i) for i, t, *_ in rows}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    table = [*rng.normal(size=(300, 16)), *(centre + 0.08 * rng.normal(size=(60, 16))), centre, centre, 2 * centre]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {
        r["vec_id"]: r
        for r in vectors.near_duplicate_vectors(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        ).collect()
    }
    units = np.array(table) / np.linalg.norm(table, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert [got[i]["n_links"] for i in range(len(table))] == expected.tolist()
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def test_vectors_that_meet_in_several_leaves_are_linked_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 40)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    table = np.repeat(centres, 10, axis=0) + 0.03 * rng.normal(size=(400, 12))
    # Short vectors stand for padded ones; ids may be null or come twice.
    table[:10, 9:] = 0
    rows = [(i, [float(x) for x in v[: 9 if i < 10 else 12]]) for i, v in enumerate(table)]
    odd = [(None, rows[20][1]), rows[30]]
    got = vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    ).collect()
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    links[30:40] += 1
    assert len(got) == 402 and found.pop(None) == (0, None)
    assert found == {i: (n, i - i % 10) for i, n in enumerate(links.tolist())}


def test_vectors_are_taken_from_columns():
    column = pa.array([[9.0], [3.0, 4.0], [-2.0], [0.0, 5.0]], pa.list_(pa.float32()))
    expected = [[0.6, 0.8], [-1, 0], [0, 1]]
    assert np.allclose(vectors.unit_vectors(column.slice(1), 2), expected)
    assert np.allclose(vectors.unit_vectors(pa.chunked_array([column.slice(1, 1), column.slice(2)]), 2), expected)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_bpe_equals_the_library_and_follows_edits(spark, texts, tokenizers):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = bpe.PrefixEncoder(bpe.read_ranks(file.read()))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    odd = ["  a  b \n c\n\n d ", "Ça va? 日本語 テキスト 12,5", "x\x1cy <|endoftext|> don't", "z" * 500]
    rows = [*texts, *enumerate(odd, 1000)]
    encode, decode = bpe.codec(spark, path)
    got = _frame(spark, rows).select("doc_id", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
    found = {r["doc_id"]: r for r in got}
    at_once = _frame(spark, rows).select("doc_id", bpe.round_trip(spark, path)("text").alias("e")).select("doc_id", "e.*")
    assert {r["doc_id"]: (r["ids"], r["decoded"]) for r in at_once.collect()} == {i: (r["ids"], r["back"]) for i, r in found.items()}
    for i, t in rows:
        if t is None:
            assert found[i]["ids"] is None
        else:
            assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode_ordinary(t)
            assert bytes(found[i]["back"]) == t.encode()

    rng = random.Random(6)
    data = "".join(rng.choices("etaoinshr", k=400)).encode()
    table = encoder.prefixes(data[:300])
    assert encoder.prefixes(data, table) == encoder.prefixes(data)
    changed, edited = encoder.edited(data, encoder.prefixes(data), 120, 130, b"tion")
    assert changed == data[:120] + b"tion" + data[130:] and edited == encoder.prefixes(changed)


def test_packing_places_every_token_once(spark, texts, tokenizers):
    library = pytest.importorskip("tokenizers").Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = library.from_file(path)
    pieces = packing.pack_documents(_frame(spark, texts), path).toPandas()
    for i, t in texts:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = whole.encode(t or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 4096


def test_balanced_parts_hold_all_items():
    sizes = np.random.default_rng(1).integers(1, 900, 400)
    parts = packing.packed(sizes, 4096)
    sums = np.bincount(parts, sizes)
    assert sums.max() <= 4096 and len(sums) <= 1.03 * sizes.sum() / 4096 + 1


def test_fingerprints_keep_the_winnowing_guarantee(spark, texts):
    rows = _frame(spark, texts).withColumn("chosen", fingerprints.chosen_grams(F.col("text"))).collect()
    found = {r["doc_id"]: {g["hash"] for g in r["chosen"]} for r in rows}
    assert found[4] == found[26] and not found[30] and not found[31]
    # Documents 7 and 29 share 30 words, far more than a window needs.
    assert found[7] & found[29] and found[8] & found[29]
    for row in rows:
        at = [g["position"] for g in row["chosen"]]
        assert at == sorted(at) and all(b - a <= fingerprints.WINDOW for a, b in zip(at, at[1:]))


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(2)
    features = rng.random((3000, len(quality.FEATURES)))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 4] > 0.5)).astype(float)
    model = quality.fit(features[:2000], labels[:2000])
    assert ((model.scores(features[2000:]) >= 0.5) == labels[2000:]).mean() > 0.9
    assert quality.fit(features[:0], labels[:0]).scores(features[:3]).tolist() == [0.5] * 3


def test_personal_data_patterns_and_masking(spark):
    # Invented addresses and numbers; the card number is a published test number.
    text = "é write to ann.b@mail.example.org or +1 (017) 555-7713, host 10.0.0.256 or 10.0.0.25, 4111 1111 1111 1111."
    kinds = [(pii.KINDS[k], text[s:e]) for k, s, e in pii.pattern_spans(text)]
    assert kinds == [
        ("email", "ann.b@mail.example.org"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"),
    ]
    rng = random.Random(8)
    known = [f"call +1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}".split(" ", 1)[1] for _ in range(40)]
    model = pii.SpanModel().fit([*known, *(f"{rng.randint(1, 9)}.{n}" for n in range(1000, 1040))])
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "chapter 1. nothing 12 here")], "doc_id long, text string")
    spans, mask = pii.personal_data(spark, model)
    got = {r["doc_id"]: r["text"] for r in docs.select("doc_id", mask("text", spans(F.coalesce("text", F.lit("")))).alias("text")).collect()}
    assert got[1] == "é write to <email> or <phone>, host 10.0.0.256 or <ip>, <card>." and got[2] is None
    assert got[3] == "" and got[4] == "chapter 1. nothing 12 here"
    at_once = docs.select("doc_id", pii.personal_data_masked(spark, model)("text").alias("text"))
    assert {r["doc_id"]: r["text"] for r in at_once.collect()} == got


def test_masking_in_the_pipeline_takes_one_python_step(spark, tmp_path):
    # Made up for this test; the card number is a published test number.
    rows = [(n, f"call +1 (017) 555-{7000 + n} or pay 4111 1111 1111 1111", 50) for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked = corpus_pipeline.mask_personal_data(spark, docs, str(tmp_path))
    assert {r["text"] for r in masked.collect()} == {"call <phone> or pay <card>"}
    plan = masked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def _card(rng):
    """An invented card number whose last digit checks the others."""
    first = "".join(rng.choices("0123456789", k=15))
    return next(first + d for d in "0123456789" if pii.passes_luhn(first + d))


def test_personal_data_in_forms_that_no_pattern_takes():
    # Invented numbers throughout.
    rng = random.Random(12)
    phones = [f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}" for _ in range(40)]
    plain = [f"{rng.randint(10**15, 10**16 - 1)}" for _ in range(40)]
    model = pii.SpanModel().fit([*phones, *(_card(rng) for _ in range(40)), *(p for p in plain if not pii.passes_luhn(p))])
    found = wrong = 0
    for _ in range(100):
        card = _card(rng)
        sign = rng.choice(pii.SEPARATORS)
        grouped = sign.join(card[n : n + 4] for n in range(0, 16, 4))
        phone = sign.join([f"+{rng.randint(1, 99)}", str(rng.randint(100, 999)), str(rng.randint(100, 999)), str(rng.randint(1000, 9999))])
        text = f"card {grouped}, or call {phone} today"
        assert not pii.pattern_spans(text)
        found += [(pii.KINDS[k], text[s:e]) for k, s, e, _ in pii.all_spans(text, model)] == [("card", grouped), ("phone", phone)]
        invalid = grouped[:-1] + str((int(grouped[-1]) + 5) % 10)
        clean = f"part {invalid} of 2024/{rng.randint(10, 12)}/17 12:{rng.randint(10, 59)}:07 in 12/{rng.randint(1000, 9999)}, 3.{rng.randint(1000, 9999)}"
        wrong += bool(pii.all_spans(clean, model))
    assert found >= 95 and wrong == 0


def test_base_spans_equal_the_plain_patterns():
    def plain(text):
        def kept(pattern, test=lambda found: True):
            return [m.span() for m in re.finditer(pattern, text) if test(m[0])]

        def count(found):
            return sum(c.isdigit() for c in found)

        return [
            kept(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            kept(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
            kept(r"[0-9]([ -]?[0-9])+", lambda f: 16 <= count(f) <= 19 and pii.passes_luhn(re.sub("[ -]", "", f))),
            kept(r"\+[0-9][ ().0-9-]+[0-9]", lambda f: 8 <= count(f) <= 15),
        ]

    rng = random.Random(13)
    for _ in range(20_000):
        text = "".join(rng.choices(["1", "25", "4111", "0", ".", ".", "-", " ", "@", "a", "+", "(", "é"], k=rng.randint(1, 24)))
        assert [[(s, e) for k, s, e in pii.pattern_spans(text) if k == kind] for kind in range(4)] == plain(text)


def test_addresses_may_have_many_leading_zeros():
    text = "0" * 5000 + ".1.1.1"
    assert (1, 0, len(text)) in pii.pattern_spans(text)


def test_long_texts_without_spaces_take_linear_time():
    for text in ("1" * 200_000 + "@", "a" * 200_000 + "@", "1." * 100_000):
        pii.all_spans(text, pii.SpanModel())


def test_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([], DOCS)
    assert similarity.near_duplicate_documents(docs).count() == 0
    assert substrings.remove_repeated_passages(docs).count() == 0
    assert packing.pack_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality_model(docs, labels).scores(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]
    assert not pii.fit_span_model(docs).weights.any()
