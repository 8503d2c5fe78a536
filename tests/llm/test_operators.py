"""Operators on small corpora, against brute force; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import (
    components, decontamination, jaccard_join, packing, personal_data, quality, secrets, sharding, substring_dedup,
    suffix_dedup, suffix_index, token_files, tokens,
)

SCHEMA = "doc_id long, text string, shard int, label string"
RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


BASE = prose(120)
TEXTS = [
    None, "", " \n\t ", "one", "One two", BASE, BASE, BASE.upper(), BASE + " tail", prose(300) + " " + BASE[:400],
    BASE[:350] + " " + prose(80), "aé b " * 90, prose(4000), "ab" * 300, prose(90),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, i, "x") for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_passages_that_start_earlier_are_removed(docs, nothing):
    found, seen = by_id(substring_dedup.remove_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert found[i].n_words == len(words) and found[i].n_removed == len(gone)
        assert found[i].text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("common", [1 << 14, 3, 2])
def test_strings_that_occur_twice_are_removed(docs, nothing, common):
    data = [(text or "").encode() for text in TEXTS]
    counts = Counter(t[k : k + 200] for t in data for k in range(len(t) - 199))
    found = by_id(suffix_dedup.remove_repeats(docs, common=common))
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if counts[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(found[i].data) == bytes(b for b, g in zip(t, gone) if not g)
        assert found[i].n_removed == gone.sum()
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_batches_added_to_an_index_give_the_result_of_one_run(spark, docs, nothing, tmp_path):
    index = suffix_index.SuffixIndex(spark, f"{tmp_path}/index")
    assert index.clean(nothing).count() == 0
    whole = docs.union(docs.where("doc_id in (0, 9, 14)"))
    parts = [whole.where(f"doc_id % 4 = {part}") for part in (1, 2, 0, 3)]
    before = nothing
    for part in [*parts, nothing]:
        index.add(part, before)
        before = before.union(part)
        assert sorted(index.clean(before).collect()) == sorted(suffix_dedup.remove_repeats(before).collect())
    sizes = [level["rows"] for level in index._state()["levels"]]
    assert all(a > 2 * b for a, b in zip(sizes, sizes[1:]))


def test_suffix_levels_find_matches_across_batches():
    index = suffix_dedup.SuffixLevels()
    batches = [np.array(x, np.uint64) for x in ([1, 2, 3], [4, 5], [3, 6], [7, 7], [1])]
    for batch in batches:
        index.add(batch)
    assert index.repeated().tolist() == [1, 3, 7]


def test_near_duplicates_match_brute_force(docs, nothing):
    found = by_id(jaccard_join.near_duplicates(docs, size=3, percent=90))
    words = [(text or "").encode().lower().split() for text in TEXTS]
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set() for w in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [
        (len(s), g) for s, g in zip(sets, group)
    ]
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {row.component for row in components.components(links).collect()} == {0, 100}


def test_token_files_and_sequences_hold_the_tokenizers_ids(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    token_files.write_token_files(docs, f"{tmp_path}/files", block_ids=500)
    found, start = by_id(token_files.read_token_files(spark, f"{tmp_path}/files")), 0
    for i, own in enumerate(ids):
        assert found[i].start == start and np.frombuffer(found[i].ids, "<u4").tolist() == [*own, 2]
        start += len(own) + 1
    pieces = packing.pack(docs).orderBy("doc_id", "start").collect()
    assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 for p in pieces)
    for i, own in enumerate(ids):
        assert np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == i), "<u4").tolist() == [*own, 1]
    assert packing.pack(nothing).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_any_range_of_packed_ids_can_be_read(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 100).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-100 * bits // 8)
    assert token_files.unpack_bits(packed, bits, 13, 77).tolist() == ids[13:77].tolist()


def test_shards_hold_every_row_once_and_grow_in_place(spark, docs, nothing, tmp_path):
    sharding.write_shards(docs, f"{tmp_path}/shards", 4, bucket_bytes=2000)
    rows = sharding.read_shards(spark, f"{tmp_path}/shards", docs.schema).collect()
    assert sorted(row.record.doc_id for row in rows) == list(range(len(TEXTS)))
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    moved = spark.range(500).select(sharding.shard_of("id", 4).alias("a"), sharding.shard_of("id", 5).alias("b"))
    assert moved.where("a != b and b != 4").count() == 0
    sharding.write_shards(nothing, f"{tmp_path}/none", 4)
    assert sharding.read_shards(spark, f"{tmp_path}/none", nothing.schema).count() == 0


def test_quality_measures_and_verdict(spark, docs, nothing):
    junk = [f"{word}### {word}&&&" for word in WORDS[:60]]
    lines = lambda: "\n".join(f"{prose(12).capitalize()}." for _ in range(8))
    rows = [(i, lines(), 0, "") for i in range(80)] + [(100 + i, " ".join(junk[i:] + junk[:i]), 0, "") for i in range(8)]
    kept = quality.keep_good(spark.createDataFrame(rows, SCHEMA))
    assert {row.doc_id for row in kept.collect()} == set(range(80))
    m = spark.createDataFrame([(0, "a b c a b c\nx #\nx #\n\n", 0, "")], SCHEMA).select(quality.measure("text").alias("m")).first().m
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (10, 10, 2, 1, 6)
    assert quality.keep_good(nothing).count() == 0


def test_edited_benchmark_items_are_found(spark, docs, nothing):
    item = prose(40)
    edited = item.split()
    edited[7], edited[22] = "changed", "words"
    rows = [(0, f"{prose(50)} {' '.join(edited)} {prose(50)}", 0, ""), (1, prose(200), 0, ""), (2, None, 0, "")]
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert [(row.doc_id, row.item_id) for row in found] == [(0, 5)]
    assert decontamination.find_leaks(nothing, items).count() == 0


def test_every_edited_copy_that_reaches_the_score_is_found(spark):
    """Copies with a tenth to a quarter of their words changed, and some with words put in."""
    draw = random.Random(8)
    items = [prose(n) for n in (15, 15, 18, 40, 40, 60)]
    copies = [(0, (5, 11)), (3, (4, 12, 20, 28, 36)), (1, (3, 7, 11))]
    copies += [(i, draw.sample(range(n), n // part)) for i, n in enumerate(map(len, map(str.split, items))) for part in (10, 6, 4)]
    rows = []
    for item, places in copies:
        words = items[item].split()
        for at in places:
            words[at] = "edited"
        rows.append(f"{prose(30)} {' '.join(words)} {prose(30)}")
    rows += [f"{prose(9)} {re.sub('( [^ ]+ [^ ]+)', r'\1 more', item)} {prose(9)}" for item in items]
    value = lambda text: np.array([hash(word) for word in text.split()])
    best = {(i, k): decontamination.align(value(item), value(row)) / (2 * len(item.split()))
            for i, row in enumerate(rows) for k, item in enumerate(items)}
    want = {key: score for key, score in best.items() if score >= 0.6}
    assert len(want) >= 20
    table = spark.createDataFrame([(i, row, 0, "") for i, row in enumerate([*rows, items[0]])], SCHEMA)
    found = decontamination.find_leaks(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(row.doc_id, row.item_id): row.score for row in found.collect()} == pytest.approx({**want, (len(rows), 0): 1.0})


def test_short_benchmark_items_are_found_in_long_documents(spark):
    rows = [(0, f"{prose(50)} Zebra quagga okapi {prose(50)}", 0, ""), (1, prose(100), 0, ""), (2, f"{prose(9)} tapir", 0, "")]
    items = spark.createDataFrame([(5, "zebra quagga okapi"), (6, "tapir")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert sorted((row.doc_id, row.item_id, row.score) for row in found) == [(0, 5, 1.0), (2, 6, 1.0)]


def test_the_pipeline_puts_sequences_of_one_length_together(spark, tmp_path):
    rows = [(i, "\n".join(f"{prose(12).capitalize()}." for _ in range(8)), 0) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in sequences.select("doc_id").distinct().collect()} == set(range(40))
    files = sequences.select("length", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("file").count().where("count > 1").count() == 0


def test_personal_data_and_its_repetitions(spark, nothing):
    text = "Call +1 (389) 555-5010 or jo@example.org from 10.0.0.300 or 10.0.0.3; card 4111 1111 1111 1111, 4111 1111 1111 1112."
    assert [(kind, text[a:b]) for kind, a, b in personal_data.match_patterns(text)] == [
        ("phone", "+1 (389) 555-5010"), ("email", "jo@example.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"),
    ]
    field = personal_data.Field(bias=-2.0, skip=4.0)
    base, more = personal_data.find("Mail +13895555010 today. Later: 13895555010, not 2024.", field)
    assert [kind for kind, _, _ in base] == ["phone"] and [span[0] for span in more] == ["phone"]
    assert personal_data.find_personal_data(nothing).count() == 0


def test_repeated_numbers_are_learned_wherever_they_are(spark):
    """Made-up phone numbers after many texts that have digits but no personal data."""
    rows = [(i, f"Room {i % 90} opens at {i % 12} sharp.", 0, "") for i in range(3000)]
    rows += [(3000 + i, f"Call +1389555{i:04} today, or +1389555{i:04} later.", 0, "") for i in range(100)]
    rows += [(4000, "Call +13895550999 today. Later: 13895550999, not 2024.", 0, "")]
    table = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = by_id(personal_data.find_personal_data(table))
    assert (found[4000].base, found[4000].spans) == ("phone:5:17", "phone:5:17,phone:32:43")
    assert by_id(personal_data.redact_texts(table))[4000].text == "Call <phone> today. Later: <phone>, not 2024."


def test_messages_between_like_tokens_find_numbers_written_otherwise():
    """Made-up phone numbers, later without their area code, and part numbers that look like them."""
    from dataclasses import replace

    draw = random.Random(8)
    number = lambda: (draw.randint(200, 999), draw.randint(200, 999), draw.randint(1000, 9999))
    texts = [f"Part {a}-{b}-{c} fits, so does {b}-{c}." for a, b, c in (number() for _ in range(300))]
    texts += ["Call +1 ({0}) {1}-{2} or +1 ({0}) {1}-{2}.".format(*number()) for _ in range(200)]
    model = personal_data.learn(texts)
    silent = replace(model, chain=0.0, skip=0.0)
    hits = {"model": 0, "silent": 0}
    for a, b, c in (number() for _ in range(100)):
        text = f"Call +1 ({a}) {b}-{c} today. Later: {a}-{b}-{c}, not part 389-{b}-1234."
        wanted = [("phone", text.index("Later: ") + 7, text.index(", not"))]
        hits["model"] += personal_data.find(text, model)[1] == wanted
        hits["silent"] += personal_data.find(text, silent)[1] == wanted
    assert hits["model"] >= 95 and hits["silent"] <= 5


def test_secrets_in_nested_layers(docs):
    import base64
    import zlib
    from urllib.parse import quote

    plain = "token=abcdefgh12"
    code = base64.b64encode(plain.encode()).decode()
    packed = base64.b64encode(zlib.compress(plain.encode())).decode()
    for layer in (code, base64.b64encode(code.encode()).decode(), packed, quote(plain, safe=""), quote(code + "==", safe="")):
        base, inner = secrets.find(f"see {layer} there")
        assert not base and ("assign", 4) in {span[:2] for span in inner}
    assert secrets.find("%2525 nothing %41 here") == ([], [])
    assert secrets.find_secrets(docs).where("spans != base").count() == 0


def test_secrets_in_layers_of_any_text():
    """Made-up credentials in layers that look compressed or hold control characters or other encodings."""
    import base64

    for plain in (b"x_api_key=abcdef123456", b"a=1\r\ntoken=abcdefgh12\r\n", "a\u00a0b token=abcdefgh12".encode(),
                  b"\x1b[1mtoken=abcdefgh12", "caf\u00e9 token=abcdefgh12".encode("latin-1")):
        code = base64.b64encode(plain).decode()
        assert secrets.find(f"see {code} there") == ([], [("assign", 4, 4 + len(code))])
    assert secrets.find("see " + "internationalization" * 3) == ([], [])


def test_secrets_anywhere_in_large_compressed_layers():
    """Made-up credentials, also where two pieces of the unpacked text meet."""
    import base64
    import gzip
    import zlib

    kinds = lambda data: [span[0] for span in secrets.find(base64.b64encode(data).decode())[1]]
    filler = "\u00e9 b\n".encode() * (5 << 20)
    assert kinds(zlib.compress(filler + b"token=abcdefgh12")) == ["assign"]
    assert kinds(gzip.compress(b"nothing here") + gzip.compress(b"token=abcdefgh12")) == ["assign"]
    for secret, kind in ((b"token = 'abcdefgh12'", "assign"), (b"AKIA" + b"Q7" * 8, "access"), (b"0123456789abcdef" * 2, "hex")):
        for before in range(0, len(secret) + 1, 3):
            assert kinds(zlib.compress(b"a " * (secrets.PIECE // 2 - 20) + b" " * (40 - before) + secret + b" b" * 99)) == [kind]


def test_searches_agree_with_plain_patterns_and_take_long_unbroken_texts():
    """Made-up addresses and encodings: what the plain patterns match, at any length."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    percent = re.compile(r"[!-~]*%[0-9A-Fa-f]{2}[!-~]*")
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices("ab@.-_%4F é", k=draw.randint(0, 25)))
        assert list(personal_data.match_emails(text)) == [m.span() for m in email.finditer(text)]
        assert [m.span() for m in secrets.PERCENT.finditer(text)] == [m.span() for m in percent.finditer(text)]
    long = "a" * 1_000_000
    base, _ = personal_data.find(f"{long} % joe@site.example", personal_data.Field())
    assert base == [("email", 1_000_003, 1_000_019)]
    assert secrets.find(f"{long} %zz") == ([("hex", 0, 1_000_000)], [])


def test_words_put_together_from_parts_have_the_tokenizers_ids():
    words, draw = tokens.Encoder(tokens.vocabulary_path()), random.Random(6)
    for _ in range(5000):
        text = "".join(draw.choices([*"aAéÉßİΣς.,;'*#1² \n”÷中", "'s", "ll", "\u0301"], k=draw.randint(0, 9)))
        assert words.encode(text.encode()).tolist() == tokens.encode_whole(words._tokenizer, text)
