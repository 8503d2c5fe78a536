"""Vector codes, hard negatives and fingerprint groups against brute force; all rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlens.llm import golay, hard_negatives, simhash, vector_codes

VECTOR_DDL = "vec_id long, embedding array<float>, label int, code string, key int"


def vector_rows(n: int, length: int, seed: int) -> list[tuple]:
    random_ = np.random.default_rng(seed)
    values = random_.normal(size=(n, length)).astype(np.float32)
    values[: n // 3, : length // 2] = values[0, : length // 2]  # many beginnings alike
    values[n // 3 : n // 2] = values[-1]  # a large group of copies
    labels = random_.integers(0, 3, n)
    rows = [(i, v.tolist(), int(label), "x", 0) for i, (v, label) in enumerate(zip(values, labels))]
    rows[5] = (5, rows[5][1], None, None, None)
    odd = [
        (n, None, 1), (n + 1, [], 1), (n + 2, [None] * length, 1), (n + 3, [float("nan")] * length, 1),
        (n + 4, [float("-inf")] + [0.0] * (length - 1), 1), (n + 5, [1.0], 1),
    ]
    return rows + [(*row, "x", 0) for row in odd] + [rows[7]]


def usable(rows: list[tuple], length: int) -> list[tuple]:
    return [
        row for row in rows
        if row[1] and len(row[1]) == length and all(x is not None and np.isfinite(x) for x in row[1])
    ]


def test_vector_codes_match_plain_rounds(spark):
    rows = vector_rows(300, 12, 1)
    df = spark.createDataFrame(rows, VECTOR_DDL).repartition(5)
    found, books = vector_codes.compress(df, parts=3, entries=6, rounds=4)
    kept = sorted(usable(rows, 12), key=lambda row: row[0])
    values = np.floor(np.array([row[1] for row in kept], np.float32).astype(float) * 4096).astype(int)
    codes, errors = [], np.zeros(len(kept), int)
    for part in range(3):
        own = values[:, part * 4 : part * 4 + 4]
        entries = own[:6].copy()
        for last in [False] * 4 + [True]:
            distances = ((own[:, None] - entries) ** 2).sum(axis=2)
            chosen = distances.argmin(axis=1)
            for k in set(chosen) if not last else ():
                entries[k] = own[chosen == k].sum(axis=0) // (chosen == k).sum()
        assert books[part].tolist() == entries.tolist()
        codes.append(chosen)
        errors += distances.min(axis=1)
    expected = sorted((row[0], bytes(map(int, code)).hex(), int(e)) for row, code, e in zip(kept, zip(*codes), errors))
    assert sorted((row.key, row.code, row.error) for row in found.collect()) == expected
    assert vector_codes.compress(df.where("vec_id < 0"))[0].count() == 0


def brute_negatives(rows: list[tuple], anchors: list[tuple]) -> list[tuple]:
    def score(a, b):
        return int((np.floor(np.array(a[1]) * 256) * np.floor(np.array(b[1]) * 256)).sum())

    found = []
    for anchor in anchors:
        scored = sorted((-score(anchor, row), row[0], row[2]) for row in rows if row[0] != anchor[0])
        for top, positive, _ in [row for row in scored if row[2] == anchor[2]][:5]:
            fits = [row for row in scored if row[2] != anchor[2] and 80 * top >= 100 * row[0] >= 100 * top]
            found += [(anchor[0], positive, k + 1, row[1], -top, -row[0]) for k, row in enumerate(fits[:5])]
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_hard_negatives_match_brute_force(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "TILE_CELLS", 100)
    rows = vector_rows(260, 6, 2)
    df = spark.createDataFrame(rows, VECTOR_DDL).repartition(4)
    found = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 20 = 0"), f"{tmp_path}/found")
    kept = [row for row in usable(rows, 6) if row[2] is not None]
    expected = brute_negatives(kept, [row for row in kept if row[0] % 20 == 0])
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_no_anchors(spark, tmp_path):
    df = spark.createDataFrame([], VECTOR_DDL)
    assert hard_negatives.mine_hard_negatives(df, df, f"{tmp_path}/none").count() == 0


def test_codewords_near_a_word():
    codewords = np.arange(1 << 12) << 11 | golay.CHECKS
    words = np.random.default_rng(3).integers(0, 1 << 23, 200)
    distances = np.bitwise_count(words[:, None] ^ codewords)
    assert golay.nearest_index(words).tolist() == distances.argmin(axis=1).tolist()
    for own, near in zip(distances, golay.near_indices(words)):
        assert set(near) == set(np.flatnonzero(own <= 4))


def test_all_changes_of_four_bits_keep_a_common_key():
    random_ = random.Random(4)
    prints = [random_.getrandbits(64) for _ in range(3000)]
    changed = [x ^ sum(1 << bit for bit in random_.sample(range(64), 4)) for x in prints]

    def keys(values, side):
        found, sides, places = simhash.fuzzy_keys(np.array(values, np.uint64))
        return set(zip(places[(sides & side) > 0].tolist(), found[(sides & side) > 0].tolist()))

    common = keys(prints, simhash.LEFT) & keys(changed, simhash.RIGHT)
    assert {place for place, _ in common} == set(range(len(prints)))


def smallest_reachable(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups_match_brute_force(spark):
    random_ = random.Random(5)
    words = ["".join(random_.choices("abcdefgh", k=random_.randint(2, 7))) for _ in range(2000)]
    texts = [None, "", " \n ", "one", "ONE", "one two three", "é four five six seven"]
    for _ in range(12):
        base = random_.choices(words, k=200)
        for _ in range(6):
            texts.append(" ".join(base))
            base[random_.randrange(200)] = "new"
    texts += ["lorem Ipsum dolor " * 5000]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), size=4)

    def plain(text):
        own = (text or "").encode().lower().split()
        shingles = [b" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxh64_intdigest(x, 42) for x in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(text) for text in texts]
    rows = sorted(found.collect())
    assert [row.fingerprint % (1 << 64) for row in rows] == prints
    assert [row.component_id for row in rows] == smallest_reachable(prints)
    assert len(set(smallest_reachable(prints))) < len(set(prints))
    assert simhash.near_duplicates(found.select("doc_id", F.lit("").alias("text")).where("false")).count() == 0


@pytest.mark.parametrize("part_rows", [simhash.PART_ROWS, 20])
def test_a_large_group_of_near_fingerprints(spark, monkeypatch, part_rows):
    """Also with its most frequent keys dealt to several tasks."""
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    random_ = random.Random(6)
    base = random_.getrandbits(64)
    near = {base ^ sum(1 << bit for bit in random_.sample(range(0, 64, 3), random_.randint(0, 9))) for _ in range(150)}
    prints = sorted(near | {random_.getrandbits(64) for _ in range(50)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash._links(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).distinct().collect()
    place = {x: i for i, x in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in links:
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == smallest_reachable(prints)
