"""Exact, near and passage deduplication against brute force over small rows."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from leaguelens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from leaguelens.llm.simhash import drop_near_duplicates, near_duplicates
from leaguelens.llm.suffix_array import repeated_windows
from leaguelens.llm.suffix_dedup import remove_repeats

DOCS = "doc_id long, text string, key string, fp long, kept boolean"
WORDS = ["alpha", "beta", "gé", "delta", "eps", "zeta", "eta", "th", "io", "Kappa"]


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, None) for i, t in rows], DOCS).repartition(3)


def test_exact_duplicates(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (7, ""), (8, "c" * 100_000), (2, " "), (2, " "), (None, "c" * 100_000)]
    got = exact_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by = {(r.doc_id, r.kept): r for r in got}
    assert (by[3, True].group_size, by[5, False].keep_id, by[9, False].keep_id) == (3, 3, 3)
    assert by[4, True].group_size == 2 and by[7, False].keep_id == 4
    assert {r.kept for r in got if r.doc_id == 2} == {True, False}
    assert by[8, True].group_size == 2 and by[None, False].keep_id == 8
    assert by[3, True].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    kept = drop_exact_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "key", "fp", "kept"] and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 8]
    assert exact_duplicates(frame(spark, rows).limit(0)).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("full_cell", [8192, 1])
def test_near_duplicates(spark, full_cell):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 120)))) for i in range(20)]
    for i, text in rows[:15]:
        for n in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "new"
            rows.append((100 + 10 * i + n, " ".join(words)))
    rows += [(500, None), (501, ""), (502, " \n"), (503, rows[0][1].upper())]
    fps = {i: brute_fingerprint(t) for i, t in rows}
    root = {i: i for i in fps}
    for _ in fps:
        root = {i: min(root[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 4) for i in fps}
    got = near_duplicates(frame(spark, rows), full_cell=full_cell).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{fps[i]:016x}", root[i]) for i in fps}
    if full_cell > 1:
        assert sorted(r.doc_id for r in drop_near_duplicates(frame(spark, rows)).collect()) == sorted(set(root.values()))
        assert near_duplicates(frame(spark, rows).limit(0)).count() == 0


def brute_repeats(texts, width):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + width] for b in bodies for i in range(len(b) - width + 1))
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if seen[b[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        yield len(b), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()


@pytest.mark.parametrize("full_shard", [10_000, 3])
def test_remove_repeats(spark, full_shard):
    rng = random.Random(3)
    passages = [" ".join(rng.choices(WORDS, k=20)) for _ in range(6)]
    part = lambda: rng.choice([rng.choice(passages), " ".join(rng.choices(WORDS, k=rng.randint(1, 25)))])
    texts = [" ".join(part() for _ in range(rng.randint(0, 6))) for _ in range(40)] + [None, "", "a" * 500, "ab" * 300]
    texts += texts[:3]
    got = remove_repeats(frame(spark, enumerate(texts)), 40, 8, full_shard).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == dict(enumerate(brute_repeats(texts, 40)))


def test_lone_periodic_texts(spark):
    # each occurs nowhere else, and all its windows of 200 bytes lie in one or two segments
    periods = [("a", 300), ("b", 201), ("cd", 201), ("ef", 202), ("word ", 212), ("other ", 276), ("a longer unit of a period, ", 368)]
    texts = [(unit * n)[:n] for unit, n in periods] + ["".join(random.Random(7).choices("abcdefgh", k=300))]
    got = remove_repeats(frame(spark, enumerate(texts))).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == dict(enumerate(brute_repeats(texts, 200)))
    assert next(r.n_removed for r in got if r.doc_id == 0) == 300


def test_repeated_windows():
    rng = random.Random(1)
    for _ in range(300):
        letters, width = rng.choice([b"ab", b"a", bytes(range(256))]), rng.choice([1, 2, 3, 5, 8])
        strings = [bytes(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        seen = Counter(s[i : i + width] for s in strings for i in range(len(s) - width + 1))
        want = [[seen[s[i : i + width]] > 1 for i in range(len(s) - width + 1)] for s in strings]
        assert [x.tolist() for x in repeated_windows(strings, width)] == want
