from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import xxhash

from cartwright.llm import simhash


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints):
    """Union-find over all pairs; ids are places in the list."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprints_equal_counting_bits():
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one  TWO", "É Ünï x", "a b c", "A\tb\nc"] + [" ".join(rng.choices(["so", "Many", "wörds", "日本"], k=rng.randrange(40))) for _ in range(200)]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [brute_print(t) for t in texts]
    assert simhash.fingerprints(pa.array(texts).slice(3, 4)).tolist() == [brute_print(t) for t in texts[3:7]]


def test_any_two_bits_are_left_out_by_a_table():
    seen = [set(t) for t in simhash.tables()]
    assert all(any(not {i, j} & t for t in seen) for i in range(64) for j in range(64))
    assert min(map(len, seen)) >= 36


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(4)
    prints = {0, 1, 3, 7, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        # A crowd around each of a few fingerprints, some in long chains.
        x = rng.getrandbits(64)
        for _ in range(60):
            prints.add(x)
            x ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (rng.random() < 0.3 and 1 << rng.randrange(64))
    prints = sorted(prints)
    found = simhash.links(spark.createDataFrame([(simhash.signed(p),) for p in prints], "print long")).collect()
    place = {simhash.signed(p): i for i, p in enumerate(prints)}
    assert all((prints[place[a]] ^ prints[place[b]]).bit_count() <= 2 for a, b in found)
    root = list(range(len(prints)))
    for _ in prints:
        for a, b in found:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == least_reachable(prints)


def test_groups(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(700)]
    texts = [None, "", "  ", "short", "Short", "another text of a few words"]
    for i in range(40):
        texts.append(" ".join(base[:i * 9] + [f"new{i}"] * (i % 3) + base[i * 9 :]))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    prints = [brute_print(t) for t in texts]
    want = [(i, simhash.signed(p), c) for i, p, c in zip(range(len(texts)), prints, least_reachable(prints), strict=True)]
    # The first id again with the same text, and a document without an id that is like others.
    rows += [(3, "short", 2), (None, "short", 3), (None, "alone here", 4)]
    want += [(3, simhash.signed(prints[3]), 3), (None, simhash.signed(prints[3]), 3), (None, simhash.signed(brute_print("alone here")), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    assert len({w[2] for w in want}) < len(texts) - 20
    assert sorted(map(tuple, simhash.near_copies(docs).collect()), key=str) == sorted(want, key=str)
    assert simhash.near_copies(docs.limit(0)).count() == 0
