from __future__ import annotations

from collections import Counter

import pytest

from cartwright.llm.mixing import mix, sized_documents, taken_words
from cartwright.llm.splitters import shard
from cartwright.llm.stored import checkpointed


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (i % 9 + 1)), "big" if i % 3 else ("a" if i % 2 else None), 7) for i in range(600)]
    rows += [(900, None, "a", 7), (901, "", None, 7), (5, " ".join(["w"] * 6), "big", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)


def test_sources_reach_their_targets(docs):
    taken = taken_words(checkpointed(sized_documents(docs))).collect()
    sizes, words, target = Counter(), Counter(), {}
    for r in taken:
        sizes[r.source] += r.size
        words[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    # Sources by name weigh 1, 2, 3; the third is the one without a name.
    total = sum(sizes.values())
    shares = {"a": total / 6, "big": total / 3, None: total / 2}
    capped = {s for s in shares if shares[s] > 3 * sizes[s]}
    assert len(taken) == 603 and sum(target.values()) == pytest.approx(total)
    for source in sizes:
        assert words[source] == pytest.approx(target[source], abs=1)
        assert target[source] <= 3 * sizes[source]
        assert source not in capped or target[source] == 3 * sizes[source]
    mixed = Counter()
    for r in mix(docs).collect():
        mixed[r.source] += len((r.text or "").split())
    assert mixed == words


def test_shards_are_even_and_gapless(docs):
    sized = checkpointed(docs.selectExpr("doc_id", "xxhash64(doc_id) AS key", "length(coalesce(text, '')) + 1L AS size"))
    rows = shard(sized, "key", "doc_id", "size", 8).collect()
    slots, sizes = {}, Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert len(rows) == 603 and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 60
    assert shard(sized.limit(0), "key", "doc_id", "size", 8).count() == 0
