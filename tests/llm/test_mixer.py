from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

from cartwright.llm.mixer import score_texts


def test_counts_and_held_out_scores(spark):
    rng = random.Random(5)
    vocabularies = [[a + b for a in first for b in ("na", "ro", "mi", "tek")] for first in (("ba", "lu"), ("sho", "vi"))]
    rows = [(i, " ".join(rng.choice(vocabularies[i % 2]) for _ in range(rng.randrange(1, 60)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "NARO  bana\n"), (None, "Bana"), (1003, "x" * 5000), (1003, "x" * 5000)]
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [""]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(w for i, t in rows if not held(i) for w in words(t))
    n, v = sum(seen.values()), len(seen)
    want = sorted((i or -1, held(i), len(words(t)), sum(w in seen for w in words(t)), n, round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words(t)), 4)) for i, t in rows)

    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    scored = score_texts(docs).collect()
    got = sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored)
    assert got == want
    assert all(r.score < 0 for r in scored)
    # Words come from one of two vocabularies in each text, which counts alone can't tell.
    new = [r for r in scored if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    assert score_texts(docs.limit(0)).count() == 0


def test_long_words_are_modelled_to_their_end(spark):
    """Made up: texts without spaces, of four letters, and lengths around those of pieces."""
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(("acgt", "ttga")) for _ in range(16 * (i % 9) + i % 2 + 16))) for i in range(300)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in scored if r.held_out]
    assert len(scored) == 300 and len(held) > 20
    # 8 bits a byte are needed without a model, and 0.25 with the best one.
    assert max(r.bits_per_byte for r in held) < 2
