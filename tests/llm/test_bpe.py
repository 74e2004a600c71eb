from __future__ import annotations

import os

from tokenizers import Tokenizer

from cartwright.llm.bpe import encode


def test_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "Hello  world's\n\n 12345", "été 漢字 🙂🙂", "a" * 3000, "\u0000\t\r\n", "same", "same", "can't WON'T x_y-z ...!!"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for row in encode(docs, path, decoded="decoded").collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode(docs.limit(0), path).count() == 0
