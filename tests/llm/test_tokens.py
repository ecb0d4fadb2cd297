"""Token ids against the tokenizer library, and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from cropwatch.llm import tokens

SIGNS = ["'", "s", "re", "l", " ", "  ", "\n", "a", "B", "é", "1", "23", ".", "!!", "中文", "🙂", "ve", "\t", "aaaa", " ", "́"]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    ranks = tokens.read_ranks(ranks_file)
    return tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_joined_halves_equal_the_whole(ranks_file, library, monkeypatch):
    monkeypatch.setattr(tokens, "PART", 4)
    monkeypatch.setattr(tokens, "WINDOW", 2)
    encoder, draw = tokens.Encoder(tokens.read_ranks(ranks_file)), random.Random(1)
    for _ in range(4000):
        text = "".join(draw.choices(SIGNS, k=draw.randrange(60)))
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_documents_of_all_kinds(spark, ranks_file, library):
    texts = [None, "", " \n ", "word", "a" * 30_000, "<|endoftext|>", "It's 12 o'clock. " * 2000, "漢字かな" * 3000, "word"]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    found = {r.doc_id: r for r in tokens.token_report(docs, ranks_file).collect()}
    for i, text in enumerate(texts):
        ids = np.array(library.encode_ordinary(text or ""), dtype="<u4")
        assert tuple(found[i]) == (i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                   hashlib.sha256((text or "").encode()).hexdigest())
    assert tokens.token_report(docs.limit(0), ranks_file).count() == 0
