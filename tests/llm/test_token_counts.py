import os

import pytest
from tokenizers import Tokenizer

from groupsort.llm.token_counts import TokenCounter, count_tokens, default_tokenizer_file

ODD = [None, "", " ", "a", "a  b\n\n c", "it's we'll", "<|endoftext|> inside", "naïve café 12,5 €",
       "漢字 and kana かな", "\U0001f600 emoji​", "x" * 5000, "tab\tend ", "͸ unassigned"]


def expected(text):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(documents, scratch):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, "a"), (None, "again"), (3, "other text, same id")]
    docs = documents(rows).selectExpr("*", "1 AS digest", "2 AS n_tokens")
    got = count_tokens(docs, default_tokenizer_file(), os.path.join(scratch, "cache"), limit=3).collect()
    want = [(i, len((t or "").encode()), expected(t), expected(t) > 3) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_second_run_encodes_only_new_texts(spark, documents, scratch):
    cache = os.path.join(scratch, "cache")
    file = default_tokenizer_file()
    count_tokens(documents([(1, "one"), (2, "two"), (3, "one")]), file, cache).collect()
    assert spark.read.parquet(cache).count() == 2
    count_tokens(documents([(7, "two"), (8, "three")]), file, cache).collect()
    assert spark.read.parquet(cache).count() == 3


def test_empty_table(documents, scratch):
    assert count_tokens(documents([]), default_tokenizer_file(), os.path.join(scratch, "c")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_both_kinds_of_tokenizer(name):
    file = default_tokenizer_file(name)
    whole = Tokenizer.from_file(file)
    with open(file, "rb") as f:
        counter = TokenCounter(f.read())
    for text in ODD[1:]:
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False).ids)
