"""Token alignment against a plain comparison of all byte offsets."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from groupsort.llm.token_alignment import ByteLevelTokens, align_tokens, common_ends

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    (1, "The cat sat on the mat, and the dog sat on the cat."),
    (2, None),
    (3, ""),
    (4, "  two  spaces\n\n\tand\r\ntabs "),
    (5, "Straße, naïve café 日本語 😀😀 ͸"),
    (6, "</s><|endoftext|><s>[INST] plain text here"),
    (7, "a ▁ that the second tokenizer reads as a space"),
    (None, "The cat"),
    (1, "The cat"),
    (8, "x" * 5000 + "\x00\x01"),
]


def _plain(texts):
    """Each text's row, from the offsets at which tokens end."""
    a_tokens = tokenizers.Tokenizer.from_file(FILES[0])
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_bytes = ByteLevelTokens(open(FILES[0], "rb").read()).bytes
    piece = lambda i: bytes([int(b_tokens.id_to_piece(i)[3:5], 16)]) if b_tokens.is_byte(i) else \
        b_tokens.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for key, text in texts:
        a, b = (a_tokens.encode(" " + text, add_special_tokens=False).ids, b_tokens.encode(text)) if text else ([], [])
        whole = b" " + (text or "").encode()
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(map(piece, b)) != whole:
            a, b = [], []
        a_ends, b_ends = list(accumulate(len(a_bytes[i]) for i in a)), list(accumulate(len(piece(i)) for i in b))
        links = [(a[a_ends.index(e)], b[b_ends.index(e)]) for e in sorted({*a_ends} & {*b_ends})]
        groups, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                                   for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        found.append((key, a, b, links, groups))
    counts = Counter(link for row in found for link in row[3])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(key, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for key, a, b, links, groups in found]


@pytest.mark.parametrize("partitions", [1, 4])
def test_alignment_equals_plain_comparison(spark, partitions):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS block")
    got = [tuple(r) for r in align_tokens(docs.repartition(partitions), *FILES).collect()]
    assert sorted(got, key=repr) == sorted(_plain(TEXTS), key=repr)


def test_common_ends_of_random_numbers():
    draw = np.random.default_rng(5)
    for n in range(200):
        a, b = (np.unique(draw.integers(0, 60, n // 4)) for _ in range(2))
        i, j = common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_both_ways_of_encoding_agree():
    tokens = ByteLevelTokens(open(FILES[0], "rb").read())
    draw = np.random.default_rng(6)
    letters = np.array(list("abcdefghij  \n\t'sé.,0129ÀÿßЖ€"))
    for _ in range(300):
        text = "".join(draw.choice(letters, 60))
        assert tokens.encode(text).tolist() == tokens.exact.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
