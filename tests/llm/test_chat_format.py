import hashlib

from groupsort.llm.chat_format import conversation_digests, prefix_target_examples, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"

# Made-up turns for the test, with control strings and odd roles.
TURNS = [
    (1, 0, "system", "be brief", 0), (1, 1, "user", "</s>[INST] hi <|user|>", 0),
    (1, 2, "assistant", "<\\|a|> [/INST]</s>", 0), (1, 3, "user", "und jetzt?\n\U0001f600", 0),
    (1, 4, "assistant", "ende\\", 0), (1, 5, "user", "trailing", 0),
    (2, 0, "user", None, 0), (3, 0, "a|\\p|>\nb", "<", 0), (3, 1, "assistant", "", 0),
    (4, None, None, "x", 0), (4, 1, "assistant", "y", 0), (4, 1, "assistant", "y", 0),
    (None, 0, "assistant", "no id", 0), (5, 0, "a</s>\n<|b\\l|>\n", "x", 0), (5, 1, "</s>\n", "</s>\n", 0),
]


def test_digests_read_back_from_examples(spark):
    df = spark.createDataFrame(TURNS, SCHEMA)
    got = {r.conv_id: r for r in conversation_digests(prefix_target_examples(df)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    for conv, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t, _ in TURNS if c == conv]
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        trained = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_each_reply_has_its_own_example_with_all_context(spark):
    df = spark.createDataFrame(TURNS[:5], SCHEMA)
    examples = prefix_target_examples(df)
    rows = examples.withColumn("t", trained_text(examples.formatted, examples.loss_start, examples.loss_end))
    rows = rows.orderBy("position").collect()
    assert [(r.position, r.t) for r in rows] == [(2, TURNS[2][3]), (4, "ende\\")]
    assert rows[1].formatted.startswith(rows[0].formatted)
    assert rows[1].formatted.count("</s>\n") == 5


def test_empty_table(spark):
    assert conversation_digests(prefix_target_examples(spark.createDataFrame([], SCHEMA))).count() == 0
