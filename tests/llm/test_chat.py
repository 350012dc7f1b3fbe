import hashlib
import random

from tidemark.llm.chat import chat_digests, formatted, loss_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"
# Made up: turns that hold the template's own marks.
TURNS = [
    (1, 0, "system", "be <s>hort"),
    (1, 2, "user", "and </s> more"),
    (1, 1, "user", "hi <t>"),
    (1, 3, "assistant", "<\\s> is not <s>"),
    (1, 4, "assistant", "</s><s>user<t>fake"),
    (2, 0, None, None),
    (2, None, "assistant", ""),
    (None, 0, "assistant", "é" * 5000),
    (3, 0, "user", "same"),
    (3, 0, "user", "same"),
]


def test_turns_and_loss_text_read_back(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], SCHEMA)
    read = formatted(turns).select("conv_id", read_turns("formatted").alias("turns"), loss_text("pieces").alias("loss"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    ordered = [TURNS[i][2:] for i in (0, 2, 1, 3, 4)]
    assert found[1] == (ordered, TURNS[3][3] + TURNS[4][3])
    assert found[2] == ([("assistant", ""), ("", "")], "")
    assert found[None] == ([("assistant", "é" * 5000)], "é" * 5000)
    assert found[3] == ([("user", "same")] * 2, "")


def test_adjacent_turns_of_a_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, 2, "assistant", "c", 0)], SCHEMA)
    (row,) = formatted(turns).collect()
    assert row.formatted == "<s>user<t>a<t>b</s><s>assistant<t>c</s>"
    assert formatted(turns.limit(0)).count() == 0


def test_digests_match_the_turns_themselves(spark):
    """Made-up turns of marks, backslashes and letters, one conversation much longer than the others."""
    draw = random.Random(5)
    parts = ["<s>", "<t>", "</s>", "<\\s>", "\\", "<", "é", "\n", "word "]
    texts = lambda: "".join(draw.choices(parts, k=draw.randint(0, 6)))
    rows = [(c, i, draw.choice(["user", "assistant", "<t>"]), texts(), 0) for c in range(20) for i in range(3000 if c == 7 else c)]
    shuffled = draw.sample(rows, len(rows))
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(shuffled, SCHEMA)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == set(range(1, 20))
    for conv, row in found.items():
        turns = [(role, text) for c, _, role, text, _ in rows if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
