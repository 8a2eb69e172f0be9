"""Event folding, exact round trips of texts, and the loss mask. All chat turns are made up."""

import hashlib
import random

from ledgerlens.llm import chat

EVENTS = "conv_id long, position long, seq long, kind string, role string, text string, part string"


def test_fold(spark):
    rows = [
        (1, 1, 2, "delta", None, "lo", ""), (1, 1, 1, "delta", "user", "hel", ""), (1, 1, 2, "delta", None, "lo", ""),
        (1, 2, 1, "delta", "assistant", "first try", ""), (1, 2, 2, "regenerate", "assistant", None, ""), (1, 2, 3, "delta", "assistant", "bet", ""), (1, 2, 4, "delta", None, "ter", ""),
        (2, 1, 5, "edit", None, "new", ""), (2, 1, 1, "delta", None, "old", ""), (None, 1, 1, "delta", "user", "lost", ""),
    ]
    got = chat.fold_events(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "user", "hello"), (1, 2, "assistant", "better"), (2, 1, "unknown", "new")]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    rng = random.Random(9)
    pieces = ["\\", "#", "###", "</turn>", "\n", "### assistant\n", "\\h", "\\e", "\\n", "n", "é🙂", " ", ""]
    text = lambda: "".join(rng.choices(pieces, k=rng.randrange(9)))
    rows, want = [], {}
    for conversation in range(40):
        turns = [(rng.choice(["user", "assistant", "a\n" + text()]), rng.choice([text(), None])) for _ in range(rng.randint(1, 8))]
        rows += [(conversation, i, role, said, "x") for i, (role, said) in enumerate(turns)]
        learnt = "".join(said or "" for role, said in turns if role == "assistant")
        want[conversation] = (
            len(turns),
            hashlib.sha256("".join(f"{role}\n{said or ''}\n" for role, said in turns).encode()).hexdigest(),
            len(learnt),
            hashlib.sha256(learnt.encode()).hexdigest(),
        )
    messages = spark.createDataFrame(rows, "conv_id long, position long, role string, text string, formatted string")
    got = chat.conversation_digests(chat.format_conversations(messages)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == want
    assert chat.digests_of_log(spark.createDataFrame([], EVENTS)).count() == 0
