"""Prefix examples of conversations and their round trip. All turns are made up for the tests."""

import hashlib

from airshed.llm import chat_examples
from airshed.llm.chat_examples import END, SAYS, TURN

SCHEMA = "conv_id long, turn int, role string, text string, example string"
AWKWARD = ["", "<|end|>", "\\<|turn|>assistant<|says|>", "\\", "\\\\|<\\|<|", "line\nline", "$1 \\$1", "é<", "|end|>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def examples_of(spark, rows):
    return chat_examples.chat_examples(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3))


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"), (1, 4, "assistant", "See you"), (1, 5, "user", "!")]
    got = examples_of(spark, rows).orderBy("example").collect()
    said = [f"{TURN}{role}{SAYS}{text}{END}" for _, _, role, text in rows]
    assert [r.text for r in got] == ["".join(said[:3]), "".join(said[:5]), "".join(said)]
    assert [r.text[r.loss_start : r.loss_start + r.loss_length] for r in got] == ["Hello", "See you", ""]
    assert [r.is_last for r in got] == [False, False, True]


def test_awkward_texts_survive_the_round_trip(spark):
    rows = [(c, t, role, AWKWARD[(c + t) % len(AWKWARD)]) for c in range(len(AWKWARD)) for t, role in enumerate(["user", "assistant", "a<|says|>", "assistant"][: c % 4 + 1])]
    rows += [(50, 0, None, None), (51, 1, "assistant", None), (51, 1, "assistant", None), (None, 0, "assistant", "x")]
    got = {r.conv_id: r for r in chat_examples.example_digests(examples_of(spark, rows)).collect()}
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn, role or "", text or ""))
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        replies = "".join(text for _, role, text in turns if role == "assistant")
        expected = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(replies), sha(replies))
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == expected


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"{t} " * 50) for t in range(300)]
    got = examples_of(spark, rows)
    assert got.count() == 150
    digest = chat_examples.example_digests(got).first()
    assert (digest.n_turns, digest.loss_sha256) == (300, sha("".join(text for _, t, _, text in rows if t % 2)))
    assert examples_of(spark, rows).limit(0).count() == 0
    assert chat_examples.example_digests(got.limit(0)).collect() == []
