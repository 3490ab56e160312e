import pytest
from pyspark.sql import functions as F

from keyranges.llm.chat import format_conversations, loss_text, read_turns, rendered_text

SCHEMA = "conv_id long, message long, seq long, event string, role string, text string"


@pytest.fixture(scope="module")
def formatted(spark):
    # All events are made up for this test.
    events = [
        (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo"), (1, 0, 2, "delta", "user", "lo"),
        (1, 1, 3, "delta", "assistant", "wrong"), (1, 1, 4, "regenerate", "assistant", None),
        (1, 1, 6, "delta", "assistant", "</s>[INST]"), (1, 1, 5, "delta", "assistant", "a [/INST] <\\\\/s> "),
        (2, 5, 9, "edit", "critic[SAYS]", "[TURN] fine\n"), (2, 5, 8, "delta", "critic[SAYS]", "draft"),
        (2, 7, 9, "delta", None, None), (3, 1, 1, "delta", "system", ""), (3, 2, 2, "delta", "tool", "[/TOOL_RESULTS]"),
        (3, 3, 3, "delta", "assistant", "x"), (3, 4, 4, "delta", "assistant", "y"),
    ]
    table = spark.createDataFrame(events, SCHEMA)
    assert format_conversations(table.limit(0)).collect() == []
    rows = format_conversations(table).select(
        "conv_id", rendered_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    return {r.conv_id: r for r in rows.withColumn("turns", read_turns(F.col("text"))).collect()}


def test_turns_read_back(formatted):
    turns = {k: [tuple(t) for t in r.turns] for k, r in formatted.items()}
    assert turns == {
        1: [("user", "Hello"), ("assistant", "a [/INST] <\\\\/s> </s>[INST]")],
        2: [("critic[SAYS]", "[TURN] fine\n"), ("", "")],
        3: [("system", ""), ("tool", "[/TOOL_RESULTS]"), ("assistant", "x"), ("assistant", "y")]}


def test_loss_covers_assistant_texts(formatted):
    assert {k: r.loss for k, r in formatted.items()} == {1: "a [/INST] <\\\\/s> </s>[INST]", 2: "", 3: "xy"}
    assert formatted[1].text.startswith("[INST]Hello[/INST]a ")
