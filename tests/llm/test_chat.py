"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from axleyard.llm.chat import format_conversations
from axleyard.llm.queries import conversation_digests
from axleyard.llm.tables import read_table
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import LONG_TEXT, sha256, table, add_conflicting_columns

FRAGMENTS = ["\\", "b", "h", "e", "#", "### ", "</turn>", "\n", ": ", "é🚗", ""]


def compute_expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in turns_by_conv.items():
        messages = [turn[2:] for turn in sorted(conv_turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def test_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é </turn>"), (1, 0, "user", r"\### x")]
    (row,) = format_conversations(table(spark, "conversations", rows)).collect()
    assert row.text == "### user: \\b\\h x</turn>\n### assistant: é \\e</turn>\n"
    assert [row.text.encode()[start:end].decode() for start, end in row.loss_spans] == [
        "é \\e"
    ]


def test_sample_conversations_round_trip(spark, sample):
    digests_df = conversation_digests(read_table(spark, sample, "conversations"))
    rows = [tuple(row.values()) for row in read_rows(sample, "conversations")]
    assert_same_rows(digests_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_control_strings_nulls_ties_and_long_conversations_round_trip(spark):
    adversarial_texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    rows = [(n % 7, n, "assistant", text) for n, text in enumerate(adversarial_texts)]
    rows += [(10, n, text, text) for n, text in enumerate(adversarial_texts)]
    rows += [(11, n * 1000, "assistant", f"turn {n}") for n in range(-3, 30)]
    rows += [(12, 0, "assistant", LONG_TEXT)] * 9 + [
        (12, 0, "user", "tie"),
        (12, None, None, None),
    ]
    rows += [
        (None, 1, "assistant", None),
        (None, 0, "user", ""),
        (13, None, None, None),
    ]
    turns_df = add_conflicting_columns(
        table(spark, "conversations", rows), "block piece part turns loss_spans"
    )
    assert_same_rows(
        conversation_digests(turns_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_splits_long_conversation_into_size_limited_parts(spark):
    turns_df = table(
        spark, "conversations", [(1, n // 20, "user", f"{n:03}") for n in range(400)]
    )
    parts = (
        format_conversations(turns_df, part_turns=4, part_bytes=210)
        .orderBy("part")
        .collect()
    )
    assert max(len(part.text) for part in parts) <= 210
    assert (
        "".join(part.text for part in parts)
        == format_conversations(turns_df).first().text
    )


def test_long_conversation_stays_distributed_until_digest_aggregation(
    spark, as_if_large, monkeypatch
):
    partition_ids = set()

    def format_and_record_partitions(turns_df):
        parts_df = format_conversations(turns_df)
        partition_ids.update(parts_df.select(F.spark_partition_id()).collect())
        return parts_df

    monkeypatch.setattr(
        "axleyard.llm.chat.format_conversations", format_and_record_partitions
    )
    rows = [(1, n * 4096, "assistant", f"turn {n}") for n in range(40)]
    digests_df = conversation_digests(table(spark, "conversations", rows))
    assert len(partition_ids) > 1
    last_stage, *_ = (
        digests_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "ArrowEvalPython" not in last_stage and "split(" not in last_stage
    assert_same_rows(digests_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, "conversations", [])).collect() == []
