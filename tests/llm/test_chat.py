"""Tests for chat formatting and auditing. All conversations are synthetic."""

import dataclasses
import hashlib
import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm.chat import (
    CHATML,
    _digest_complete_conversations,
    audit_conversations,
    format_turns,
    build_training_examples,
)
from skytally.llm.tables import SCHEMAS, read_table
from skytally.sources.workspace import create_local_dataframe
from tests.helpers import rows
from tests.llm.corpus import assert_same_rows


def conversations(spark, turns):
    extra_columns = dict.fromkeys(
        ["segments", "state", "tie", "last", "digested", "_block"], F.lit("extra")
    )
    return create_local_dataframe(spark, turns, SCHEMAS["conversations"]).withColumns(
        extra_columns
    )


def expected_digests(sorted_turns):
    for conv_id, group in groupby(sorted_turns, lambda turn: turn[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        ]
        yield conv_id, len(messages), hashes[0], len(loss_text), hashes[1]


def run_audit(turns_df):
    return [row[:5] for row in rows(audit_conversations(format_turns(turns_df)))]


def test_builds_segments_with_loss_on_assistant_turns(spark):
    turns = [(1, 2, "assistant", "a <|b"), (1, 0, "system", "s"), (1, 1, "user", "u")]
    template = dataclasses.replace(CHATML, loss_on_closing=True)
    ((_, _, segments, is_legal, is_final),) = rows(
        build_training_examples(format_turns(conversations(spark, turns), template))
    )
    assert "".join(segment["text"] for segment in segments) == (
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu<|im_end|>\n<|im_start|>assistant\na <\\|b<|im_end|>\n"
    )
    assert [segment["text"] for segment in segments if segment["loss"]] == [
        "a <\\|b",
        "<|im_end|>\n",
    ]
    assert is_legal and is_final


def test_injected_special_tokens_and_edge_cases_round_trip(spark):
    rng = random.Random(17)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_end|>\n+%"]
    turns = [
        (
            i // 4,
            i,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for i in range(400)
    ]
    turns += [(None, None, "user", None), (None, 0, "assistant", "long <|" * 200_000)]
    turns += [(500, 1, "assistant", "x")] * 2
    assert_same_rows(
        run_audit(conversations(spark, rng.sample(turns, len(turns)))),
        expected_digests(turns),
    )


def test_sample_conversations_round_trip(spark, medium_dir):
    turns_df = read_table(spark, medium_dir, "conversations")
    assert_same_rows(
        run_audit(turns_df), expected_digests(rows(turns_df.orderBy("conv_id", "turn")))
    )
    assert format_turns(turns_df).filter("NOT legal").isEmpty()


def test_state_machine_validates_role_transitions_across_blocks(spark):
    rng, turns, expected = random.Random(18), [], []
    allowed = {
        (None, "system"),
        (None, "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    }
    for conv_id, length in enumerate([3, 1, 6000, 2, 2500, 5]):
        roles = rng.choices(["system", "user", "assistant", "narrator"], k=length)
        turns += [(conv_id, 7 * pos, role, "text") for pos, role in enumerate(roles)]
        expected += [
            (conv_id, pos, transition in allowed)
            for pos, transition in enumerate(pairwise([None, *roles]))
        ]
    formatted_df = format_turns(conversations(spark, turns))
    assert_same_rows(
        rows(formatted_df.select("conv_id", "position", "legal")), expected
    )
    assert (
        max(
            size
            for _, size in rows(
                formatted_df.groupBy(F.spark_partition_id()).agg(F.count("legal"))
            )
        )
        < 3000
    )
    assert (
        build_training_examples(formatted_df, max_turns=1000)
        .filter("conv_id = 2")
        .count()
        == 6
    )


def test_multi_block_conversations_have_one_last_turn_and_order_independent_digests(
    spark,
):
    lengths = {None: 2500, 1: 1, 2: 6000} | dict.fromkeys(range(3, 500), 3)
    roles = ["user", "assistant"]
    turns = [
        (i, pos, roles[pos % 2], f"{i} {pos}")
        for i, length in lengths.items()
        for pos in range(length)
    ]
    formatted_df = format_turns(conversations(spark, turns))
    last_turns = [(conv_id, length - 1) for conv_id, length in lengths.items()]
    assert_same_rows(
        rows(formatted_df.filter("last").select("conv_id", "position")), last_turns
    )
    for input_df in (
        formatted_df,
        formatted_df.repartition(3),
        formatted_df.orderBy("conv_id", F.desc("position")),
    ):
        assert_same_rows(
            [row[:5] for row in rows(audit_conversations(input_df))],
            expected_digests(turns),
        )


def test_only_conversations_split_across_batches_retain_text():
    positions = [
        (1, 1, True),
        (2, 0, False),
        (2, 1, True),
        (None, 0, True),
        (3, 0, False),
        (3, 2, True),
        (4, 0, False),
    ]
    defaults = {"final": True, "digested": False, "transcript": b"a", "loss": b""}
    defaults |= dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_illegal_turns"], 1
    )
    turns = [
        {"conv_id": conv_id, "position": pos, "last": is_last} | defaults
        for conv_id, pos, is_last in positions
    ]
    complete, partial = _digest_complete_conversations(
        pa.RecordBatch.from_pylist(turns)
    )
    assert complete.select(["conv_id", "n_turns"]).to_pydict() == {
        "conv_id": [2, None],
        "n_turns": [2, 1],
    }
    assert complete["transcript"].to_pylist() == [
        hashlib.sha256(transcript).digest() for transcript in (b"aa", b"a")
    ]
    assert partial["conv_id"].to_pylist() == [1, 3, 3, 4]


def test_empty_table_returns_no_rows(spark):
    assert run_audit(conversations(spark, [])) == []


@pytest.mark.parametrize(
    "change", [{"closing": "</s>"}, {"control": "<<"}, {"first_roles": ("nobody",)}]
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        dataclasses.replace(CHATML, **change)
