"""Format conversations for training with a declarative chat template, a state machine over roles, and loss masks.

Conversations may be of any length. Turns are range-partitioned into balanced blocks and formatted one per row. Only
the current state and the turn count are carried from one block to the next.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.functions.literals import array_literal
from skytally.llm.arrays import run_starts
from skytally.llm.words import to_raw_bytes
from skytally.operators.ordering import BLOCK_COLUMN, assign_range_blocks

TURNS_PER_EXAMPLE = 1024

_START, _UNKNOWN = 0, -1
_CARRY_SCHEMA = (
    StructType().add("conv_id", "long").add("state", "integer").add("n_turns", "long")
)
_HEAD_SCHEMA = StructType().add("conv_id", "long")
_CONTENTS = ("transcript", "loss")
_TOTALS = ("n_turns", "loss_chars", "formatted_chars", "n_illegal_turns")


@dataclass(frozen=True)
class Role:
    """A role's allowed successors, whether its text counts towards the loss, and whether it may end a conversation."""

    followed_by: tuple[str, ...]
    trained: bool = False
    final: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template: the allowed role transitions and the turn format (``opening``, role, newline, text, ``closing``).

    Both markers must begin with the two characters of ``control``. Wherever these two occur in a text, separated by
    zero or more backslashes, escaping inserts one more backslash. This prevents marker injection, and removing one
    backslash restores the original text.
    """

    roles: Mapping[str, Role]
    first_roles: tuple[str, ...]
    opening: str
    closing: str
    control: str
    loss_on_closing: bool = False

    def __post_init__(self):
        if (
            len({*self.control, "\\"}) != 3
            or not self.opening[:2] == self.closing[:2] == self.control
        ):
            raise ValueError(
                "Both markers must begin with the control string: two different characters, no backslash"
            )
        referenced = {
            *self.first_roles,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if undeclared := referenced - set(self.roles):
            raise ValueError(
                f"The template does not declare the roles {sorted(undeclared)}"
            )

    def escape(self, text: Column) -> Column:
        first, second = map(re.escape, self.control)
        return F.regexp_replace(text, rf"({first})(?=\\*+{second})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        first, second = map(re.escape, self.control)
        return F.regexp_replace(text, rf"({first})\\(?=\\*+{second})", "$1")

    def state_after(self, role: Column) -> Column:
        """Return a role's state id: its 1-based position among the declared roles, or ``_UNKNOWN``."""
        return F.coalesce(
            F.nullifzero(F.array_position(F.lit(list(self.roles)), role)),
            F.lit(_UNKNOWN),
        ).cast("int")

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is allowed."""
        allowed = (state == _START) & role.isin(*self.first_roles)
        for state_id, spec in enumerate(self.roles.values(), 1):
            allowed |= (state == state_id) & role.isin(*spec.followed_by)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's header, text and closing segments, each with its loss flag. The role is URL-encoded."""
        is_trained = role.isin(
            [name for name, spec in self.roles.items() if spec.trained]
        )
        parts = (
            (
                F.concat(F.lit(self.opening), F.url_encode(role), F.lit("\n")),
                F.lit(False),
            ),
            (self.escape(text), is_trained),
            (F.lit(self.closing), is_trained & self.loss_on_closing),
        )
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in parts
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into the ``role`` and ``text`` of each turn, using only the markers."""
        turn_pattern = F.lit(
            rf"(?s){re.escape(self.opening)}([^\n]*)\n(.*?){re.escape(self.closing)}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                F.url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


CHATML = Template(
    roles={
        "system": Role(followed_by=("user",)),
        "user": Role(followed_by=("assistant",)),
        "assistant": Role(followed_by=("user", "tool"), trained=True, final=True),
        "tool": Role(followed_by=("tool", "assistant")),
    },
    first_roles=("system", "user"),
    opening="<|im_start|>",
    closing="<|im_end|>\n",
    control="<|",
)


def _collect_block_boundaries(
    blocks: DataFrame, n_blocks: int
) -> tuple[dict[int, dict], dict[int, dict]]:
    """Collect each non-empty block's first conversation, and its last one with the final state and turn count."""
    per_conversation = blocks.groupBy(BLOCK_COLUMN, "conv_id").agg(
        F.expr("max(struct(turn, role, state)).state AS state"),
        F.count("*").alias("n_turns"),
    )
    per_block = per_conversation.groupBy(BLOCK_COLUMN).agg(
        F.min(F.struct(*_HEAD_SCHEMA.names)), F.max(F.struct(*_CARRY_SCHEMA.names))
    )
    bounds = per_block.collect() if n_blocks > 1 else []
    return {block: head.asDict() for block, head, _ in bounds}, {
        block: tail.asDict() for block, _, tail in bounds
    }


def _compute_carry_states(
    tails: Mapping[int, dict], n_blocks: int
) -> list[dict | None]:
    """Return each block's carry-over state: the preceding conversation's id, state and cumulative turn count."""
    carry_states = [None]
    for block in range(n_blocks - 1):
        carry = carry_states[-1]
        if tail := tails.get(block):
            n_prior_turns = (
                carry["n_turns"] if carry and carry["conv_id"] == tail["conv_id"] else 0
            )
            carry = tail | {"n_turns": n_prior_turns + tail["n_turns"]}
        carry_states.append(carry)
    return carry_states


def _find_next_conversations(
    heads: Mapping[int, dict], n_blocks: int
) -> list[dict | None]:
    """For each block, return the first conversation of the next non-empty block."""
    next_heads = [None]
    for block in range(n_blocks - 1, 0, -1):
        next_heads.append(heads.get(block, next_heads[-1]))
    return next_heads[::-1]


def _lookup_block_entry(block_entries: list[dict | None], schema: StructType) -> Column:
    """Return the entry for the row's block if it matches the row's ``conv_id``, otherwise null."""
    entry = array_literal(block_entries, schema)[F.col(BLOCK_COLUMN)]
    return F.when(entry["conv_id"].eqNullSafe(F.col("conv_id")), entry)


def format_turns(conversations: DataFrame, template: Template = CHATML) -> DataFrame:
    """Validate and format each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``) with the template.

    Returns one row per turn: ``conv_id``, the 0-based ``position``, whether the role transition was ``legal``, whether
    the conversation may end there (``final``) and whether it does (``last``), and the ``segments`` of ``text`` and
    ``loss``. An illegal turn is flagged but still formatted, and the state machine continues from its role. Any
    transition from an undeclared role is illegal.

    A null text or role is treated as empty, null turns sort first, and rows with a null id form one conversation. Rows
    with the same turn are all kept, with ties broken by role and then by text hash. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumns(
        {"tie": F.xxhash64("text"), "state": template.state_after(F.col("role"))}
    )
    blocks, n_blocks = assign_range_blocks(turns, ["conv_id", "turn", "role", "tie"])
    heads, tails = _collect_block_boundaries(blocks, n_blocks)
    carry = _lookup_block_entry(_compute_carry_states(tails, n_blocks), _CARRY_SCHEMA)
    next_head = _lookup_block_entry(
        _find_next_conversations(heads, n_blocks), _HEAD_SCHEMA
    )

    turn_window = Window.partitionBy(BLOCK_COLUMN, "conv_id").orderBy(
        "turn", "role", "tie"
    )
    role = F.col("role")
    prev_state = F.coalesce(
        F.lag("state").over(turn_window), carry["state"], F.lit(_START)
    )
    return blocks.repartitionById(n_blocks, BLOCK_COLUMN).select(
        "conv_id",
        (
            F.coalesce(carry["n_turns"], F.lit(0))
            + F.row_number().over(turn_window)
            - 1
        ).alias("position"),
        template.allows(prev_state, role).alias("legal"),
        role.isin([name for name, spec in template.roles.items() if spec.final]).alias(
            "final"
        ),
        (F.lead("state").over(turn_window).isNull() & next_head.isNull()).alias("last"),
        template.segments(role, F.col("text")).alias("segments"),
    )


def build_training_examples(
    turns: DataFrame, max_turns: int = TURNS_PER_EXAMPLE
) -> DataFrame:
    """Aggregate formatted turns into one row of ``segments`` per conversation ``part`` of up to ``max_turns`` turns."""
    return turns.groupBy("conv_id", F.expr(f"position div {max_turns} AS part")).agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(position, segments))).segments) AS segments"
        ),
        F.every("legal").alias("legal"),
        F.max_by("final", "position").alias("final"),
    )


def _digest_complete_conversations(turns: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield a digest row per conversation that is complete and contiguous in the batch, then the remaining turns."""
    conv_ids = (
        turns["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    positions = turns["position"].to_numpy()
    starts = run_starts(conv_ids, positions - np.arange(len(turns)))
    ends = starts + np.diff(starts, append=len(turns))
    is_complete = (positions[starts] == 0) & turns["last"].to_numpy(
        zero_copy_only=False
    )[ends - 1]

    columns = {
        name: turns[name].take(ends[is_complete] - 1)
        for name in ("conv_id", "position", "final", "last")
    }
    columns |= {
        name: np.add.reduceat(turns[name].to_numpy(), starts)[is_complete]
        for name in _TOTALS
    }
    for name in _CONTENTS:
        data, offsets = to_raw_bytes(turns[name])
        bounds = zip(
            offsets[starts[is_complete]].tolist(),
            offsets[ends[is_complete]].tolist(),
            strict=True,
        )
        columns[name] = [
            hashlib.sha256(data[start:end]).digest() for start, end in bounds
        ]
    yield pa.RecordBatch.from_pydict(
        columns | {"digested": np.ones(is_complete.sum(), bool)}, turns.schema
    )
    yield turns.filter(np.repeat(~is_complete, ends - starts))


def _digest_conversation(turns: Iterator[dict]) -> dict:
    """Reduce a conversation's stream of turns to one digest row. An already digested row is returned unchanged."""
    totals, hashers = dict.fromkeys(_TOTALS, 0), {
        name: hashlib.sha256() for name in _CONTENTS
    }
    for turn in turns:
        if turn["digested"]:
            return turn
        totals = {name: total + turn[name] for name, total in totals.items()}
        for name, hasher in hashers.items():
            hasher.update(turn[name])
    return (
        turn
        | totals
        | {name: hasher.digest() for name, hasher in hashers.items()}
        | {"digested": True}
    )


def audit_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Parse formatted turns by their markers, and compute digests of each conversation's transcript and loss text.

    ``turns_sha256`` covers role, newline, text, newline for every turn, and ``loss_sha256`` covers the unescaped text
    included in the loss. Turns may arrive in any order. A conversation whose turns are contiguous within a batch, as
    nearly all are after :func:`format_turns`, is hashed map-side, so its text is not shuffled. SHA-256 is sequential,
    so each remaining conversation is streamed through a single task, one batch of turns at a time.
    """
    formatted = F.array_join("segments.text", "")
    loss_text = template.unescape(
        F.expr("array_join(filter(segments, segment -> segment.loss).text, '')")
    )
    parsed = turns.withColumns(
        {
            "parsed": template.parse(formatted),
            "loss": loss_text,
            "n_chars": F.length(formatted),
        }
    )
    audit_rows = parsed.selectExpr(
        "conv_id",
        "position",
        "final",
        "last",
        "false AS digested",
        r"binary(array_join(transform(parsed, turn -> concat(turn.role, '\n', turn.text, '\n')), '')) AS transcript",
        "binary(loss) AS loss",
        "bigint(size(parsed)) AS n_turns",
        "bigint(length(loss)) AS loss_chars",
        "bigint(n_chars) AS formatted_chars",
        "bigint(NOT legal) AS n_illegal_turns",
    )
    schema = audit_rows.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _digest_complete_conversations(batch)

    def digest_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (turn for batch in batches for turn in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for digests in batched(
            (_digest_conversation(conv_turns) for _, conv_turns in conversations), 1000
        ):
            yield pa.RecordBatch.from_pylist(digests, arrow_schema)

    return (
        audit_rows.mapInArrow(digest_map_side, schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(digest_reduce_side, schema)
        .selectExpr(
            "conv_id",
            "n_turns",
            "lower(hex(transcript)) AS turns_sha256",
            "loss_chars",
            "lower(hex(loss)) AS loss_sha256",
            "formatted_chars",
            "n_illegal_turns",
            "final AS complete",
        )
    )
