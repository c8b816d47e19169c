"""Format conversations as prefix trees for training, so that shared prefixes are computed only once.

Conversations are sorted by their turn hashes, which places those with a common prefix next to each other. Range
partitioning can spread even a single prefix across many tasks. Each task splits its partition into trees of bounded
size. Because the sort order is also depth-first order, each tree is built in a single pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.chat_template import ChatFormat, Turn
from footfall.llm.text import sanitize_text

# Number of leading turns in a conversation's range partitioning key.
ROUTING_TURNS = 16
ROWS_PER_BATCH = 32

INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
NODE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "attends": INTERVALS_TYPE,
        "weight": pa.int32(),
    }
)
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "node": pa.int32()})
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def build_prefix_trees(
    turns: DataFrame,
    chat_format: ChatFormat,
    max_tokens: int = 8192,
    max_members: int = 1024,
) -> DataFrame:
    """Merge conversations (`conv_id`, `turn`, `role`, `text`) into prefix trees, one training example per row.

    `token_ids`, `position_ids` and `loss_mask` contain each turn once, in depth-first order. Positions are relative to
    the start of the conversation. `nodes` gives each turn's `start` and `end` offsets in these lists, the intervals it
    `attends` to (its ancestors and, causally, itself), and its `weight`, the number of conversations that share it.
    `conversations` maps each `conv_id` to the `node` of its last turn. Small trees are packed into one row but do not
    attend to each other.

    A row is limited to `max_tokens` tokens and `max_members` conversations; the next row repeats the shared turns. If
    the prefix common to all conversations in a row exceeds half of `max_tokens`, it does not count toward the limit,
    so the row can exceed the limit by the prefix length. An oversized conversation gets its own row and is never
    truncated. A task must have enough memory for one conversation plus `max_tokens` tokens.

    A null role or text is treated as empty. Turns are ordered by `turn` with nulls last, and ties are broken by role
    and text. Duplicate rows are kept. Rows with a null `conv_id` are dropped. Other columns are ignored, and empty
    input produces no trees.
    """
    tokenizer = turns.sparkSession.sparkContext.broadcast(chat_format.tokenizer())

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree()
        for conv_id, conv_turns in _iter_rows(batches):
            conv_turns = [(turn["role"], turn["text"]) for turn in conv_turns.as_py()]
            shared_turns = tree.shared_steps(conv_turns)
            new_turns = [
                _EncodedTurn(turn, *chat_format.encode(tokenizer.value, turn))
                for turn in conv_turns[len(shared_turns) :]
            ]
            prefix_length = tree.opening_tokens(shared_turns)
            token_limit = max_tokens + (
                prefix_length if 2 * prefix_length > max_tokens else 0
            )
            exceeds_limit = (
                new_turns
                and len(tree.token_ids)
                + sum(len(encoded.tokens) for encoded in new_turns)
                > token_limit
            )
            if tree.conversations and (
                exceeds_limit or len(tree.conversations) >= max_members
            ):
                yield vars(tree)
                tree, shared_turns, new_turns = (
                    _PrefixTree(),
                    [],
                    shared_turns + new_turns,
                )
            tree.add(conv_id.as_py(), shared_turns, new_turns)
        if tree.conversations:
            yield vars(tree)

    conversations = _sorted_conversations(turns)
    return conversations.mapInArrow(
        lambda batches: _iter_batches(build_trees(batches), TREE_SCHEMA),
        from_arrow_schema(TREE_SCHEMA),
    )


def decode_conversations(trees: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` text, the `turns` parsed from it, and `loss_text`, the unescaped text of the
    tokens included in the loss.
    """
    tokenizer = trees.sparkSession.sparkContext.broadcast(chat_format.tokenizer())
    template = chat_format.template

    def decode(ids: np.ndarray) -> str:
        return tokenizer.value.decode(ids.tolist())

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for token_ids, loss_mask, nodes, conversations in _iter_rows(batches):
            ids = token_ids.values.to_numpy()
            mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for conversation in conversations.as_py():
                attention_intervals = nodes[conversation["node"]]["attends"].as_py()
                token_indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in attention_intervals
                    ]
                )
                formatted = decode(ids[token_indices])
                yield {
                    "conv_id": conversation["conv_id"],
                    "formatted": formatted,
                    "turns": template.parse(formatted),
                    "loss_text": template.unescape(
                        decode(ids[token_indices[mask[token_indices]]])
                    ),
                }

    input_df = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return input_df.mapInArrow(
        lambda batches: _iter_batches(decode_trees(batches), CONVERSATION_SCHEMA),
        from_arrow_schema(CONVERSATION_SCHEMA),
    )


@dataclass
class _EncodedTurn:
    """A tokenized turn of the most recently added conversation, with its node index in the tree."""

    turn: Turn
    tokens: list[int]
    mask: list[bool]
    node: int = -1


@dataclass
class _PrefixTree:
    token_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    path: list[_EncodedTurn] = field(default_factory=list)

    def shared_steps(self, turns: list[Turn]) -> list[_EncodedTurn]:
        return [
            encoded
            for encoded, _ in takewhile(
                lambda pair: pair[0].turn == pair[1], zip(self.path, turns)
            )
        ]

    def opening_tokens(self, shared_turns: list[_EncodedTurn]) -> int:
        """Count the tokens in the prefix of `shared_turns` that is common to every conversation in the tree."""
        return sum(
            len(encoded.tokens)
            for encoded in shared_turns
            if self.nodes[encoded.node]["weight"] == len(self.conversations)
        )

    def add(
        self,
        conv_id: int,
        shared_turns: list[_EncodedTurn],
        new_turns: list[_EncodedTurn],
    ) -> None:
        """Add a conversation by appending `new_turns` as a branch after `shared_turns`."""
        intervals = self.nodes[shared_turns[-1].node]["attends"] if shared_turns else []
        position = sum(end - start for start, end in intervals)
        for encoded in new_turns:
            start, end = len(self.token_ids), len(self.token_ids) + len(encoded.tokens)
            is_contiguous = intervals and intervals[-1][1] == start
            intervals = (
                [*intervals[:-1], (intervals[-1][0], end)]
                if is_contiguous
                else [*intervals, (start, end)]
            )
            encoded.node = len(self.nodes)
            self.nodes.append(
                {"start": start, "end": end, "attends": intervals, "weight": 0}
            )
            self.token_ids += encoded.tokens
            self.loss_mask += encoded.mask
            self.position_ids += range(position, position + len(encoded.tokens))
            position += len(encoded.tokens)
        self.path = shared_turns + new_turns
        for encoded in self.path:
            self.nodes[encoded.node]["weight"] += 1
        self.conversations.append((conv_id, self.path[-1].node))


def _sorted_conversations(turns: DataFrame) -> DataFrame:
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    sorted_turns = F.array_sort(
        F.collect_list(
            F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role, text)
        )
    )
    conversations = (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "path",
            F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])),
        )
    )
    partitioned = conversations.repartitionByRange(
        F.slice("path", 1, ROUTING_TURNS), "conv_id"
    )
    return partitioned.sortWithinPartitions("path", "conv_id").select(
        "conv_id", "turns"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
