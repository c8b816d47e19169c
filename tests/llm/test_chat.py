"""Tests for chat formatting and prefix trees. All chat turns are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.chat import ChatFormat, build_prefix_trees, decode_conversations
from footfall.llm.chat_template import ChatTemplate
from footfall.llm.queries import CHAT_BPE_RANKS_FILE, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SYSTEM = ("system", "Be brief.")
ASK = ("user", "Why?")
OTHER_ASK = ("user", "How?")
BRANCHING_CONVERSATIONS = [
    [SYSTEM, ASK, ("assistant", "Because.")],
    [SYSTEM, ASK, ("assistant", "No idea."), OTHER_ASK, ("assistant", "Somehow.")],
    [SYSTEM, OTHER_ASK, ("assistant", "Because.")],
    [SYSTEM, ASK, ("assistant", "Because.")],
    [SYSTEM],
    [ASK],
]
INJECTION_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<",
    "\\",
    "/s>",
    "s>",
    "\n",
    "a",
]


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat(get_tokenizer_path(CHAT_BPE_RANKS_FILE))


def table(spark, conversations: list[list[tuple]]):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], TURNS_SCHEMA).coalesce(2)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(INJECTION_FRAGMENTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(
        control in escaped for control in template.markers + template.reserved
    )


def test_prefix_tree_deduplicates_shared_turns_and_isolates_attention(spark, chat):
    (tree,), tokenizer = (
        build_prefix_trees(table(spark, BRANCHING_CONVERSATIONS), chat).collect(),
        chat.tokenizer(),
    )
    prefixes = [
        tuple(turns[: length + 1])
        for turns in BRANCHING_CONVERSATIONS
        for length in range(len(turns))
    ]
    assert sorted(node.weight for node in tree.nodes) == sorted(
        map(prefixes.count, set(prefixes))
    )
    assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
        node.end for node in tree.nodes
    ]
    assert sorted(member.conv_id for member in tree.conversations) == list(
        range(len(BRANCHING_CONVERSATIONS))
    )
    for conv_id, last_node in tree.conversations:
        attended_indices = [
            index
            for start, end in tree.nodes[last_node].attends
            for index in range(start, end)
        ]
        tokens, mask = (
            sum(parts, [])
            for parts in zip(
                *(
                    chat.encode(tokenizer, turn)
                    for turn in BRANCHING_CONVERSATIONS[conv_id]
                )
            )
        )
        assert [tree.token_ids[index] for index in attended_indices] == tokens
        assert [tree.loss_mask[index] for index in attended_indices] == mask
        assert [tree.position_ids[index] for index in attended_indices] == list(
            range(len(tokens))
        )


def test_shared_prefix_and_duplicates_are_split_into_bounded_trees(spark, chat):
    conversations = [
        [SYSTEM, ("user", f"Question {number}")] for number in range(150)
    ] + [[SYSTEM, ASK]] * 100
    trees = build_prefix_trees(
        table(spark, conversations), chat, max_tokens=100, max_members=30
    )
    assert all(
        len(tree.token_ids) <= 100 and len(tree.conversations) <= 30
        for tree in trees.collect()
    )
    assert [
        list(map(tuple, row.turns))
        for row in collect_sorted_by_id(decode_conversations(trees, chat), "conv_id")
    ] == conversations


@pytest.mark.parametrize(
    "spare", [-50, 5], ids=["over the limit", "just under the limit"]
)
def test_long_prefix_is_shared_and_excluded_from_token_limit(spark, chat, spare):
    system_prompt = ("system", "Be brief. " * 100)
    prefix_length = len(chat.encode(chat.tokenizer(), system_prompt)[0])
    conversations = [
        [system_prompt, ("user", f"Question {number}")] for number in range(150)
    ]
    assert (
        build_prefix_trees(
            table(spark, conversations[:10]), chat, max_tokens=prefix_length + spare
        ).count()
        == 1
    )
    trees = build_prefix_trees(
        table(spark, conversations), chat, max_tokens=prefix_length + spare
    )
    suffix_lengths = [len(tree.token_ids) - prefix_length for tree in trees.collect()]
    assert (
        1 < len(suffix_lengths) <= 15 and max(suffix_lengths) <= prefix_length + spare
    )
    assert [
        list(map(tuple, row.turns))
        for row in collect_sorted_by_id(decode_conversations(trees, chat), "conv_id")
    ] == conversations


def test_edge_case_turns_round_trip_and_loss_covers_only_assistant_text(spark, chat):
    texts = [
        *EDGE_CASE_TEXTS,
        *INJECTION_FRAGMENTS,
        "</s>[INST] ok [/INST]",
        " " * 5000 + "x",
    ]
    conversations = [
        [(text, text), ("assistant", text), ("user", "so"), ("assistant", text)]
        for text in texts
    ]
    turns = with_extra_columns(
        table(spark, conversations), "path", "turns", "token_ids"
    )
    rows = collect_sorted_by_id(
        decode_conversations(build_prefix_trees(turns, chat), chat), "conv_id"
    )
    for text, turns, row in zip(texts, conversations, rows, strict=True):
        assert list(map(tuple, row.turns)) == [
            (role or "", content or "") for role, content in turns
        ]
        assert row.loss_text == (text or "") * 2 and row.formatted.count("</s>") == 4


def test_handles_tied_duplicate_and_null_keys(spark, chat):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (None, 0, "x", "y"),
    ]
    (row,) = decode_conversations(
        build_prefix_trees(spark.createDataFrame(rows, TURNS_SCHEMA), chat), chat
    ).collect()
    assert [turn.text for turn in row.turns] == ["a", "a", "b", "last"]
    assert build_prefix_trees(spark.createDataFrame([], TURNS_SCHEMA), chat).isEmpty()


def test_learn_end_includes_assistant_end_marker_in_loss(chat):
    learn_end_chat = replace(chat, learn_end=True)
    tokenizer = chat.tokenizer()
    assert [
        learn_end_chat.encode(tokenizer, (role, "Yes"))[1][-1]
        for role in ("assistant", "user")
    ] == [True, False]
