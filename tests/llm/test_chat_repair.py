"""Test conversation repair on synthetic chats against a brute-force search over all edits."""

import heapq
import random
import re
from itertools import product

import pytest

from tests.llm.corpus import make_df, with_conflicting_columns
from tillsight.llm import jobs
from tillsight.llm.chat_repair import (
    ALLOWED_TRANSITIONS,
    START_STATE,
    ChatFormat,
    repair_conversations,
)

MESSAGE = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def brute_force_min_cost(roles, chat=ChatFormat()):
    """Return the minimum repair cost using Dijkstra's algorithm over single edits."""
    heap, visited = [(0, 0, START_STATE)], set()
    while True:
        cost, pos, last_role = heapq.heappop(heap)
        if pos == len(roles) and last_role in chat.last_roles:
            return cost
        if (pos, last_role) in visited:
            continue
        visited.add((pos, last_role))
        for role in ALLOWED_TRANSITIONS[last_role]:
            heapq.heappush(heap, (cost + chat.insert_cost, pos, role))
        if pos < len(roles):
            merges = [(chat.merge_cost, last_role)] if last_role != START_STATE else []
            for step_cost, role in [
                (0, role) for role in ALLOWED_TRANSITIONS[last_role]
            ] + merges:
                step_cost += chat.relabel_cost * (role != roles[pos])
                heapq.heappush(heap, (cost + step_cost, pos + 1, role))


def collect_repaired_parts(spark, rows, **options):
    """Repair the conversations and return their ordered parts, keyed by conversation ID."""
    turns_df = with_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )
    parts_by_conv = {}
    for row in sorted(
        repair_conversations(turns_df, **options).collect(), key=lambda row: row.part
    ):
        parts_by_conv.setdefault(row.conv_id, []).append(row)
    assert all(
        [row.part for row in parts] == list(range(len(parts)))
        for parts in parts_by_conv.values()
    )
    return parts_by_conv


def messages(parts):
    text = "".join(row.text for row in parts)
    parsed_messages = MESSAGE.findall(text)
    roles = [role for role, _ in parsed_messages]
    assert not MESSAGE.sub("", text) and roles == [
        role for row in parts for role in row.roles
    ]
    assert roles[-1] == "assistant"
    assert all(
        role in ALLOWED_TRANSITIONS[prev_role]
        for prev_role, role in zip([START_STATE, *roles], roles)
    )
    return parsed_messages


def assert_optimal_and_complete(spark, conversations, chat=ChatFormat(), **options):
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    repaired = collect_repaired_parts(spark, rows, chat=chat, **options)
    for conv_id, roles in enumerate(conversations):
        parts = repaired[conv_id]
        edit_cost = sum(
            row.n_merged * chat.merge_cost
            + row.n_relabelled * chat.relabel_cost
            + row.n_inserted * chat.insert_cost
            for row in parts
        )
        assert (
            sum(row.cost for row in parts)
            == edit_cost
            == brute_force_min_cost(roles, chat)
        )
        turn_texts = " ".join(text for _, text in messages(parts)).split()
        assert turn_texts == [f"t{turn}" for turn in range(len(roles))]


@pytest.mark.parametrize(
    "chat", [ChatFormat(), ChatFormat(merge_cost=5, relabel_cost=1.5)]
)
def test_repairs_all_short_conversations_optimally(spark, chat):
    roles = ["system", "user", "assistant", "tool", "narrator"]
    conversations = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    assert_optimal_and_complete(spark, conversations, chat)


def test_repair_is_optimal_when_conversations_are_split_into_parts(spark):
    rng = random.Random(4)
    conversations = [
        rng.choices(["system", "user", "assistant", "tool"], k=n) for n in (1, 7, 150)
    ]
    assert_optimal_and_complete(spark, conversations, part_turns=3, fan_in=8)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 2, " GPT ", None),
        (1, None, "Human", "{role} hello"),
        (1, -1, "system", ""),
        (2, 0, "user", "again"),
        (2, 0, "user", "again"),
        (2, 1, "user", long_text),
        (None, 5, None, "who?"),
        *((3, 7, "user", f"tie{n}") for n in range(2000)),
    ]
    repaired = collect_repaired_parts(spark, rows)
    assert messages(repaired[1]) == [
        ("system", ""),
        ("user", "{role} hello"),
        ("assistant", ""),
    ]
    assert messages(repaired[2]) == [
        ("user", f"again\n\n{long_text}"),
        ("assistant", ""),
    ]
    assert repaired[None][0].cost == 5 and len(messages(repaired[None])) == 2
    assert sorted(messages(repaired[3])[0][1].split()) == sorted(
        f"tie{n}" for n in range(2000)
    )
    assert max(row.n_turns for row in repaired[3]) < 400
    assert collect_repaired_parts(spark, rows[::-1]) == repaired


def test_handles_empty_input(spark):
    assert collect_repaired_parts(spark, []) == {}


def test_repairs_sample_conversations_optimally(spark, medium_dir):
    turns_by_conv = {}
    for row in sorted(jobs.read(spark, medium_dir, "conversations").collect()):
        turns_by_conv.setdefault(row.conv_id, []).append((row.role, row.text))
    rendered = jobs.rendered_chats(spark, medium_dir).collect()
    assert len(rendered) == len(turns_by_conv)
    for row in rendered:
        assert row.cost == brute_force_min_cost(
            [role for role, _ in turns_by_conv[row.conv_id]]
        )
        assert [message for message in messages([row]) if message[1]] == turns_by_conv[
            row.conv_id
        ]
