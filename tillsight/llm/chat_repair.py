"""Repair conversation role sequences with minimum-cost edits and render them for training.

A finite automaton defines the valid role transitions. A turn may be kept, relabelled, or merged
into the previous message, and empty messages may be inserted. Dynamic programming over the states
finds the minimum-cost edit sequence from the start state to an accepting state.

No task has to hold a whole conversation. Turns are split into parts, and each part is summarized as
a state-to-state cost matrix. These small matrices are combined, by tree reduction if there are
many, to resolve the boundary states. Each part is then repaired given its entry and exit states.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import make_batched_udf
from tillsight.llm.frames import store

START_STATE = ""
# Valid next roles for each role and for START_STATE.
ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "function": "tool",
}

_REPAIRED_SCHEMA = "roles array<string>, cost double, n_merged int, n_relabelled int, n_inserted int, text string"
_BOUNDARIES_SCHEMA = "array<struct<entry:int,exit:int,part:long,is_last:boolean>>"

# (action, role of the message that the edit creates or extends)
Edit = tuple[str, str]
EditPath = tuple[float, tuple[Edit, ...]]


@dataclass(frozen=True)
class ChatFormat:
    """Role transitions, edit costs and the message template (ChatML by default).

    Merging a turn into a message with a different role incurs both the merge and relabel costs.
    """

    legal_turns: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    last_roles: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.0
    template: str = "<|im_start|>{role}\n{text}<|im_end|>\n"
    merge_separator: str = "\n\n"


def repair_conversations(
    turns_df: DataFrame,
    chat: ChatFormat = ChatFormat(),
    part_turns: int = 256,
    fan_in: int = 1024,
) -> DataFrame:
    """Repair conversations given as ``conv_id, turn, role, text`` and render them as ``text``.

    Most conversations produce one row. One whose turn numbers span more than ``part_turns``
    produces several; concatenate their texts in ``part`` order for the full rendering. The other
    columns are ``n_turns``, the ``roles`` of the messages started, ``cost``, and the edit counts.

    Turns are ordered by integer turn number (null as 0), with ties broken by a hash, and duplicate
    rows are dropped. Roles are trimmed and case-insensitive; unknown or null roles are relabelled.
    Null text is treated as empty, and long text is not truncated. Rows with a null ``conv_id`` form
    one conversation. Cost ties are broken deterministically. Empty input produces empty output.
    """
    if min(part_turns, fan_in) < 2:
        raise ValueError("part_turns and fan_in must be at least 2.")
    spark = turns_df.sparkSession
    automaton = Automaton(chat)
    cost_matrix_udf = make_batched_udf(spark, automaton.cost_matrix, "array<double>")
    parts_df = store(
        _split_conversations(turns_df, part_turns).withColumn(
            "costs", cost_matrix_udf("turns.role")
        )
    )
    repair_udf = make_batched_udf(spark, automaton.repair, _REPAIRED_SCHEMA)
    return (
        parts_df.join(
            _resolve_boundary_states(parts_df.drop("turns"), automaton, fan_in),
            ["conversation", "place"],
        )
        .withColumn(
            "repaired",
            repair_udf("turns.role", "turns.text", "entry", "exit", "is_last"),
        )
        .select(
            "conversation.conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            "repaired.*",
        )
    )


class Automaton:
    """Weighted automaton for a chat format. Each state is the role of the most recent message."""

    def __init__(self, chat: ChatFormat):
        self.chat = chat
        self.states = [
            START_STATE,
            *(role for role in chat.legal_turns if role != START_STATE),
        ]
        self.insertions = self._cheapest_insertions()
        self.endings = [
            min(self.insertions[state, last_role] for last_role in chat.last_roles)
            for state in self.states
        ]
        if self.endings[0][0] == inf:
            raise ValueError("No legal conversation reaches one of the last roles.")
        self.steps = {
            role: [
                [self._cheapest_step(role, src, dst) for dst in self.states]
                for src in self.states
            ]
            for role in (*self.states[1:], None)
        }
        self.step_costs = {
            role: np.array([[cost for cost, _ in row] for row in edit_paths])
            for role, edit_paths in self.steps.items()
        }

    def cost_matrix(self, roles: list[str | None]) -> np.ndarray:
        """Return the minimum state-to-state costs for a role sequence, in row-major order."""
        return self.product([self.step_costs[self._known(role)] for role in roles])

    def product(self, matrices: list) -> np.ndarray:
        """Return the flattened min-plus product of the cost matrices of consecutive segments."""
        combined = reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1),
            self._square(matrices),
        )
        return combined.ravel()

    def cheapest_states(
        self, matrices: list, entry: int, exit: int | None
    ) -> list[int]:
        """Return the state at each segment boundary on the minimum-cost (Viterbi) path.

        Includes both endpoints. If ``exit`` is None, the exit state minimizes the total cost,
        including the cost of ending the conversation.
        """
        costs = np.where(np.arange(len(self.states)) == entry, 0.0, inf)
        backpointers = []
        for matrix in self._square(matrices):
            candidate_costs = costs[:, None] + matrix
            backpointers.append(candidate_costs.argmin(axis=0))
            costs = candidate_costs.min(axis=0)
        if exit is None:
            exit = int((costs + [cost for cost, _ in self.endings]).argmin())
        path = [exit]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]

    def repair(
        self, roles: list, texts: list[str], entry: int, exit: int, is_last: bool
    ) -> tuple:
        """Repair and render one part, leaving its final message unclosed unless ``is_last``."""
        roles = [self._known(role) for role in roles]
        path = self.cheapest_states(
            [self.step_costs[role] for role in roles], entry, exit
        )
        edit_paths = [
            self.steps[role][src][dst] for role, src, dst in zip(roles, path, path[1:])
        ]
        if is_last:
            edit_paths.append(self.endings[exit])

        prefix, _, suffix = self.chat.template.partition("{text}")
        rendered = []
        started_roles = []
        actions = []
        current_role = self.states[entry]
        for (_, edits), text in zip(edit_paths, [*texts, ""]):
            for action, role in edits:
                actions.append(action)
                if action == "merge":
                    rendered.append(self.chat.merge_separator)
                elif action != "relabel":
                    rendered.append(
                        suffix.format(role=current_role)
                        if current_role != START_STATE
                        else ""
                    )
                    rendered.append(prefix.format(role=role))
                    started_roles.append(current_role := role)
            rendered.append(text)
        rendered.append(suffix.format(role=current_role) if is_last else "")
        edit_counts = map(actions.count, ("merge", "relabel", "insert"))
        return (
            started_roles,
            sum(cost for cost, _ in edit_paths),
            *edit_counts,
            "".join(rendered),
        )

    def _known(self, role: str | None) -> str | None:
        role = (role or "").strip().lower()
        role = self.chat.aliases.get(role, role)
        return role if role in self.steps else None

    def _square(self, matrices: list) -> np.ndarray:
        return np.reshape(matrices, (-1, len(self.states), len(self.states)))

    def _cheapest_insertions(self) -> dict[tuple[str, str], EditPath]:
        """Compute all-pairs shortest paths between states using only empty-message insertions."""
        edit_paths = {
            (src, dst): (0.0 if src == dst else inf, ())
            for src in self.states
            for dst in self.states
        }
        for _ in self.states:
            for (src, dst), (cost, edits) in edit_paths.items():
                for role in self.chat.legal_turns[dst]:
                    candidate = (
                        cost + self.chat.insert_cost,
                        (*edits, ("insert", role)),
                    )
                    edit_paths[src, role] = min(edit_paths[src, role], candidate)
        return edit_paths

    def _cheapest_step(self, role: str | None, src: str, dst: str) -> EditPath:
        """Return the minimum-cost edit path from ``src`` to ``dst`` that consumes one turn."""
        candidates = [(inf, ())]
        for intermediate in self.states:
            if dst in self.chat.legal_turns[intermediate]:
                cost, edits = self.insertions[src, intermediate]
                candidates.append((cost, (*edits, ("begin", dst))))
        if src == dst != START_STATE:
            candidates.append((self.chat.merge_cost, (("merge", dst),)))
        cost, edits = min(candidates)
        if role == dst:
            return cost, edits
        return cost + self.chat.relabel_cost, (*edits, ("relabel", dst))


def _split_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Split each conversation into bounded parts of sorted ``turns``, with ``place`` as sort key.

    A part covers a range of turn numbers. If duplicate turn numbers make a range too large, it is
    split further by turn number and hash bucket.
    """
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.zeroifnull(F.col("turn").cast("long")).alias("turn"),
        F.col("role").cast("string"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumns(
        {
            "range": F.col("turn") - F.pmod("turn", F.lit(part_turns)),
            "tie": F.shiftrightunsigned(F.xxhash64("role", "text"), 32),
        }
    )
    n_slots = F.ceil(F.count("*") / part_turns).alias("slots")
    skewed_ranges_df = store(
        normalized_df.groupBy("conversation", "range")
        .agg(n_slots)
        .filter(F.col("slots") > 2)
    )
    sort_key = F.when(
        F.col("slots").isNull(), _part_sort_key(F.col("range"), F.lit(0))
    ).otherwise(
        _part_sort_key(F.col("turn"), F.shiftright(F.col("tie") * F.col("slots"), 32))
    )
    return (
        normalized_df.join(skewed_ranges_df, ["conversation", "range"], "left")
        .groupBy("conversation", sort_key.alias("place"))
        .agg(
            F.sort_array(F.collect_set(F.struct("turn", "tie", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("n_parts", F.lit(1).cast("long"))
    )


def _resolve_boundary_states(
    segments_df: DataFrame, automaton: Automaton, fan_in: int
) -> DataFrame:
    """Find each segment's ``entry`` and ``exit`` states on its conversation's minimum-cost path.

    A segment is one or more consecutive parts. Also returns the index of its first ``part`` and
    an ``is_last`` flag.
    """
    spark = segments_df.sparkSession
    members = F.sort_array(F.collect_list(F.struct("place", "n_parts", "costs"))).alias(
        "members"
    )
    max_segments, max_slot = (
        segments_df.groupBy("conversation")
        .agg(F.count("*").alias("count"), F.max("place.slot").alias("slot"))
        .agg(F.zeroifnull(F.max("count")), F.max("slot"))
        .first()
    )
    if max_segments <= fan_in:
        root_boundaries = {"entry": 0, "exit": None, "part": 0}
        groups_df = (
            segments_df.groupBy("conversation")
            .agg(members)
            .withColumns(
                {
                    name: F.lit(value).cast("int")
                    for name, value in root_boundaries.items()
                }
            )
            .withColumn("is_last", F.lit(True))
        )
    else:
        turn = F.col("place.turn")
        slot = F.col("place.slot")
        shift_bits = fan_in.bit_length() - 1
        # To preserve order, merge parts that share a turn number before merging adjacent turns.
        parent_key = _part_sort_key(
            turn if max_slot else F.shiftright(turn, shift_bits),
            F.shiftright(slot, shift_bits),
        )
        product_udf = make_batched_udf(spark, automaton.product, "array<double>")
        groups_df = store(
            segments_df.groupBy("conversation", parent_key.alias("wider"))
            .agg(members, F.sum("n_parts").alias("n_parts"))
            .withColumnRenamed("wider", "place")
            .withColumn("costs", product_udf("members.costs"))
        )
        group_boundaries_df = _resolve_boundary_states(
            groups_df.drop("members"), automaton, fan_in
        )
        groups_df = groups_df.join(group_boundaries_df, ["conversation", "place"])

    propagate_udf = make_batched_udf(
        spark, partial(_propagate_boundary_states, automaton), _BOUNDARIES_SCHEMA
    )
    child_boundaries = propagate_udf(
        "members.costs", "members.n_parts", "entry", "exit", "part", "is_last"
    )
    return (
        groups_df.select(
            "conversation",
            F.col("members.place").alias("place"),
            child_boundaries.alias("inner"),
        )
        .select("conversation", F.inline(F.arrays_zip("place", "inner")))
        .select("conversation", "place", "inner.*")
    )


def _propagate_boundary_states(
    automaton: Automaton,
    matrices: list,
    n_parts: list[int],
    entry: int,
    exit: int | None,
    part: int,
    is_last: bool,
) -> list[tuple]:
    """Derive ``(entry, exit, part, is_last)`` for each child segment from its parent's values."""
    path = automaton.cheapest_states(matrices, entry, exit)
    part_offsets = (part + np.cumsum(n_parts) - n_parts).tolist()
    is_last_flags = [False] * (len(n_parts) - 1) + [is_last]
    return list(zip(path, path[1:], part_offsets, is_last_flags))


def _part_sort_key(turn: Column, slot: Column) -> Column:
    return F.struct(turn.alias("turn"), slot.cast("long").alias("slot"))
