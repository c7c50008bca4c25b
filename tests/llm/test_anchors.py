"""Test that an anchor depends only on the words in its window, not on the surrounding context."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm.anchors import anchor_runs

TEXTS = st.lists(st.none() | st.text("ab\u00a0é \t\n\x0b", max_size=80), max_size=6)
MAX_RUN_LENGTH = 4


def get_anchor_runs(texts, window, anchor_words):
    runs = anchor_runs(
        window, anchor_words, MAX_RUN_LENGTH, pa.array(texts, pa.string())
    )
    return runs.to_pylist()


@given(TEXTS, st.integers(1, 4), st.integers(0, 4))
@settings(max_examples=300, deadline=None)
def test_runs_cover_every_window_and_equal_windows_share_an_anchor(
    texts, anchor_words, extra_words
):
    window, anchors = anchor_words + extra_words, {}
    for text, runs in zip(
        texts, get_anchor_runs(texts, window, anchor_words), strict=True
    ):
        words = (text or "").encode().split()
        windows = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        covered = [
            (pos, run) for run in runs for pos in range(run["first"], run["end"])
        ]
        assert [pos for pos, _ in covered] == list(range(len(windows)))
        counts = Counter(windows)
        for pos, run in covered:
            assert pos // MAX_RUN_LENGTH == run["first"] // MAX_RUN_LENGTH
            assert anchors.setdefault(windows[pos], run["anchor"]) == run["anchor"]
            assert run["recurs"] or counts[windows[pos]] == 1


@given(TEXTS)
@settings(deadline=None)
def test_runs_are_independent_of_batching(texts):
    assert get_anchor_runs(texts, 4, 2) == [
        get_anchor_runs([text], 4, 2)[0] for text in texts
    ]


def test_anchor_repeated_only_across_texts_is_not_marked_recurring():
    text = " ".join(map(str, range(100)))
    assert not any(
        run["recurs"] for runs in get_anchor_runs([text, text], 35, 12) for run in runs
    )
