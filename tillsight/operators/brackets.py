"""Match returned units to sold units in LIFO order, using stack-based bracket matching."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import TypeVar

import pyarrow as pa

Label = TypeVar("Label")

# Values of a row's side: matched units, unmatched sale units or unmatched return units.
MATCHED, OPEN_SALE, OPEN_RETURN = 0, 1, -1
ROWS_PER_BATCH = 10_000

_NULL_LINE = (None, None)


def match_units(
    entries: Iterable[tuple[Label, int]],
) -> Iterator[tuple[Label | None, Label | None, int]]:
    """Match returns to sales and yield ``(sale, return, units)`` tuples.

    ``entries`` are ``(label, units)`` pairs in reverse chronological order, with negative units for
    returns. Unmatched units are paired with None, in the order in which they would be matched.
    """
    return_stack = []
    for label, units in entries:
        if units < 0:
            return_stack.append((label, -units))
        while units > 0:
            return_label, return_units = (
                return_stack.pop() if return_stack else (None, units)
            )
            yield label, return_label, min(units, return_units)
            if (units := units - return_units) < 0:
                return_stack.append((return_label, -units))
    for return_label, return_units in reversed(return_stack):
        yield None, return_label, return_units


def pair_lines(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match returns to sales within one sorted partition.

    Input columns are the group keys, invoice, time and quantity. Output columns are the group keys,
    the invoice and time of the sale and of the return, units, side, and the running total of
    preceding units on that side.

    Unmatched sales are emitted only for the first group and unmatched returns only for the last,
    since no others can have a match in an adjacent partition.
    """
    lines = (
        line
        for batch in batches
        for line in zip(*(column.to_pylist() for column in batch))
    )
    rows = _iter_matched_rows(lines)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _iter_matched_rows(lines: Iterable[tuple]) -> Iterator[tuple]:
    open_returns = []
    for group_index, (group_key, group_lines) in enumerate(
        groupby(lines, lambda line: line[:-3])
    ):
        open_returns, running_totals = [], Counter()
        for sale_line, return_line, units in match_units(
            (line[-3:-1], line[-1]) for line in group_lines
        ):
            side = (
                OPEN_RETURN if not sale_line else MATCHED if return_line else OPEN_SALE
            )
            row = (
                *group_key,
                *(sale_line or _NULL_LINE),
                *(return_line or _NULL_LINE),
                units,
                side,
                running_totals[side],
            )
            running_totals[side] += units
            if side == OPEN_RETURN:
                open_returns.append(row)
            elif side == MATCHED or group_index == 0:
                yield row
    yield from open_returns
