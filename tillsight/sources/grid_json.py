"""Parse hyperparameter grids from JSON of the form ``{model: {parameter: [numbers]}}``."""

import json
import sys

Grid = dict[str, list[float]]
Grids = dict[str, Grid]


def parse_grids(text: str) -> Grids:
    """Parse grids, with parameters sorted by name and their values sorted and deduplicated.

    Raises ``ValueError`` for invalid input. For duplicate keys, the last value is used.
    """
    return {
        model: {
            param: _parse_param_values(param, values)
            for param, values in sorted(_parse_object_items(grid))
        }
        for model, grid in _parse_object_items(json.loads(text, parse_int=float))
    }


def _parse_object_items(value: object) -> list[tuple[str, object]]:
    if not isinstance(value, dict):
        raise ValueError("Expected an object of models, each an object of parameters.")
    if any("\ud800" <= char <= "\udfff" for name in value for char in name):
        raise ValueError("A name is not valid Unicode.")
    return list(value.items())


def _parse_param_values(param: str, values: object) -> list[float]:
    if not isinstance(values, list) or not all(
        isinstance(value, float) and abs(value) <= sys.float_info.max
        for value in values
    ):
        raise ValueError(f"Parameter {param} must be a list of finite numbers.")
    return sorted(set(values))
