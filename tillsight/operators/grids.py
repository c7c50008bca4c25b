"""Parse stored hyperparameter grids and expand them into parameter combinations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import finite_or_null, is_full_match, evaluate_once
from tillsight.runtime import repartition_without_coalescing

POINTS_PER_CHUNK = 10_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}(")'
_VALID_ESCAPE_PATTERN = r"(?i)\\ud[89ab]..\\ud[c-f]..|\\[^u]"
_SURROGATE_PATTERN = r"(?i)\\ud[89a-f]"
_NUMBER_LIST_PATTERN = r"\[[-+0-9.eE,\s]*+\]"


def parse_grid_files(files_df: DataFrame) -> DataFrame:
    """Return the parsed ``models`` for each ``file_path``, or a ``problem`` if the file is invalid.

    JSON is parsed one level at a time, leaving nested values as raw strings. This lets a duplicate
    key resolve to its last value, regardless of what the earlier values contain.
    """

    def parse_numbers(text: Column) -> Column:
        values = F.from_json(
            F.when(is_full_match(text, _NUMBER_LIST_PATTERN), text), "array<double>"
        )
        return F.array_sort(
            F.array_distinct(F.transform(values, lambda x: finite_or_null(x) + 0.0))
        )

    def build_model_struct(name: Column, grid: Column) -> Column:
        choices = F.transform(grid["value"], parse_numbers)
        return F.struct(
            name.alias("model_name"),
            grid["key"].alias("params"),
            choices.alias("choices"),
        )

    def is_invalid(values: Column) -> Column:
        return values.isNull() | F.exists(values, F.isnull)

    grids = F.transform(
        "members.value",
        lambda text: _deduplicate_entries(
            F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
        ),
    )
    error_message = (
        F.when(F.isnull("members"), "Expected one JSON object.")
        .when(
            F.regexp_replace("json", _VALID_ESCAPE_PATTERN, "").rlike(
                _SURROGATE_PATTERN
            ),
            "Invalid Unicode.",
        )
        .when(~F.forall("members.value", _is_object), "A model is no object.")
        .when(
            F.exists(F.flatten("models.choices"), is_invalid),
            "Expected lists of numbers.",
        )
    )
    return (
        # Blank out string values, which the next parsing level could mistake for objects or arrays.
        files_df.withColumn(
            "json", F.regexp_replace("content", _KEY_OR_STRING_PATTERN, "$1$2$3")
        )
        .withColumn(
            "members",
            evaluate_once(_deduplicate_entries(_parse_single_object(F.col("json")))),
        )
        .withColumn(
            "models",
            evaluate_once(F.zip_with("members.key", grids, build_model_struct)),
        )
        .withColumn("problem", error_message)
        .withColumn("models", F.when(F.isnull("problem"), F.col("models")))
        .select("file_path", "models", "problem")
    )


def _is_object(text: Column) -> Column:
    return F.ifnull(text.startswith("{"), F.lit(False))


def _parse_single_object(text: Column) -> Column:
    """Parse a JSON object into a map of raw JSON strings, or null if there is trailing content.

    Spark stops parsing after the first value, so the text is wrapped in an array with a sentinel.
    The sentinel is parsed as the second element only if nothing else follows the object.
    """
    sentinel = F.md5(text)
    wrapped_json = F.format_string('[%s,{"%s":0}]', text, sentinel)
    objects = F.from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return F.when(F.map_contains_key(F.get(objects, 1), sentinel), F.get(objects, 0))


def _deduplicate_entries(parsed_map: Column) -> Column:
    """Return map entries sorted by ``key``, keeping only the last entry for each key."""
    reversed_entries = F.reverse(F.map_entries(parsed_map))
    return F.transform(
        F.array(reversed_entries),
        lambda entries: F.transform(
            F.array_sort(F.array_distinct(entries["key"])),
            lambda key: F.get(
                entries, F.array_position(entries["key"], key).cast("int") - 1
            ),
        ),
    )[0]


def grid_points(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file, model and parameter combination, numbered in sorted order.

    Each combination is decoded from its index as a mixed-radix number. This avoids sorts and joins
    and lets the chunks of a large grid be distributed across tasks.
    """

    def count_combinations(choices: Column) -> Column:
        return F.aggregate(
            choices, F.lit(1).cast("bigint"), lambda acc, values: acc * F.size(values)
        )

    def decode_param_value(values: Column, position: Column) -> Column:
        stride = count_combinations(F.slice("choices", position + 2, F.size("choices")))
        return values[F.floor(F.col("index") / stride) % F.size(values)]

    last_index = F.col("last_index")
    chunk_end = F.least(F.col("chunk_start") + (POINTS_PER_CHUNK - 1), last_index)
    chunks_df = (
        parsed_df.select("file_path", F.inline("models"))
        .withColumn("last_index", count_combinations(F.col("choices")) - 1)
        .filter(last_index >= 0)
        .withColumn(
            "chunk_start",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(POINTS_PER_CHUNK))),
        )
    )
    return (
        repartition_without_coalescing(
            chunks_df, "file_path", "model_name", "chunk_start"
        )
        .withColumn("index", F.explode(F.sequence("chunk_start", chunk_end)))
        .select(
            "file_path",
            "model_name",
            (F.col("index") + 1).cast("int").alias("point_no"),
            "params",
            F.transform("choices", decode_param_value).alias("param_values"),
        )
    )
