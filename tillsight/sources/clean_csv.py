"""Read and write cleaned invoice lines as standard CSV with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame

from tillsight.sources.schemas import CLEAN_LINE_SCHEMA, LINE_COLUMNS
from tillsight.sources.workspace import Workspace

FOLDER = "clean_csv"
# Line breaks inside fields make a file unsplittable, so files are kept small enough for one task.
LINES_PER_FILE = 1_000_000

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_clean_csv(workspace: Workspace, lines: DataFrame) -> None:
    """Overwrite the workspace's CSV files. Null is an empty field; an empty string is ``""``."""
    writer = lines.select(*LINE_COLUMNS).write.options(
        **DIALECT, maxRecordsPerFile=LINES_PER_FILE
    )
    writer.csv(workspace.path(FOLDER), mode="overwrite")


def read_clean_csv(workspace: Workspace) -> DataFrame:
    """Read the workspace's CSV files, failing on any record that does not match the schema."""
    reader = workspace.spark.read.schema(CLEAN_LINE_SCHEMA).options(
        **DIALECT, mode="FAILFAST"
    )
    # Empty fields are always null. A sentinel nullValue that never occurs preserves "" as a string.
    return reader.csv(
        workspace.path(FOLDER), multiLine=True, nullValue=uuid.uuid4().hex
    )
