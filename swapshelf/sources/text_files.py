"""Lossless CSV and JSON exports."""

import uuid
from functools import partial

from pyspark.sql import DataFrame

from swapshelf.operators.frames import differing_rows
from swapshelf.sources.dataset import Dataset, to_ddl, run_concurrently
from swapshelf.sources.manifest import TableFiles

# RFC 4180 quoting, preserving leading and trailing whitespace. A null is written as an empty
# field, and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_text(dataset: Dataset, name: str, df: DataFrame) -> DataFrame:
    """Write `df` in order as the tables `<name>_csv` and `<name>_json`, and read the CSV back.

    Raises RuntimeError if the two exports differ, in which case the caller has nothing to commit.
    """
    csv_path = dataset.new_path(f"{name}_csv")
    json_path = dataset.new_path(f"{name}_json")
    run_concurrently(
        dataset.spark,
        [
            partial(df.write.options(**CSV_OPTIONS).csv, csv_path),
            partial(df.write.json, json_path, ignoreNullFields=False),
        ],
    )
    # The CSV reader replaces empty fields with `nullValue`, then converts matching values to null.
    # The default is the empty string, so use a unique sentinel to preserve empty strings.
    read_options = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
    dataset.attach(
        f"{name}_csv", TableFiles(to_ddl(df), [csv_path], "csv", read_options)
    )
    dataset.attach(f"{name}_json", TableFiles(to_ddl(df), [json_path], "json"))

    csv_df = dataset.tables[f"{name}_csv"]
    json_df = dataset.tables[f"{name}_json"]
    if not differing_rows(csv_df, json_df).isEmpty():
        raise RuntimeError(
            f"the exports in {csv_path} and {json_path} do not hold the same rows"
        )
    return csv_df
