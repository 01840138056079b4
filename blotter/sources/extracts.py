"""Read and land full CSV extracts from the records system: wide files whose columns are resolved by header name."""

import csv
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.functions.csv_values import CSV_DIALECT, parse_as
from blotter.operators.deliveries import EXPORT_FIELDS
from blotter.session import PARALLEL_WRITE_SETTINGS, temporary_defaults
from blotter.sources.exports import scanned_file_name
from blotter.sources.files import Folder
from blotter.workspace import materialize, new_folder

# Source header names for the optional case number and the columns that the model requires.
COLUMN_TITLES = {
    "record_no": "Record No",
    "date_rptd": "Date Rptd",
    "date_occ": "DATE OCC",
    "time_occ": "TIME OCC",
    "area_name": "AREA NAME",
    "part_1_2": "Part 1-2",
    "crm_cd_desc": "Crm Cd Desc",
    "vict_age": "Vict Age",
    "vict_sex": "Vict Sex",
    "lat": "LAT",
    "lon": "LON",
}
LINES_PER_PART = 1_000_000

_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


def read_extract(
    spark: SparkSession, path: str, *, multi_line: bool = True, landed: bool = False
) -> DataFrame:
    """Read `file_name` and the `COLUMN_TITLES` columns from an extract file or directory, using each file's header.

    No records are dropped: empty, missing and malformed fields become null, and extra columns are ignored. A missing
    required column raises ValueError. Multiline quoted fields require one task per file; disable `multi_line` to let
    Spark split large files that have none. Set `landed` for a directory written by `land_extracts`.
    """
    files_by_header = defaultdict(list)
    folder = Folder(spark, path)
    for file in map(
        unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles()
    ):
        if (header := folder.first_line(file)) is not None:
            files_by_header[header].append(file)

    def read_csv_files(header: str, files: list[str]) -> DataFrame:
        titles = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [
            title
            for name, title in COLUMN_TITLES.items()
            if title not in titles and name != "record_no"
        ]
        if missing:
            raise ValueError(
                f"the extract {files[0]} has no column titled {' or '.join(map(repr, missing))}"
            )
        schema = ", ".join(f"field_{index} string" for index in range(len(titles)))
        reader = spark.read.options(
            header=True, multiLine=multi_line, **CSV_DIALECT
        ).schema(schema)
        if landed:
            reader = reader.options(basePath=path, lineSep="\n").schema(
                f"{schema}, file_name string"
            )
        raw_columns = {
            title: F.col(f"field_{index}") for index, title in enumerate(titles)
        }
        columns = [
            parse_as(
                raw_columns.get(title, F.lit(None).cast("string")), EXPORT_FIELDS[name]
            ).alias(name)
            for name, title in COLUMN_TITLES.items()
        ]
        return reader.csv([file.translate(_GLOB_ESCAPES) for file in files]).select(
            scanned_file_name(landed), *columns
        )

    columns_ddl = ", ".join(f"{name} {EXPORT_FIELDS[name]}" for name in COLUMN_TITLES)
    empty_df = create_local_df(spark, [], f"file_name string, {columns_ddl}")
    return reduce(
        DataFrame.union,
        map(read_csv_files, files_by_header, files_by_header.values()),
        empty_df,
    )


def land_extracts(lines_df: DataFrame, lines_per_part: int = LINES_PER_PART) -> str:
    """Write `lines_df` to a new directory as one CSV file per `file_name`, and return the directory path.

    An extract longer than `lines_per_part` lines is split at record boundaries into part files that each repeat the
    header, so no single task has to write or read a very large file.
    """
    chunked_df = lines_df.withColumn(
        "chunk", F.floor((F.col("line_no") - 1) / lines_per_part)
    )
    toggles_quote = F.regexp_count("line_text", F.lit('"')) % 2 == 1
    stats_df = chunked_df.groupBy("file_name", "chunk").agg(
        F.count_if(toggles_quote).alias("n_toggles"),
        F.min(F.when(toggles_quote, F.col("line_no"))).alias("first_toggle"),
    )
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_boundary = ~F.col("starts_in_quotes") | (F.col("n_toggles") > 0)
    stats_df = stats_df.withColumn(
        "starts_in_quotes", F.zeroifnull(F.sum("n_toggles").over(preceding)) % 2 == 1
    )
    stats_df = materialize(
        stats_df.withColumn(
            "open_part", F.max(F.when(has_boundary, F.col("chunk"))).over(preceding)
        )
    )

    is_continuation = F.col("starts_in_quotes") & (
        F.col("line_no") <= F.coalesce("first_toggle", "line_no")
    )
    part = (
        F.when(is_continuation, F.col("open_part"))
        .otherwise(F.col("chunk"))
        .alias("part")
    )
    body_df = chunked_df.filter(F.col("line_no") > 1).join(
        stats_df, ["file_name", "chunk"]
    )
    header_df = lines_df.filter(F.col("line_no") == 1).join(stats_df, "file_name")
    cols = ["file_name", "line_no", "line_text"]
    parts_df = (
        body_df.select(*cols, part)
        .union(header_df.select(*cols, "chunk"))
        .repartition("file_name", "part")
    )

    path = new_folder(lines_df.sparkSession, "extracts")
    sorted_df = parts_df.sortWithinPartitions("file_name", "part", "line_no").drop(
        "line_no"
    )
    with temporary_defaults(lines_df.sparkSession, PARALLEL_WRITE_SETTINGS):
        sorted_df.write.partitionBy("file_name", "part").text(path)
    return path
