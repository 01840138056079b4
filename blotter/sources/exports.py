"""Read and land the weekly fixed-schema CSV deliveries from the records system."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blotter.frames import create_local_df
from blotter.session import PARALLEL_WRITE_SETTINGS, temporary_defaults
from blotter.sources.files import Folder
from blotter.sources.topics import file_stream_options
from blotter.workspace import new_folder


@dataclass(frozen=True)
class ExportFolder:
    """A directory of CSV deliveries, read as rows of `file_name` and `line_text`.

    Lines are left unparsed so that malformed ones can be quarantined verbatim. Each file is one delivery, unless
    `landed` is set: `land_exports` writes each delivery to its own partition directory.
    """

    path: str
    landed: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all lines delivered so far."""
        if self.landed and not Folder(spark, self.path).has_subfolder():
            return create_local_df(spark, [], "file_name string, line_text string")
        return self._lines(spark.read)

    def read_stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream the lines of each delivery as it arrives."""
        return self._lines(
            spark.readStream.options(**file_stream_options(spark, options))
        )

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.landed:
            lines_df = reader.schema("value string, file_name string").text(
                self.path, lineSep="\n"
            )
        else:
            lines_df = reader.text(self.path)
        return lines_df.select(
            scanned_file_name(self.landed), F.col("value").alias("line_text")
        )


def scanned_file_name(landed: bool) -> Column:
    """Return the `file_name` column: the partition value if `landed`, otherwise the name of the source file."""
    if landed:
        # Spark reads an empty partition value back as null.
        return F.coalesce("file_name", F.lit("")).alias("file_name")
    # The name is percent-encoded as a URI path, where "+" is literal and must not be decoded to a space.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def land_exports(lines_df: DataFrame, watched_dir: str | None = None) -> ExportFolder:
    """Write `lines_df` to a new directory as one CSV file per `file_name`, in line order.

    A delivery is split into part files only if it is too large for one task. If `watched_dir` is given, append there
    instead and skip file names that already exist, so a stream reading that directory sees no duplicates.
    """
    spark = lines_df.sparkSession
    path = watched_dir or new_folder(spark, "deliveries")
    folder = ExportFolder(path, landed=True)
    if Folder(spark, path).exists():
        lines_df = lines_df.join(
            folder.read(spark).select("file_name").distinct(), "file_name", "left_anti"
        )
    sorted_df = lines_df.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    with temporary_defaults(spark, PARALLEL_WRITE_SETTINGS):
        sorted_df.select("file_name", "line_text").write.mode("append").partitionBy(
            "file_name"
        ).text(path)
    return folder
