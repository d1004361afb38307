"""Read and write the landing zone, where uploads arrive as ``<site id>_<file id>_<upload time>.csv`` at any depth.

The upload time is formatted like ``20240408T165931``, with optional fractional seconds.
"""

from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from quakelight.functions.columns import with_columns, text_literal
from quakelight.sources.files import StoragePath, file_stream_reader
from quakelight.sources.tables import small_table

_FILE_NAME_PATTERN = (
    r"^(-?\d+)_(-?\d+)_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)\.(?i:csv)$"
)


def _to_upload_rows(files_df: DataFrame) -> DataFrame:
    """Map ``file_name`` and ``value`` to the upload schema. A malformed file name yields a null ``site_id``."""

    def extract_from_name(replacement: str, sql_type: str) -> str:
        return f"try_cast(regexp_replace(_name, r'{_FILE_NAME_PATTERN}', '{replacement}') AS {sql_type})"

    return with_columns(
        files_df, _name=f"IF(file_name RLIKE r'{_FILE_NAME_PATTERN}', file_name, NULL)"
    ).selectExpr(
        f"coalesce({extract_from_name('$2', 'BIGINT')}, xxhash64(file_name)) AS file_id",
        f"{extract_from_name('$1', 'BIGINT')} AS site_id",
        f"{extract_from_name('$3-$4-$5 $6:$7:$8', 'TIMESTAMP_NTZ')} AS uploaded_at",
        "file_name",
        r"nullif(value, '\n') AS csv_text",
    )


def read_landing(
    spark: SparkSession, folder: str, known: DataFrame | None = None
) -> DataFrame:
    """Read the files currently in ``folder``. Files whose ``file_id`` is in ``known`` are skipped without being opened.

    Spark returns no rows for a zero-byte file, so every listed file also gets a placeholder row with null text.
    Ingestion deduplicates to one row per file, preferring the row with text.
    """
    contents_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    file_names = {path.rpartition("/")[2] for path in contents_df.inputFiles()}
    listing_df = _to_upload_rows(
        small_table(
            spark,
            [(name, None) for name in sorted(file_names)],
            "file_name string, value string",
        )
    )
    if known is not None:
        listing_df = listing_df.join(known, "file_id", "left_anti")
        new_file_names = [
            "",
            *listing_df.select("file_name").toArrow()["file_name"].to_pylist(),
        ]
        contents_df = contents_df.where(
            f"_metadata.file_name IN ({', '.join(map(text_literal, new_file_names))})"
        )
    return _to_upload_rows(
        contents_df.select("value", "_metadata.file_name")
    ).unionByName(listing_df)


def read_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive in ``folder``. Zero-byte files produce no rows."""
    contents_df = file_stream_reader(spark).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return _to_upload_rows(contents_df.select("value", "_metadata.file_name"))


def write_landing(
    uploads_df: DataFrame, folder: str, subfolder: str = "'uploads'", if_empty: str = ""
) -> None:
    """Restore archived uploads as files, each in the subdirectory given by the SQL expression ``subfolder``.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    landing_dir = StoragePath(uploads_df.sparkSession, folder)
    landing_dir.make_folder()
    # PyArrow expects local paths without a scheme, and s3 instead of Hadoop's s3a.
    uri = landing_dir.path.removeprefix("file:").replace("s3a://", "s3://")

    def write_files(rows: Iterable[Row]) -> None:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for subdir, file_stem, text in rows:
            filesystem.create_dir(f"{base_path}/{subdir}")
            with filesystem.open_output_stream(
                f"{base_path}/{subdir}/{file_stem}.csv"
            ) as stream:
                stream.write((text or if_empty).encode())

    file_stem_expr = (
        "concat_ws('_', site_id, file_id, translate(string(uploaded_at), ' -:', 'T'))"
    )
    uploads_df.selectExpr(subfolder, file_stem_expr, "csv_text").foreachPartition(
        write_files
    )
