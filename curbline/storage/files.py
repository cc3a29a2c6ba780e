"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or []
    )


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


def create_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, path = _resolve(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def remove_scratch_table(spark: SparkSession, location: str) -> None:
    """Remove a table that this application wrote into its own temporary folder."""
    file_system, path = _resolve(spark, location)
    file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
