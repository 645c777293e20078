"""Small-file utilities built on the Hadoop FileSystem API, for any path that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, fs_path = hadoop_path(spark, path)
    temp_path = fs_path.suffix(f".{uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(fs_path) or not fs.rename(temp_path, fs_path):
        raise FileExistsError(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically in every process."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, fs_path = hadoop_path(spark, folder)
    return fs.getContentSummary(fs_path).getLength()


def replace_folder(
    spark: SparkSession, new: str | None, target: str, aside: str
) -> None:
    """Move any existing `target` to `aside`, then move `new`, if given, to `target`. Contents are never merged."""
    moves = [(target, aside)] if exists(spark, target) else []
    for source, destination in [*moves, (new, target)] if new else moves:
        fs, destination_path = hadoop_path(spark, destination)
        fs.mkdirs(destination_path.getParent())
        if not fs.rename(hadoop_path(spark, source)[1], destination_path):
            raise OSError(f"{source} could not be moved to {destination}.")
