"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    # Fetch all paths as a single string, '{a,b}'; one JVM call per path would be far slower.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    parent = paths[0].toString().rpartition("/")[0]
    return sorted(f",{listing}".split(f",{parent}/")[1:])


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as output_stream:
        output_stream.write(text.encode())
    publish(spark, temp_path, path)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to `path`, which must not already exist."""
    file_system, target = resolve_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        resolve_path(spark, temp_path)[1], target
    ):
        raise OSError(f"could not create {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI; the catalog resolves relative paths against its warehouse."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, since overwriting `target` would affect `source`."""
    source_uri, target_uri = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"the target {target} overlaps the source {source}")
