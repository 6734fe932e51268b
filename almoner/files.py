"""Small-file I/O on any file system that Spark supports: local, HDFS or an object store."""

import os
import uuid
from contextlib import closing, suppress

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._system = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)
        self.uri: str = self._root.toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._root, name))

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a file. An existing file is never overwritten."""
        stream = self._system.create(self._path(self._root, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename atomically unless the target exists. Return whether the rename succeeded."""
        target = self._path(self._root, new_name)
        if self._system.exists(target):
            return False
        return self._system.rename(self._path(self._root, name), target)

    def write_once(self, name: str, content: bytes) -> bool:
        """Create a file atomically unless it exists. Only one concurrent writer succeeds."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        self.write(temp_name, content)
        try:
            if self.uri.startswith("file:"):
                # A local rename could overwrite a concurrent writer's file; a hard link cannot.
                with suppress(OSError):
                    os.link(
                        *(
                            f"{self.uri.removeprefix('file:')}/{file}"
                            for file in (temp_name, name)
                        )
                    )
                    return True
            return self.rename(temp_name, name)
        finally:
            self._system.delete(self._path(self._root, temp_name), False)

    def partitions(self) -> list[str]:
        """Return the relative paths of the leaf ``column=value`` partition folders."""
        leaf_paths, depth = [], 1
        while statuses := self._system.globStatus(
            self._path(self._root, "/".join(["*=*"] * depth))
        ):
            paths = (
                status.getPath().toString()
                for status in statuses
                if status.isDirectory()
            )
            leaf_paths = [
                "/".join(path.split("/")[-depth:]) for path in paths
            ] or leaf_paths
            depth += 1
        return leaf_paths


class TemporaryFolder(Folder):
    """A folder that this process creates and deletes on exit, if not removed earlier."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self._system.exists(self._root):
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._root)
        self._system.deleteOnExit(self._root)

    def keep(self) -> None:
        """Cancel deletion of the folder on exit."""
        self._system.cancelDeleteOnExit(self._root)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._root)
        self._system.delete(self._root, True)


def get_first_row_group_size(scan: DataFrame) -> tuple[int, int]:
    """Return (rows, compressed bytes) of a Parquet scan's first non-empty row group, or (0, 0)."""
    sc = scan.sparkSession.sparkContext
    apache = sc._jvm.org.apache
    hadoop_conf = sc._jsc.hadoopConfiguration()
    for uri in scan._jdf.inputFiles():
        path = apache.hadoop.fs.Path(sc._jvm.java.net.URI(uri))
        input_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            path, hadoop_conf
        )
        with closing(
            apache.parquet.hadoop.ParquetFileReader.open(input_file)
        ) as reader:
            for row_group in reader.getRowGroups():
                if row_group.getRowCount():
                    return row_group.getRowCount(), row_group.getCompressedSize()
    return 0, 0


def parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema of a Parquet file or folder.

    Avoids Spark's schema inference job for a local file whose Arrow types all map losslessly.
    """
    if path.startswith("file:"):
        with suppress(OSError, TypeError, ValueError):
            arrow_schema = pq.read_schema(path.removeprefix("file:"))
            schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
            if to_arrow_schema(schema).equals(arrow_schema):
                return schema
    return spark.read.parquet(path).schema


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def write_parquet(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads it back."""
    parquet_writer(df).parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)
