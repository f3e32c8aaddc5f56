"""List and read all files under a directory, including the empty and hidden (``_x``, ``.x``) files that Spark skips.

Every upload should be loaded or reported regardless of its name, and a landing directory may hold millions of files.
The executors therefore list and read them with PyArrow, and the listing stays distributed as a DataFrame.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from stormcell.sources.filesystem import Location
from stormcell.workspace import create_small_df

BYTES_PER_BATCH = 4 * 2**20


def arrow_file_system(root: Location) -> tuple[pyarrow.fs.FileSystem, str] | None:
    """Return the PyArrow file system and base path for ``root``, or ``None`` if PyArrow cannot open it."""
    with suppress(pa.ArrowException, OSError, ImportError, ValueError):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root.uri())
        return fs, base_path.rstrip("/")
    return None


def list_files(
    spark: SparkSession,
    fs: pyarrow.fs.FileSystem,
    base_path: str,
    start_paths: list[str],
) -> DataFrame:
    """List every file at or under ``start_paths`` as a ``file_path`` relative to ``base_path``.

    Hadoop checksum files are excluded. The driver expands directories breadth-first until there are enough
    to distribute across tasks.
    """

    def list_entries(directory: str, recursive: bool) -> list[pyarrow.fs.FileInfo]:
        entries = fs.get_file_info(
            pyarrow.fs.FileSelector(
                directory, allow_not_found=True, recursive=recursive
            )
        )
        checksum_paths = {
            f"{posixpath.dirname(entry.path)}/.{entry.base_name}.crc"
            for entry in entries
        }
        return [entry for entry in entries if entry.path not in checksum_paths]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"]).select(["path"])
            for directory in (
                row["path"] for row in batch.to_pylist() if not row["is_file"]
            ):
                paths = [
                    entry.path
                    for entry in list_entries(directory, recursive=True)
                    if entry.is_file
                ]
                yield pa.record_batch({"path": pa.array(paths, batch["path"].type)})

    frontier = fs.get_file_info([base_path + start_path for start_path in start_paths])
    while (
        0
        < sum(not entry.is_file for entry in frontier)
        < spark.sparkContext.defaultParallelism
    ):
        frontier = [
            child
            for entry in frontier
            for child in ([entry] if entry.is_file else list_entries(entry.path, False))
        ]
    frontier_df = create_small_df(
        spark,
        [(entry.path, entry.is_file) for entry in frontier],
        "path string, is_file boolean",
    )
    return frontier_df.mapInArrow(walk, "path string").selectExpr(
        f"substr(path, {len(base_path) + 1}) AS file_path"
    )


def read_files(
    files: DataFrame, fs: pyarrow.fs.FileSystem, base_path: str
) -> DataFrame:
    """Read the ``text`` of each ``file_path``, decompressing based on the file extension.

    UTF-8 validation in Spark is slower than parsing the file, so files are validated in Python and Spark
    repairs only the invalid ones.
    """

    def is_utf8(content: bytes) -> bool:
        with suppress(UnicodeDecodeError):
            content.decode()
            return True
        return False

    def to_record_batch(paths: list[str], contents: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file_path": paths,
                "content": contents,
                "is_utf8": list(map(is_utf8, contents)),
            }
        )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, contents, n_bytes = [], [], 0
        for file_path in (
            file_path
            for batch in batches
            for file_path in batch["file_path"].to_pylist()
        ):
            with fs.open_input_stream(base_path + file_path) as stream:
                contents.append(stream.read())
            paths.append(file_path)
            n_bytes += len(file_path) + len(contents[-1])
            if n_bytes >= BYTES_PER_BATCH:
                yield to_record_batch(paths, contents)
                paths, contents, n_bytes = [], [], 0
        if paths:
            yield to_record_batch(paths, contents)

    return files.mapInArrow(
        read_contents, "file_path string, content binary, is_utf8 boolean"
    ).selectExpr(
        "file_path",
        "if(is_utf8, string(content), make_valid_utf8(string(content))) AS text",
    )
