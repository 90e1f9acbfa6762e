"""Named numpy arrays in one file that tasks map into memory.

Files are written to the run's shared folder by any Arrow file system. Tasks
map them where they lie if that folder is mounted (``file:`` or a plain
path); from other stores Spark hands a copy to each executor.
"""

from __future__ import annotations

import json
import os
import re
import uuid

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path of ``uri``. Arrow knows the object store that
    Hadoop calls s3a as s3."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write ``arrays`` to one file. It appears under its name only when it is
    whole, so that a repeated task replaces it by the same file."""
    store, path = store_of(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    at, index = 0, {}
    for name, a in arrays.items():
        index[name] = (a.dtype.str, at, len(a))
        at += -(-a.nbytes // 64) * 64
    head = json.dumps(index).encode()
    head += b" " * (-(len(head) + 8) % 64)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for a in arrays.values():
            out.write(np.ascontiguousarray(a).tobytes())
            out.write(b"\0" * (-a.nbytes % 64))
    store.move(part, path)


def open_arrays(path: str) -> dict[str, np.ndarray]:
    """Map a file of ``write_arrays``; pages are read only when they are used."""
    whole = np.memmap(path, np.uint8, "r")
    size = int.from_bytes(whole[:8].tobytes(), "little")
    index = json.loads(whole[8:8 + size].tobytes())
    return {name: np.frombuffer(whole, np.dtype(kind), n, 8 + size + at) if n else np.zeros(0, kind)
            for name, (kind, at, n) in index.items()}


class SharedFolder:
    """A folder of mapped files as tasks see it."""

    def __init__(self, spark: SparkSession, uri: str):
        store, path = store_of(uri)
        self.path = path if isinstance(store, fs.LocalFileSystem) else None
        self.name = os.path.basename(path)
        if self.path is None:
            spark.sparkContext.addFile(uri, recursive=True)

    def file(self, name: str) -> str:
        return os.path.join(self.path or SparkFiles.get(self.name), name)
