"""Binary files of named arrays, which tasks write to shared storage and memory-map.

A file contains the 8 ``MAGIC`` bytes, the header length as an 8-byte little-endian integer, a JSON
header with each array's name, dtype and shape, and the array data. Each section is padded to a
multiple of 8 bytes. Locations are paths or URIs that Arrow can open: mounted folders, HDFS, S3, GCS
or Azure.
"""

import json
import math
import mmap
import shutil
import uuid
from collections.abc import Mapping

import numpy as np
from pyarrow import fs

MAGIC = b"PLARRAY1"

Arrays = Mapping[str, np.ndarray]


def write_arrays(location: str, arrays: Arrays) -> None:
    """Write to a temp file and rename it, so failed or duplicate tasks publish no partial file."""
    filesystem, path = _resolve(location)
    parent_dir = path.rpartition("/")[0]
    header = json.dumps(
        [(name, a.dtype.str, a.shape) for name, a in arrays.items()]
    ).encode()
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(MAGIC + len(header).to_bytes(8, "little"))
        for section in (header, *(array.tobytes() for array in arrays.values())):
            file.write(section)
            file.write(bytes(-len(section) % 8))
    filesystem.move(temp_path, path)


def mmap_arrays(location: str) -> Arrays:
    """Load arrays as memory-mapped views. Remote files are first copied into an anonymous map."""
    filesystem, path = _resolve(location)
    if isinstance(filesystem, fs.LocalFileSystem):
        with open(path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with filesystem.open_input_file(path) as file:
            buffer = mmap.mmap(-1, file.size())
            shutil.copyfileobj(file, buffer)
    if buffer[:8] != MAGIC:
        raise ValueError(f"{location} is not a file of arrays")
    offset = 16 + int.from_bytes(buffer[8:16], "little")
    arrays = {}
    for name, dtype, shape in json.loads(buffer[16:offset]):
        offset += -offset % 8
        arrays[name] = np.frombuffer(buffer, dtype, math.prod(shape), offset).reshape(
            shape
        )
        offset += arrays[name].nbytes
    return arrays


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style location to an Arrow filesystem and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
