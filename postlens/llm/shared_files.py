"""Binary files that tasks write to and read from shared storage.

Paths are URIs of any store that Arrow reaches (``file:``, ``hdfs:``, ``s3:``
and others) or absolute local paths.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import numpy as np
from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_file(uri: str, data: bytes | Iterable[bytes]) -> None:
    """Write a file, given whole or in parts, whole or not at all: a task that is lost or runs twice leaves no half-written one under its name."""
    store, path = _open(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        for piece in [data] if isinstance(data, bytes) else data:
            out.write(piece)
    store.move(part, path)


def read_file(uri: str, offset: int = 0, size: int | None = None) -> np.ndarray:
    """The bytes of a file, or ``size`` of them from ``offset`` on."""
    store, path = _open(uri)
    with store.open_input_file(path) as given:
        return np.frombuffer(given.read_at(given.size() if size is None else size, offset), np.uint8)
