"""Binary files that tasks write to and range-read from shared storage."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def open_new_file(folder: str, stem: str, ending: str) -> tuple[str, pa.NativeFile]:
    """Create a file under ``folder`` whose name no other attempt of the task uses; its URI and stream."""
    uri = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{ending}"
    system, path = _locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system.open_output_stream(path)


def open_for_ranges(uri: str) -> pa.NativeFile:
    """A file open for reads at any offset."""
    system, path = _locate(uri)
    return system.open_input_file(path)
