"""Reaching files from within a task, through PyArrow: on HDFS, S3, GCS or a shared mount."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from dialworth.session import register_module_by_value

register_module_by_value(__name__)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for a location as Hadoop spells it: without escapes."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    file_system, location = locate(path)
    return file_system.open_input_file(location)
