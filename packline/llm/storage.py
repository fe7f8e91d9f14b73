"""Binary files in the folder that the cluster shares."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from packline.session import new_job_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the files of one run."""
    folder = new_job_dir(spark, name)
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    return folder


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Opens a new file of ``folder`` for writing and gives its address.

    Every attempt of a task writes files of its own. Only the ones that a
    finished attempt reports are read, so a task can run again at any time.
    """
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(address)
    return address, system.open_output_stream(path, compression=None)


def open_file(address: str) -> pa.NativeFile:
    """Opens a file for sequential reading."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_stream(path, compression=None)
