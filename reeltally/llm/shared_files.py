"""Files that tasks themselves write to a shared folder and read from it."""

import uuid

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str, mapped: bool = False) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a fully qualified Hadoop path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=mapped), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_batch(folder: str, batch: pa.RecordBatch) -> str:
    """Write an uncompressed Arrow file and return its name.

    Every call takes a new name, so a retried task never touches a file that another one has mapped.
    """
    system, path = resolve_filesystem(folder)
    name = f"{uuid.uuid4().hex}.arrow"
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{name}") as file:
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write_batch(batch)
    return name


def load_batch(folder: str, name: str) -> pa.RecordBatch:
    """The batch of such a file: memory-mapped from a mounted folder, read from any other."""
    system, path = resolve_filesystem(f"{folder}/{name}", mapped=True)
    with system.open_input_file(path) as file:
        return pa.ipc.open_file(file).get_batch(0)
