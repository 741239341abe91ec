"""Direct file access by URI for operations Spark I/O lacks, such as naming an output file or listing empty files.

Uses ``pyarrow.fs``, so it works on executors against mounted filesystems, HDFS, S3, GCS or Azure. S3 access follows the
session config. Settings for other stores are rejected if PyArrow would ignore them.
"""

import datetime as dt
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from itertools import takewhile
from typing import NamedTuple, Self

from pyarrow import fs
from pyspark.sql import SparkSession

from spendloom.sources.s3 import Bucket, StoreSettingsError

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_S3_SCHEMES = ("s3", "s3a", "s3n")
_ACCESS_SETTINGS = {
    "gs": r"(fs\.gs|google\.cloud)\.auth\.",
    "abfs": r"fs\.azure\.",
    "abfss": r"fs\.azure\.",
}
_UNFINISHED = ".unfinished-"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so Spark and this module resolve it to the same filesystem."""
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(
            f"on {default_fs} a location must be an absolute path or a URI, not {path!r}"
        )
    return default_fs.rstrip("/") + path.rstrip("/")


def resolve_path(root: str, path: str) -> str:
    """Resolve ``path`` against ``root`` unless it is already a URI."""
    return path if _URI.fullmatch(path) else f"{root}/{path}"


class File(NamedTuple):
    name: str
    modified_at: dt.datetime
    size: int


class Folder:
    """File operations relative to a base URI. Create it on the driver; it can then be serialized to executors."""

    def __init__(self, uri: str, spark: SparkSession | None = None):
        scheme, authority, path = _URI.fullmatch(uri).groups("")
        self._bucket = None
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._path = path
        elif scheme in _S3_SCHEMES:
            bucket = Bucket.of(spark or SparkSession.active(), authority)
            self._bucket = replace(
                bucket, region=bucket.region or fs.resolve_s3_region(authority)
            )
            self._files = fs.S3FileSystem(**self._bucket.arrow_options())
            self._path = authority + path
        else:
            _reject_unsupported_settings(spark or SparkSession.active(), scheme)
            self._files, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
            self._path = root.rstrip("/") + path

    @property
    def has_links(self) -> bool:
        """Whether this is a local or mounted filesystem."""
        return isinstance(self._files, fs.LocalFileSystem)

    @property
    def lists_in_ranges(self) -> bool:
        """Whether ``files`` can list a range of names without fetching or buffering the full listing."""
        return bool(self._bucket.access_key) if self._bucket else self.has_links

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists, or the directory itself if no name is given."""
        return (
            self._files.get_file_info(f"{self._path}/{name}".rstrip("/")).type
            != fs.FileType.NotFound
        )

    def subfolders(self, prefix: str) -> list[str]:
        """Return the sorted names of immediate subdirectories that start with ``prefix``."""
        entries = self._files.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        return sorted(
            info.base_name
            for info in entries
            if not info.is_file and info.base_name.startswith(prefix)
        )

    def files(self, after: str = "", until: str | None = None) -> Iterator[File]:
        """Recursively list files with names in ``(after, until]``, skipping temp files. Order is not guaranteed."""

        def should_include(name: str) -> bool:
            return after < name <= (until or name) and not posixpath.basename(
                name
            ).startswith(_UNFINISHED)

        if self._bucket and self.lists_in_ranges:
            prefix = f"{self._path}/".partition("/")[2]
            objects = self._bucket.objects(prefix, prefix + after)
            files = (
                File(key.removeprefix(prefix), modified_at, size)
                for key, modified_at, size in objects
            )
            files = takewhile(lambda file: until is None or file.name <= until, files)
            return (
                file
                for file in files
                if should_include(file.name) and not file.name.endswith("/")
            )
        if isinstance(self._files, fs.LocalFileSystem):
            return _walk(self._path, "", should_include) if self.exists() else iter(())
        entries = self._files.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True, recursive=True)
        )
        files = (
            File(info.path[len(self._path) + 1 :], info.mtime, info.size)
            for info in entries
            if info.is_file
        )
        return (file for file in files if should_include(file.name))

    def names(self) -> list[str]:
        """Return all file names, sorted. Intended for small directories only."""
        return sorted(file.name for file in self.files())

    def read(self, name: str) -> bytes:
        with self._files.open_input_stream(
            f"{self._path}/{name}", compression=None
        ) as stream:
            return stream.read()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        with self._draft(name, [content]) as temp_path:
            self._give_name(temp_path, f"{self._path}/{name}")

    def create_or_confirm(self, name: str, content: bytes) -> None:
        """Create a file idempotently, accepting an existing one with identical content, e.g. after a task retry."""
        try:
            self.create(name, content)
        except FileExistsError:
            if self.read(name) != content:
                raise FileExistsError(
                    f"{self._path}/{name} exists with other content and is not overwritten"
                ) from None

    def noted_once(self, name: str, compute: Callable[[], int]) -> int:
        """Return the integer stored in a file, computing and persisting it on first use."""
        if not self.exists(name):
            self.create(name, str(compute()).encode())
        return int(self.read(name))

    def rewrite(self, name: str, chunks: Iterable[bytes]) -> None:
        """Overwrite a file atomically, so readers never see partial content."""
        with self._draft(name, chunks) as temp_path:
            self._files.move(temp_path, f"{self._path}/{name}")

    def link_to(self, target: Self) -> None:
        """Atomically make this path a symlink to ``target``. Fails if the path exists and is not a symlink."""
        if os.path.exists(self._path) and not os.path.islink(self._path):
            raise FileExistsError(
                f"{self._path} is not a link, and is not replaced by one"
            )
        if not target.has_links:
            raise ValueError(
                f"{self._path} cannot link to a folder in another kind of store"
            )
        parent = os.path.realpath(posixpath.dirname(self._path))
        os.makedirs(parent, exist_ok=True)
        temp_path = f"{parent}/{_UNFINISHED}{uuid.uuid4().hex}"
        os.symlink(os.path.relpath(os.path.realpath(target._path), parent), temp_path)
        os.replace(temp_path, self._path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self._path}/{new_name}")
        self._files.move(f"{self._path}/{name}", f"{self._path}/{new_name}")

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory. Only use this on data the caller wrote in the current run."""
        info = self._files.get_file_info(f"{self._path}/{name}")
        if info.type != fs.FileType.NotFound:
            (self._files.delete_file if info.is_file else self._files.delete_dir)(
                info.path
            )

    @contextmanager
    def _draft(self, name: str, chunks: Iterable[bytes]) -> Iterator[str]:
        """Write ``chunks`` to a hidden temp file next to ``name``, yield its path and clean it up on exit."""
        parent = posixpath.dirname(f"{self._path}/{name}")
        temp_path = f"{parent}/{_UNFINISHED}{uuid.uuid4().hex}"
        self._files.create_dir(parent)
        try:
            with self._files.open_output_stream(temp_path, compression=None) as stream:
                stream.writelines(chunks)
            yield temp_path
        finally:
            if self._files.get_file_info(temp_path).is_file:
                self._files.delete_file(temp_path)

    def _give_name(self, temp_path: str, target_path: str) -> None:
        if self.has_links:
            # Unlike a rename, a hard link fails if the target exists, even in a race. Not all mounts support links.
            with suppress(OSError):
                os.link(temp_path, target_path)
                return
        if self._files.get_file_info(target_path).type != fs.FileType.NotFound:
            raise FileExistsError(target_path)
        self._files.move(temp_path, target_path)


def _reject_unsupported_settings(spark: SparkSession, scheme: str) -> None:
    for key in spark.conf.getAll if scheme in _ACCESS_SETTINGS else ():
        if re.search(_ACCESS_SETTINGS[scheme], key):
            raise StoreSettingsError(
                f"{key} would not hold for single files; use the environment instead"
            )


def _walk(
    path: str, prefix: str, should_include: Callable[[str], bool]
) -> Iterator[File]:
    """Walk a directory tree lazily, calling ``stat`` only on files that pass the filter."""
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _walk(entry.path, f"{prefix}{entry.name}/", should_include)
            elif should_include(prefix + entry.name) and entry.is_file():
                stat = entry.stat()
                yield File(
                    prefix + entry.name,
                    dt.datetime.fromtimestamp(stat.st_mtime, dt.UTC),
                    stat.st_size,
                )
