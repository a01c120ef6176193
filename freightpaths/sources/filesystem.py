"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(self._configuration)

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write a small UTF-8 file. Fails if the path already exists."""
        with self.staging_folder(beside=path) as staging_dir:
            with closing(
                self._files.create(self._path(f"{staging_dir}/text"), False)
            ) as stream:
                stream.write(text.encode())
            self.rename(f"{staging_dir}/text", path)

    def touch(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._path(path))

    def concatenate(self, path: str, part_paths: Sequence[str]) -> None:
        """Concatenate part files into a new file in the same directory. The part files may be deleted.

        Uses native concat where supported (HDFS only relinks blocks) and otherwise copies the bytes.
        """
        target = self._path(path)
        sources = [
            source
            for source in map(self._path, part_paths)
            if self._files.getFileStatus(source).getLen()
        ]
        if self._files.hasPathCapability(target, "fs.capability.paths.concat"):
            # Start with an empty target, since some file systems append to it and others replace it.
            self.touch(path)
            self._files.concat(target, self._java_array(self._path, sources))
            return
        with closing(self._files.create(target, False)) as output_stream:
            for source in sources:
                with closing(self._files.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Atomically rename ``source`` to ``target``. Fails if the target exists, unless ``replace`` is set."""
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._java_array(
            rename_enum, [rename_enum.OVERWRITE if replace else rename_enum.NONE]
        )
        context = self._hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self._configuration
        )
        context.rename(
            *(self._files.makeQualified(self._path(path)) for path in (source, target)),
            options,
        )

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a new hidden staging directory next to ``beside`` and delete it on exit."""
        staging_dir = self._path(
            self._files.makeQualified(self._path(beside)).getParent(),
            f"_staging-{uuid4().hex}",
        )
        self._files.mkdirs(staging_dir)
        try:
            yield staging_dir.toString()
        finally:
            self._files.delete(staging_dir, True)

    def _java_array(
        self, element_class: JavaClass, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array
