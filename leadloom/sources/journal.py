"""A journal of calls that must not be made twice.

A Spark task that fails is run again from its start, and what it returned until
then is lost. A task that calls another system therefore notes each answer at
once, as a line of a file of its own. When the task runs again, it finds the
answers and makes only the calls that are missing. A call whose answer could
not be noted, because the machine stopped between the two, is the only one
that is made again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom.sources.shared_files import locate

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class Journal:
    """Answers noted below ``folder``, one line per call. Open it inside the task.

    Each journal writes one file. Object stores show a file only once it is
    closed, so there each answer gets a file.
    """

    def __init__(self, folder: str):
        self.store, self.folder = locate(folder)
        self.store.create_dir(self.folder)
        self.known = {f.base_name for f in self.store.get_file_info(fs.FileSelector(self.folder))}
        self.answers = {}
        self.file = None
        for name in self.known:
            with self.store.open_input_stream(f"{self.folder}/{name}") as file:
                lines = file.read().split(b"\n")
            # What follows the last line end is an incomplete note.
            for line in lines[:-1]:
                noted = json.loads(line)
                self.answers[noted.pop("call")] = noted

    @staticmethod
    def _name(call: tuple[str | None, ...]) -> str:
        return hashlib.blake2b(json.dumps(call).encode(), digest_size=16).hexdigest()

    def answer(self, call: tuple[str | None, ...]) -> dict | None:
        """What was noted for ``call``; null if it was not made, or if its note is incomplete."""
        noted = self.answers.get(self._name(call)) if self.answers else None
        if noted is None:
            return None
        return noted | {k: dt.datetime.fromisoformat(v) for k, v in noted.items() if k.endswith("_at") and v}

    def note(self, call: tuple[str | None, ...], answer: dict) -> None:
        """Note the answer to ``call``; fields named ``..._at`` are times."""
        texts = {k: v.isoformat(timespec="microseconds") if isinstance(v, dt.datetime) else v for k, v in answer.items()}
        if self.file is None:
            name = uuid.uuid4().hex
            self.file = self.store.open_output_stream(f"{self.folder}/{name}")
            self.known.add(name)
        self.file.write((json.dumps({"call": self._name(call)} | texts) + "\n").encode())
        if isinstance(self.store, fs.LocalFileSystem):
            self.file.flush()
        else:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None


def noted_answers(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All answers in the journals below ``root``, also those of runs that were stopped."""
    spark.createDataFrame([], schema).write.mode("append").json(root)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("timestampNTZFormat", TIME_FORMAT)
    return reader.option("mode", "DROPMALFORMED").json(root)


def close_journal(folder: str) -> None:
    """Delete a journal that this run made, once its answers are stored elsewhere."""
    store, place = locate(folder)
    if store.get_file_info(place).type == fs.FileType.Directory:
        store.delete_dir(place)
