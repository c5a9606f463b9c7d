"""Per-task row buffer that spills to a file once it exceeds a memory limit."""

import uuid
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa

from spinledger.llm import shards


class SpillBuffer(ExitStack):
    """Indexed buffer of pandas DataFrames. All appends must happen before the first read.

    Frames beyond the first ``max_bytes`` spill to a new Arrow file in ``spill_dir``, which is
    deleted on close.
    """

    def __init__(self, schema: pa.Schema, spill_dir: str, max_bytes: int):
        super().__init__()
        self.n_frames = 0
        self._schema = schema
        self._folder = spill_dir
        self._room = max_bytes
        self._held: list[pd.DataFrame] = []
        self._writing = ExitStack()
        self._writer: pa.RecordBatchFileWriter | None = None
        self._name = ""
        self._readers: dict[tuple[int, ...], pa.RecordBatchFileReader] = {}

    def append(self, frame: pd.DataFrame) -> None:
        """Append a frame at the next index."""
        self.n_frames += 1
        self._room -= frame.memory_usage(deep=True).sum()
        if self._room >= 0:
            self._held.append(frame)
            return
        self._writer = self._writer or self._start_file()
        self._writer.write(
            pa.RecordBatch.from_pandas(frame, self._schema, preserve_index=False)
        )

    def frame(self, index: int) -> pd.DataFrame:
        """Return the frame at ``index``."""
        if index < len(self._held):
            return self._held[index]
        return self._read(index, tuple(range(len(self._schema)))).to_pandas()

    def column(self, index: int, name: str) -> np.ndarray:
        """Return one column of the frame at ``index`` without reading the other columns."""
        if index < len(self._held):
            return self._held[index][name].to_numpy()
        return self._read(index, (self._schema.get_field_index(name),))[name].to_numpy()

    def _start_file(self) -> pa.RecordBatchFileWriter:
        self._name = f"{uuid.uuid4().hex}.arrow"
        sink = self._writing.enter_context(shards.create(self._folder, self._name))
        self.callback(shards.discard, self._folder, self._name)
        self.push(self._writing)
        return self._writing.enter_context(pa.ipc.new_file(sink, self._schema))

    def _read(self, index: int, fields: tuple[int, ...]) -> pa.RecordBatch:
        self._writing.close()
        if fields not in self._readers:
            source = self.enter_context(
                shards.open_file(f"{self._folder}/{self._name}")
            )
            options = pa.ipc.IpcReadOptions(included_fields=list(fields))
            self._readers[fields] = pa.ipc.open_file(source, options=options)
        return self._readers[fields].get_batch(index - len(self._held))
