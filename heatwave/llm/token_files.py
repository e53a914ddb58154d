"""Token ids of a corpus as flat binary files that a training job can memory-map.

A part ``NAME`` is three files of little-endian integers without headers:
``NAME.bin`` the ids of its documents, end to end (16 bits each if the
vocabulary allows, else 32); ``NAME.off`` 64-bit offsets, in ids, at which
its documents start, and last the part's length; ``NAME.doc`` the 64-bit doc_ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.encoders import IdEncoder, loaded, steps
from heatwave.llm.work import written

# Ids handed back to Spark at a time when files are read.
READ_IDS = 2_000_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 2) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files below ``folder``, in ascending doc_id order.

    ``folder`` is a path or URI that every executor reaches.  Each document
    ends with ``end_id``; null and empty texts are that id alone.  Rows that
    share a doc_id follow each other, smaller text first.  Rows without a
    doc_id are left out.  Returns one row per part: ``part``, ``name``,
    ``documents``, ``tokens`` and ``base``, the ids in all earlier parts.

    Every attempt of a task writes files of its own, and only those of the
    attempts that Spark accepted are listed, so a lost executor leaves at most
    files that nothing names.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyarrow import fs

        encoder = loaded(IdEncoder, tokenizer, width)
        end = np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        total, count = 0, 0
        with (store.open_output_stream(f"{path}/{name}.bin") as ids_file,
              store.open_output_stream(f"{path}/{name}.off") as offsets_file,
              store.open_output_stream(f"{path}/{name}.doc") as docs_file):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                docs_file.write(batch.column(0).to_numpy().astype("<i8").tobytes())
                count += batch.num_rows
                for texts in steps(x.as_py() for x in batch.column(1)):
                    found = [x + end for x in encoder.encode(texts)]
                    ends = total + np.cumsum([len(x) // width for x in found], dtype="<i8")
                    ids_file.write(b"".join(found))
                    offsets_file.write(ends.tobytes())
                    total = int(ends[-1])
        if count:
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "documents": [count], "tokens": [total]},
                                             pa.schema({"part": pa.int32(), "name": pa.string(), "documents": pa.int64(),
                                                        "tokens": pa.int64()}))

    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    parts = written(ordered.mapInArrow(write, "part int, name string, documents long, tokens long"), "token-parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def open_part(folder: str, name: str, width: int = 2):
    """``(ids, offsets, doc_ids)`` of a part as arrays, memory-mapped where the folder is a local path."""
    import numpy as np
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    local = isinstance(store, fs.LocalFileSystem)

    def array(kind: str, dtype: str):
        file = f"{path}/{name}.{kind}"
        if not store.get_file_info(file).size:
            return np.zeros(0, dtype)
        if local:
            return np.memmap(file, dtype, "r")
        with store.open_input_file(file) as opened:
            return np.frombuffer(opened.read_buffer(), dtype)

    return array("bin", f"<u{width}"), array("off", "<i8"), array("doc", "<i8")


def read_token_files(parts: DataFrame, folder: str, width: int = 2) -> DataFrame:
    """Documents in the files that ``parts`` lists: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it in the whole corpus;
    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, doc_ids = open_part(folder, row["name"], width)
                low = 0
                while low < len(doc_ids):
                    high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + READ_IDS, "right")) - 1)
                    cuts = offsets[low : high + 1]
                    values = pa.py_buffer(ids[cuts[0] : cuts[-1]].astype("<u4"))
                    bounds = pa.py_buffer(((cuts - cuts[0]) * 4).astype("<i4"))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[low:high]), pa.array(cuts[:-1] + row["base"]), pa.array(np.diff(cuts)),
                        pa.Array.from_buffers(pa.binary(), high - low, [None, bounds, values]),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    low = high

    # A fixed number of tasks: the list of names is tiny, so adaptive execution would leave one for all files.
    spread = parts.select("name", "base").repartition(max(1, parts.count()), "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
