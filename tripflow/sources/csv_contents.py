"""Records of CSV files that arrive whole, as binary values of a table.

Files may be UTF-8 or ISO-8859-1, quote their fields and order their columns
freely; quotes must be balanced.  Files are cut into blocks of whole records
first, which Spark spreads over the tasks that parse them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS_PER_BATCH = 10_000
BLOCK_BYTES = 1 << 22
# A quoted or plain field and what ends it: a comma, a line end or the end of the text.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|([^,\n]*?))(,|\r?\n|\Z)')
_RECORDS = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("complete", pa.bool_()), ("fields", pa.list_(pa.string()))])
_BLOCKS = pa.schema([("source_file", pa.string()), ("first_line", pa.int64()), ("header", pa.list_(pa.string())), ("text", pa.string())])


def decoded(content: bytes) -> str:
    """UTF-8 text without its byte-order mark, or ISO-8859-1 if the bytes aren't UTF-8."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("iso-8859-1")


def csv_records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text, header first; empty lines are none."""
    record: list[str] = []
    for field in _FIELD.finditer(text):
        quoted, plain, end = field.groups()
        if record or end == "," or quoted is not None or plain:
            record.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != "," and record:
            yield record
            record = []


def record_blocks(text: str, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str], str]]:
    """Blocks of whole records below the header: number of the first record, header, text.

    Every text has at least one block, be it empty.  The header is record 1, and
    empty lines don't count.
    """
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    quoted = np.logical_xor.accumulate(data == ord('"'))
    ends = np.flatnonzero((data == ord("\n")) & ~quoted) + 1
    ends = np.unique(np.append(ends, len(data)))
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    size = ends - starts
    first = data[np.minimum(starts, len(data) - 1)] if len(data) else np.zeros(len(starts), dtype=np.uint8)
    blank = (size == 0) | (size == 1) & (first == ord("\n")) | (size == 2) & (first == ord("\r"))
    starts, ends = starts[~blank], ends[~blank]
    header = next(csv_records(data[starts[0] : ends[0]].tobytes().decode()), []) if len(starts) else []
    at = 1
    while True:
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + most, side="right"))) if at < len(starts) else at
        yield at + 1, header, data[starts[at] : ends[end - 1]].tobytes().decode() if at < end else ""
        at = end
        if at >= len(starts):
            return


def export_blocks(files: DataFrame) -> DataFrame:
    """Files given as (file_path, content), cut into blocks: source_file, first_line, header, text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                for first_line, header, text in record_blocks(decoded(content.as_py() or b"")):
                    yield pa.RecordBatch.from_pylist([{"source_file": path, "first_line": first_line, "header": header, "text": text}], schema=_BLOCKS)

    return files.select("file_path", "content").mapInArrow(cut, "source_file string, first_line long, header array<string>, text string")


def with_headers(blocks: DataFrame) -> DataFrame:
    """A listing (file_path, folder, file_name, header) of the files that were cut into ``blocks``."""
    path = F.col("source_file")
    return blocks.groupBy("source_file").agg(F.first("header").alias("header")).select(
        path.alias("file_path"),
        F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise("").alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.concat_ws(",", "header").alias("header"),
    )


def read_records(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record of the blocks: source_file, line_no, complete, fields.

    ``line_no`` counts records, the header being 1.  A record with as many
    fields as its header is complete; its fields come in the order of
    ``columns``, which the header must hold.  Other records keep their own
    order.  An empty field is null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first_line, header, text in zip(*(batch[c].to_pylist() for c in _BLOCKS.names)):
                order = [header.index(c) for c in columns] if header else []
                for part in batched(enumerate(csv_records(text), start=first_line), RECORDS_PER_BATCH):
                    whole = [len(r) == len(header) for _, r in part]
                    fields = [[v or None for v in ([r[k] for k in order] if w else r)] for (_, r), w in zip(part, whole)]
                    values = [[path] * len(part), [n for n, _ in part], whole, fields]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _RECORDS.types)], schema=_RECORDS)

    spread = blocks.select(*_BLOCKS.names).repartition("source_file", "first_line")
    return spread.mapInArrow(parse, "source_file string, line_no long, complete boolean, fields array<string>")
