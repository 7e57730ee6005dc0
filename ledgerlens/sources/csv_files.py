"""CSV files of any size, split into many tasks even where quoted text holds line breaks.

Spark can split a CSV file only if every line break ends a record. Here each task reads a block
of lines and puts those of one record together. Whether a block opens inside quotes follows
from the number of quotes before it, which a first pass counts. Records that cross the border
of two blocks are joined afterwards, at most one for each block.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.runtime import broadcast_if_small, freeze

# What a piece of text is: a whole record, the file's first one, or a part of a record.
WHOLE, HEADER, END, START = range(4)


def snake_case(name: str) -> str:
    """``Customer ID``, ``CustomerID`` and ``customer-id`` become ``customer_id``."""
    return re.sub(r"[^A-Za-z0-9]+", "_", re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)).lower().strip("_")


def snake_case_names(header: list[str]) -> list[str]:
    """All names in snake_case; two names that become the same one are refused."""
    names = [snake_case(h) for h in header]
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        raise ValueError(f"several columns of the header {header} are named {', '.join(twice)}")
    return names


def _joined_lines(inside: set[tuple[str, int]], whole: bool):
    """The whole records of each block, or else its headers and parts of records.

    ``inside`` names the blocks that open inside quotes.
    """

    def run(batches):
        now, is_open, kind, held = None, False, WHOLE, []
        for batch in batches:
            file, block, odd, line = batch.columns
            rows = []
            new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
            starts = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist()] if len(line) else []
            for start, end in zip(starts, [*starts[1:], len(line)]):
                place = file[start].as_py(), block[start].as_py()
                if place != now:
                    if held:
                        rows.append((*now, START if kind != END else END, "\n".join(held)))
                    now, held = place, []
                    is_open = now in inside
                    kind = END if is_open else HEADER if now[1] == 0 else WHOLE
                after = (np.cumsum(odd[start:end].to_numpy(zero_copy_only=False)) + is_open) % 2 == 1
                before = np.concatenate(([is_open], after[:-1]))
                alone = ~before & ~after  # lines that are a record of their own
                alone[0] &= kind == WHOLE
                for i in np.flatnonzero(~alone).tolist():
                    held.append(line[start + i].as_py())
                    if not after[i]:
                        rows.append((*now, kind, "\n".join(held)))
                        kind, held = WHOLE, []
                is_open = bool(after[-1])
                if whole:
                    text = line[start:end].filter(pa.array(alone))
                    columns = [pa.repeat(pa.scalar(v, t), len(text)) for v, t in zip((*now, WHOLE), _TYPES)]
                    yield pa.RecordBatch.from_arrays([*columns, text], _NAMES)
            yield _records([r for r in rows if (r[2] == WHOLE) == whole])
        if held and not whole:
            yield _records([(*now, START if kind != END else END, "\n".join(held))])

    return run


_NAMES = ["file", "block", "kind", "text"]
_TYPES = (pa.string(), pa.int64(), pa.int32(), pa.string())


def _records(rows: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, text): every record of the CSV files under ``path``, unparsed.

    ``header`` marks the first record of a file. Blank records are left out. A file with an
    odd number of quotes is refused. Only headers and records that cross two blocks are
    stored; all others are read from the files whenever the result is.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*where, odd.alias("odd"), "value")
    blocks = freeze(lines.groupBy("file", "block").agg((F.count_if("odd") % 2).alias("odd")))  # one row a block
    unclosed = [r.file for r in blocks.groupBy("file").agg(F.sum("odd").alias("odd")).where("odd % 2 = 1").limit(5).collect()]
    if unclosed:
        raise ValueError(f"quotes are not closed in {', '.join(unclosed)}")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.withColumn("before", F.sum("odd").over(before)).where("before % 2 = 1")
    opened = {(r.file, r.block) for r in inside.select("file", "block").collect()}
    schema = "file string, block long, kind int, text string"
    pieces = freeze(lines.mapInArrow(_joined_lines(opened, False), schema))

    parts = pieces.where(F.col("kind").isin(START, END))
    order = Window.partitionBy("file").orderBy("block", "kind")
    parts = parts.withColumn("record", F.sum((F.col("kind") == START).cast("int")).over(order))
    in_order = F.array_sort(F.collect_list(F.struct("block", "text")))
    crossing = parts.groupBy("file", "record").agg(F.array_join(F.transform(in_order, lambda p: p["text"]), "\n").alias("text"))
    headers = pieces.where(F.col("kind") == HEADER).select("file", F.lit(True).alias("header"), "text")
    whole = lines.mapInArrow(_joined_lines(opened, True), schema).select("file", F.lit(False), "text")
    every = headers.union(crossing.select("file", F.lit(False), "text")).union(whole)
    # a carriage return before the line break is part of it
    text = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return every.withColumn("text", text).where("text <> ''")


def _header_names(spark: SparkSession, header: str) -> list[str]:
    as_list = F.split(F.lit(header), ",")
    width = spark.range(1).select(F.size(as_list)).first()[0]
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = spark.range(1).select(F.from_csv(F.lit(header), schema, {"escape": '"'}).alias("h")).select("h.*").first()
    return snake_case_names([h for h in parsed if h is not None])


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from all CSV files under ``path``, and ``file``.

    Columns are found by their header's snake_case name, so files may name and order them
    differently. Further columns are left out and missing ones are an error, as are values
    that don't fit their type. Text is kept as it is, but for empty text, which is null.
    """
    records = csv_records(spark, path)
    headers = records.where("header").select("file", F.col("text").alias("names"))
    spellings = [r.names for r in headers.select("names").distinct().collect()]
    rows = records.where("NOT header")
    if len(spellings) > 1:
        rows = rows.join(broadcast_if_small(headers), "file")
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    parsed = None
    for spelling in spellings:
        names = _header_names(spark, spelling)
        missing = [c for c in schema.names if c not in names]
        if missing:
            raise ValueError(f"the header {spelling} has no column for {', '.join(missing)}")
        row = F.from_csv("text", ", ".join(f"`{n}` {types.get(n, 'string')}" for n in names), {"escape": '"', "multiLine": "true", "mode": "FAILFAST"})
        if len(spellings) > 1:  # the columns in one order, so that all files are parsed in one pass
            row = F.transform(F.array(row), lambda r: F.struct(*[r[c].alias(c) for c in schema.names]))[0]
            parsed = F.when(F.col("names") == spelling, row) if parsed is None else parsed.when(F.col("names") == spelling, row)
        else:
            parsed = row
    if parsed is None:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("file", T.StringType())]))
    values = [F.when(F.col(f"row.{c}") != "", F.col(f"row.{c}")).alias(c) if types[c] == "string" else F.col(f"row.{c}") for c in schema.names]
    return rows.select("file", parsed.alias("row")).select(*values, "file")
