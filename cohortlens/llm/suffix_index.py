"""Stored levels of suffix arrays, to keep a growing corpus free of repeated strings.

Each batch of documents gets a suffix array: a table of suffixes in letter order, with the
text that each comes from. Of every window of the wanted length one suffix is kept, the
one at the gram that stands for the window, so a string that two texts share has the
same suffix in both. The array is merged by order with every stored level. Only earlier
documents that share a suffix with the batch are compared with it in full, and the
stretches found are stored. Levels of similar size then become one, so a suffix is
rewritten a number of times that grows with the logarithm of the batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.suffix_dedup import BLOCK_BYTES, GRAM, KEPT_DDL, find_repeats, under, what_is_left
from cohortlens.llm.windows import as_table, bytes_of, representatives
from cohortlens.sources.storage import latest, new_version, publish


def suffixes_of(docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """The first bytes of each sampled suffix, with a hash of its text."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(value.as_py() or b"") for value in batch.column(1)])
            part = np.cumsum(sizes) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
            for a, b in zip(edges[:-1], edges[1:]):
                rows = pa.Table.from_batches([batch.slice(a, b - a)])
                units = bytes_of(rows)
                at = np.unique(representatives(units, width, GRAM)[units.windows(width)])
                if len(at):
                    first = np.lib.stride_tricks.sliding_window_view(units.data, GRAM)[at]
                    suffix = pa.Array.from_buffers(pa.binary(GRAM), len(at), [None, pa.py_buffer(first.tobytes())])
                    source = rows["source"].combine_chunks().take(pa.array(units.doc[at]))
                    yield pa.record_batch([suffix.cast(pa.binary()), source], names=["suffix", "source"])

    texts = docs.select(F.xxhash64(text).alias("source"), F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(sample, "suffix binary, source long").distinct()


class SuffixIndex:
    """Levels and found stretches under one folder. Every batch publishes a new state and
    changes nothing that is there, so a batch that fails can simply be added again."""

    def __init__(self, spark: SparkSession, path: str, width: int = 200):
        self.spark, self.path, self.width = spark, path, width

    def _state(self) -> dict:
        return json.loads(latest(self.spark, self.path) or '{"levels": [], "spans": []}')

    def _write_level(self, suffixes: DataFrame, path: str) -> dict:
        suffixes.repartitionByRange("suffix", "source").sortWithinPartitions("suffix", "source").write.parquet(path)
        return {"path": path, "rows": self.spark.read.parquet(path).count()}

    def add(self, batch: DataFrame, earlier: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Index ``batch``; ``earlier`` holds the rows of all batches before it.

        Null, empty and short texts share nothing; a batch without rows adds none.
        """
        state, version = self._state(), new_version(self.path)
        level = self._write_level(suffixes_of(batch, self.width, text), f"{version}/level")
        own = self.spark.read.parquet(level["path"]).select("suffix")
        rows = batch.select(doc_id, text)
        if state["levels"]:
            old = [self.spark.read.parquet(x["path"]).join(own, "suffix", "left_semi") for x in state["levels"]]
            shared = reduce(DataFrame.union, old).select("source").distinct()
            met = earlier.select(doc_id, text, F.xxhash64(text).alias("source")).join(shared, "source", "left_semi")
            rows = rows.union(met.select(doc_id, text))
        found = find_repeats(rows, self.width, doc_id, text).where("n_spans > 0").select("text_id", "spans")
        found.distinct().write.parquet(f"{version}/spans")
        levels = state["levels"]
        while levels and levels[-1]["rows"] <= 2 * level["rows"]:
            both = [self.spark.read.parquet(x["path"]) for x in (levels.pop(), level)]
            level = self._write_level(both[0].union(both[1]).distinct(), f"{version}/merged-{len(levels)}")
        publish(self.spark, self.path, json.dumps({"levels": [*levels, level], "spans": [*state["spans"], f"{version}/spans"]}))

    def clean(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Indexed documents without their repeated strings, as ``remove_repeats`` over all
        batches together returns them. Texts that were never indexed lose nothing."""
        paths = self._state()["spans"]
        schema = "text_id binary, spans array<long>"
        found = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        spans = found.groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
        texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
        joined = texts.withColumn("text_id", F.unhex(F.md5("text"))).join(spans, "text_id", "left")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for key, value, removed in zip(*(column.to_pylist() for column in batch.columns)):
                    data = np.frombuffer(value or b"", np.uint8)
                    gone = under(np.array(removed or [], np.int64).reshape(-1, 2), len(data))
                    rows.append((key, *what_is_left(data, gone)[0]))
                yield from as_table(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "data"], "llllb").to_batches()

        return joined.select("doc_id", "text", "spans").mapInArrow(cut, KEPT_DDL)
