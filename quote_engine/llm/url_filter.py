"""Judges URLs by a list of allow and block rules for hosts and path prefixes.

The list is one sorted array of 64-bit xxhash digests with the rules' strings beside it. Each executor fetches the file
once and maps it into memory, so its Python workers share the pages. Probes are binary searches over a whole batch, and
the stored string confirms every match, so two rules or URLs with one digest do no harm.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of rules that one index may hold; the list is copied to each executor's disk.
MAX_INDEX_CHARS = 4 << 30


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, ASCII letters lower-cased) and path; both empty without ``://`` or for null."""
    pattern = r"://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


class DigestIndex:
    """Sorted digests, and the strings they stand for, as memory-mapped arrays."""

    def __init__(self, folder: str):
        self.digests, self.ends, self.text, self.allow = (
            np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r") for name in ("digests", "ends", "text", "allow")
        )

    @classmethod
    def write(cls, folder: str, digests: np.ndarray, rules: list[str], allow: np.ndarray) -> None:
        """Lays out the arrays; ``digests`` must be sorted, with ``rules`` and ``allow`` in the same order."""
        raw = [rule.encode() for rule in rules]
        arrays = {
            "digests": digests,
            "ends": np.cumsum([0, *map(len, raw)]),
            "text": np.frombuffer(b"".join(raw) or b"\0", dtype=np.uint8),
            "allow": allow,
        }
        for name, array in arrays.items():
            np.save(os.path.join(folder, f"{name}.npy"), array)

    @classmethod
    def fetched(cls, name: str) -> DigestIndex:
        """The index that Spark shipped to this executor under ``name``; the first worker lays out its arrays."""
        source = SparkFiles.get(name)
        folder = f"{source}.arrays"
        if not os.path.isdir(folder):
            table = pq.read_table(source)
            fresh = tempfile.mkdtemp(dir=os.path.dirname(source))
            cls.write(fresh, table["digest"].to_numpy(), table["rule"].to_pylist(), table["allow"].to_numpy())
            try:
                os.rename(fresh, folder)
            except OSError:  # another worker of this executor was first
                if not os.path.isdir(folder):
                    raise
        return cls(folder)

    def rule(self, entry: int) -> str:
        return self.text[self.ends[entry] : self.ends[entry + 1]].tobytes().decode()

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """The entry that holds each key, or -1."""
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        while True:
            open_ = open_[at[open_] < len(self.digests)]
            open_ = open_[self.digests[at[open_]] == digests[open_]]
            if not len(open_):
                return found
            same = np.array([self.rule(at[i]) == keys[int(i)].as_py() for i in open_], dtype=bool)
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Id, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` has ``rule`` (host and path prefix, such as ``example.org/en/``) and ``verdict`` (allow or block). A rule
    fits its host and all subdomains when the path starts with the rule's path; the longest fitting rule wins. URLs
    without a fitting rule, among them null and malformed ones, get no rule and the default verdict. Of equal rules,
    a block wins. Repeated rows are judged row by row; other columns are left out. An empty rule list is allowed.
    """
    slash = F.instr("rule", "/")
    index = rules.where("rule IS NOT NULL AND instr(rule, '/') > 1").groupBy("rule").agg(
        F.min(F.col("verdict") == "allow").alias("allow")
    )
    index = index.select(F.xxhash64("rule").alias("digest"), "rule", "allow", slash.alias("slash"))
    index = stored(index.repartition(1).sortWithinPartitions("digest"), "url_filter")
    chars = index.agg(F.sum(F.length("rule"))).first()[0] or 0
    if chars > MAX_INDEX_CHARS:
        raise ValueError(f"the rules have {chars} characters; split the list")
    shapes = index.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.col("slash") + 1).alias("chars"),
    )
    shapes = [tuple(row) for row in shapes.distinct().collect()]

    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("key"), host.alias("host"), path.alias("path"))
    dots = F.length("host") - F.length(F.translate("host", ".", ""))
    keys = [
        F.when(
            (dots >= labels - 1) & (F.length("path") >= chars),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
        )
        for labels, chars in shapes
    ]
    urls = urls.withColumn("keys", F.array_compact(F.array(*keys).cast("array<string>")))
    urls = urls.withColumn("digests", F.transform("keys", lambda key: F.xxhash64(key)))
    schema = T.StructType(
        [*urls.schema.fields[:3], T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    )
    files = [file for file in index.inputFiles() if shapes]
    for file in files:
        urls.sparkSession.sparkContext.addFile(file)
    names = [os.path.basename(file) for file in files]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [DigestIndex.fetched(name) for name in names]
        for batch in batches:
            fitting: list[str | None] = [None] * batch.num_rows
            verdicts = [default] * batch.num_rows
            keys, digests = batch.column(3), batch.column(4).flatten().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(batch.num_rows), keys.value_lengths().to_numpy(zero_copy_only=False))
            for index in indexes:
                entries = index.find(digests, keys.flatten())
                for probe in np.flatnonzero(entries >= 0):
                    row, rule = rows[probe], index.rule(entries[probe])
                    if len(rule) > len(fitting[row] or ""):
                        fitting[row], verdicts[row] = rule, "allow" if index.allow[entries[probe]] else "block"
            columns = [pa.array(fitting, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.record_batch([*batch.columns[:3], *columns], names=schema.names)

    return urls.mapInArrow(judge, schema).withColumnRenamed("key", id_col)
