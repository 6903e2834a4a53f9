"""Deduplicate lines shared by many documents, using an LSM-style index of line hashes."""

import re
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.buckets import Buckets
from rollcall.files import HadoopPath
from rollcall.llm.corpus import MAX_BROADCAST_KEYS, with_doc_key, sanitize_text
from rollcall.operators.skew import counted_join
from rollcall.session import changed_settings
from rollcall.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    new_intermediate_folder,
    materialize,
    materialize_with_metric,
)

_WHITE_SPACE = " \t\n\v\f\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SortedRun(NamedTuple):
    """Metadata for a run covering batches ``first`` to ``last``, stored as ``buckets`` sorted files."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}-buckets-{self.buckets}"


class LineIndex:
    """An incremental index of line hashes, stored as sorted runs in a folder. Reopen it to add more batches.

    A run stores each line's ``hash``, its ``documents`` count and the largest id of those documents.
    All runs use the same bucketing, so merges and anti-joins need no shuffle. When a level reaches
    ``fan_in`` runs, they are compacted into one run at the next level, so each batch is joined against
    a logarithmic number of runs. Runs are committed with a single rename, so a crash leaves the index
    usable. Superseded runs are deleted if this instance wrote them, and otherwise left in place and ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._fan_in = fan_in
        self._written: set[SortedRun] = set()
        existing_runs = [
            SortedRun(*map(int, re.findall(r"\d+", name)))
            for name in self._folder.names("batches-*")
        ]
        self.runs: list[SortedRun] = []
        for run in sorted(existing_runs, key=lambda run: (run.first, -run.last)):
            if not self.runs or run.first > self.runs[-1].last:
                self.runs.append(run)
        self._layout = (
            Buckets(["hash"], existing_runs[0].buckets)
            if existing_runs
            else Buckets.like_shuffles(spark, "hash")
        )

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of ``hash_lines`` output and return the hashes not seen in earlier batches.

        Each new ``hash`` is returned with its ``owner``, the largest document id containing it in this
        batch. Rows with the same id count as one document and should be in the same batch.
        """
        hash_doc_pairs = lines.select(
            "hash", F.col("key.doc_id").cast("long").alias("owner")
        ).distinct()
        staging_path = self._draft(
            _merge_runs(hash_doc_pairs.withColumn("documents", F.lit(1)))
        )
        new_lines = self._read(staging_path)
        for run in self.runs:
            new_lines = new_lines.join(
                self._read(self._folder / run.name).hint("merge"), "hash", "left_anti"
            )
        new_lines = materialize(new_lines.select("hash", "owner"), "new-lines")
        batch_id = self.runs[-1].last + 1 if self.runs else 0
        self.runs.append(self._publish(staging_path, batch_id, batch_id, level=0))
        self._compact()
        return new_lines

    def counts(self) -> DataFrame:
        """Return the ``documents`` count per ``hash`` across all batches. Requires at least one batch."""
        return self._merge(self.runs).drop("owner")

    def _compact(self) -> None:
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self._fan_in
        ):
            staging_path = self._draft(self._merge(level_runs))
            self.runs[-len(level_runs) :] = [
                self._publish(
                    staging_path,
                    level_runs[0].first,
                    level_runs[-1].last,
                    level_runs[0].level + 1,
                )
            ]
            for run in self._written.intersection(level_runs):
                (self._folder / run.name).remove()

    def _merge(self, runs: list[SortedRun]) -> DataFrame:
        """Merge runs in a single scan, since a union of bucketed scans reports bucketing it does not preserve."""
        return _merge_runs(
            self._read(self._folder / f"{{{','.join(run.name for run in runs)}}}")
        )

    def _read(self, folder: HadoopPath) -> DataFrame:
        schema = StructType.fromDDL("hash binary, documents long, owner long")
        return self._layout.read(self._spark, folder.qualified, schema)

    def _draft(self, df: DataFrame) -> HadoopPath:
        staging_path = self._folder / f"draft-{uuid4().hex}"
        with changed_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            self._layout.write(self._layout.gather(df), staging_path.qualified)
        return staging_path

    def _publish(
        self, staging_path: HadoopPath, first_batch: int, last_batch: int, level: int
    ) -> SortedRun:
        run = SortedRun(first_batch, last_batch, level, self._layout.count)
        staging_path.rename(self._folder / run.name)
        self._written.add(run)
        return run


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return the document ``key``, ``position`` and 128-bit ``hash`` of each line of at least ``min_chars``.

    Lines are trimmed of ASCII whitespace before the length check, and A-Z is lowercased before hashing.
    """
    lines = with_doc_key(docs).select(
        "key",
        F.posexplode(F.split(sanitize_text("doc.text"), "\n")).alias(
            "position", "line"
        ),
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    digest = F.unhex(F.substring(F.sha2(_ascii_lower(F.col("line")), 256), 1, 32))
    return lines.select("key", "position", digest.alias("hash"))


def drop_common_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    batches: int = 4,
    fan_in: int = 3,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the one with the largest id.

    Lines are split on line feeds and compared as in ``hash_lines``. Returns ``doc_id``, the remaining
    ``text``, the original ``n_lines`` and ``n_dropped`` for every input row. Documents are added to a
    ``LineIndex`` in ``batches`` of descending integer ids, so the first batch to contain a line also
    contains its owner. The result does not depend on the number of batches.

    Null or empty text counts as one empty line, and long texts are not truncated. Rows with the same id
    count as one document, but each produces an output row. This includes null ids, which sort lowest.
    Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    lines = materialize(hash_lines(docs, min_chars), "lines")
    index = LineIndex(
        docs.sparkSession,
        new_intermediate_folder(docs.sparkSession, "line-index"),
        fan_in,
    )
    owners = reduce(
        DataFrame.union,
        [
            index.add(lines.filter(predicate))
            for predicate in _descending_id_ranges(lines, batches)
        ],
    )
    common_lines = materialize(
        index.counts().filter(F.col("documents") >= min_documents).join(owners, "hash"),
        "common-lines",
    )

    duplicates = counted_join(
        lines,
        common_lines,
        ["hash"],
        counts=common_lines.withColumnRenamed("documents", "count"),
    )
    duplicates = duplicates.filter(~F.col("key.doc_id").eqNullSafe(F.col("owner")))
    drop_positions = duplicates.groupBy("key").agg(
        F.collect_set("position").alias("dropped")
    )
    drop_positions, drop_count = materialize_with_metric(
        drop_positions, "dropped-lines", F.sum(F.size("dropped"))
    )

    df = with_doc_key(docs).join(
        F.broadcast(drop_positions) if drop_count <= max_broadcast else drop_positions,
        "key",
        "left",
    )
    df = df.select("key.doc_id", "dropped", sanitize_text("doc.text").alias("text"))
    df = df.withColumn("lines", F.split("text", "\n"))
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get("lines", position)), "\n"
    )
    return df.select(
        "doc_id",
        F.when(F.isnull("dropped"), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("hash").agg(
        F.sum("documents").alias("documents"), F.max("owner").alias("owner")
    )


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates for descending id ranges with roughly equal line counts. The last includes null ids."""
    doc_id = F.col("key.doc_id")
    quantiles = [batch / batches for batch in range(1, batches)]
    boundaries = (
        lines.agg(F.percentile_approx(doc_id, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    predicates, below_upper_bound = [], F.lit(True)
    for boundary in sorted(set(boundaries or []), reverse=True):
        predicates.append(below_upper_bound & (doc_id >= boundary))
        below_upper_bound = doc_id < boundary
    return [*predicates, below_upper_bound | doc_id.isNull()]


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``translate`` is always correct but slow, so all-ASCII text uses ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
