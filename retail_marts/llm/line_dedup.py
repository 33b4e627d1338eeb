"""Repeated lines removed across documents, with levelled sorted runs of line hashes.

Documents are taken in batches of ascending doc_id.  Each batch anti-joins the hashes
that earlier batches have left in sorted runs and adds a run of its own; when a level
holds ``FAN_IN`` runs they are merged into one run of the next level.  The runs together
say which document owns each line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored

MIN_CHARS = 10
BATCHES = 4
FAN_IN = 3
SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ["h1", "h2"]  # 128 bits, so that different lines do not meet


def line_key(line: Column) -> Column:
    """A line without white space at both ends and with A-Z lower-cased."""
    ascii_only = F.octet_length(line) == F.length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, UPPER.lower())), F.lit(SPACE))


class LineRuns:
    """Which document first held each line: rows (h1, h2, owner) in levels of sorted runs."""

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add the lines (h1, h2, doc_id) of a batch whose ids are above those of earlier batches."""
        fresh = lines.groupBy(*HASH).agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), HASH, "left_anti")
        self._put(0, fresh)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartitionByRange(*HASH).sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = reduce(DataFrame.union, self.levels[level]), []
            self._put(level + 1, merged)


def _lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """(doc_id, text_id, at, h1, h2, batch) for every line long enough to count; ``at`` starts at 1."""
    ends = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum((F.when(F.col("doc_id") <= end, 0).otherwise(1) for end in ends), F.lit(0))
    lines = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_id"), batch.alias("batch"),
        F.posexplode(F.split("text", "\n", -1)).alias("at", "line"),
    )
    keys = lines.select("doc_id", "text_id", "batch", (F.col("at") + 1).alias("at"), line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "doc_id", "text_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "batch"
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that a document of smaller doc_id also has.

    Lines whose key (see :func:`line_key`) has fewer than ``min_chars`` characters always
    stay, and so does every copy inside the owner of a line.  Returns one row per input
    row: ``row`` (the input row), n_lines, n_dropped and kept (the remaining text; empty if
    every line went).  A null or empty text is one empty line.  Rows that repeat a doc_id
    count as one document; a null doc_id comes after all others.
    """
    lines = stored(_lines(docs, min_chars, batches), "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    owners = reduce(DataFrame.union, runs.runs())
    doc_id, text_id = F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")
    drops = (
        lines.join(owners, HASH).where("not doc_id <=> owner").groupBy(doc_id, text_id)
        .agg(F.sort_array(F.collect_set("at")).alias("drops"))
    )
    texts = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("row.text") == F.col("_text"))
    found = texts.join(drops, same, "left").select(
        "row", F.split(F.coalesce("row.text", F.lit("")), "\n", -1).alias("lines"), "drops"
    )
    # What stays is the stretches between dropped lines.
    kept = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(0)), "drops"), F.concat("drops", F.array(F.size("lines") + 1)),
        lambda low, high: F.slice("lines", low + 1, high - low - 1),
    ))
    return found.select(
        "row", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("kept"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of lines, how many another document owns, and a digest of the rest."""
    found = drop_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
