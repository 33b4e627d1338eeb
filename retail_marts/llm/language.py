"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its texts.  A
text is parsed into phrases, each the longest match from where the last one ended.  The
language whose sample needs the fewest phrases, normalised by the sample's length, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table
from retail_marts.llm.tokens import portions

SAMPLE_ROWS = 128  # labelled texts per language that a sample is taken from, at most
SAMPLE_CHARS = 128  # characters of each of them
STRETCH = 2048  # characters parsed side by side; a phrase ends at the end of a stretch
UNKNOWN = "und"


def _automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Next state for each state and symbol, 0 where the sample has no such substring; state 1 is the start."""
    step = np.zeros((2 * len(codes) + 2, symbols), np.int32)
    link, length = [0, 0], [0, 0]
    last = 1
    for code in codes.tolist():
        new = len(link)
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and not step[at, code]:
            step[at, code] = new
            at = link[at]
        if at:
            target = int(step[at, code])
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(link)
                length.append(length[at] + 1)
                link.append(link[target])
                step[copy] = step[target]
                while at and step[at, code] == target:
                    step[at, code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return step[: len(link)]


class Parser:
    """Counts the phrases that each sample needs for each text, many texts at a time."""

    def __init__(self, samples: list[str]):
        known = sorted(set("".join(samples)))
        self.symbols = len(known) + 1  # the last one stands for characters that no sample has
        self.code = np.full(0x110000, self.symbols - 1, np.uint16)
        self.code[[ord(c) for c in known]] = np.arange(len(known))
        self.weight = np.array([math.log2(len(s) + 1) for s in samples])
        tables, size = [], 0
        self.start = []
        for sample in samples:
            step = _automaton(self.code[[ord(c) for c in sample]], self.symbols)
            begins = step == 0  # a new phrase starts with this character
            begins[1] = True
            step = np.where(step == 0, np.maximum(step[1], 1), step).astype(np.int64)
            # An entry holds where the next state's row begins, and whether a phrase begins.
            tables.append((((step * self.symbols + size) << 1) | begins).ravel())
            self.start.append((self.symbols + size) << 1)
            size += step.size
        self.table = np.concatenate(tables)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases needed, a row for each sample and a column for each text."""
        codes = [self.code[np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32)] for t in texts]
        lanes = [(len(c[at : at + STRETCH]), i, at) for i, c in enumerate(codes) for at in range(0, len(c), STRETCH)]
        lanes.sort(key=lambda lane: -lane[0])
        lengths = np.array([lane[0] for lane in lanes], np.int64)
        grid = np.zeros((int(lengths.max(initial=0)), len(lanes)), np.uint16)
        for lane, (length, i, at) in enumerate(lanes):
            grid[:length, lane] = codes[i][at : at + length]
        state = np.repeat(np.array(self.start)[:, None], len(lanes), axis=1)
        count = np.zeros(state.shape, np.int64)
        for at, row in enumerate(grid):
            active = np.searchsorted(-lengths, -at)  # lanes longer than ``at``
            state = state[:, :active]
            state = self.table[(state >> 1) + row[:active]]
            count[:, :active] += state & 1
        found = np.zeros((len(self.start), len(texts)))
        np.add.at(found.T, [lane[1] for lane in lanes], count.T)
        return found


def predictor(samples: dict[str, str]) -> object:
    """A column function: language and confidence of each text; the samples are its whole model."""
    names = sorted(samples)

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = Parser([samples[name] for name in names])
        for batch in texts:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for low, high in portions(batch):
                found = parser.phrases([(t.as_py() or "").lower() for t in batch[low:high]]) * parser.weight[:, None]
                order = np.sort(found, axis=0)
                best.append(found.argmin(axis=0))
                score.append(1 - order[0] / np.maximum(order[1], 1e-9) if len(names) > 1 else np.ones(high - low))
            lang = pa.array(names).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([lang, pa.array(np.concatenate(score).clip(0, 1))], ["lang", "score"])

    return predict


def learn(labelled: DataFrame) -> dict[str, str]:
    """A sample text for each language of ``labelled`` (doc_id, text, lang).

    Takes a piece of ``SAMPLE_CHARS`` characters from each of at most ``SAMPLE_ROWS``
    different texts per language, chosen by a hash of the text.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    piece = F.substring("text", 1 + F.pmod(F.xxhash64("text"), room).cast("int"), F.lit(SAMPLE_CHARS))
    rows = rows.select("lang", F.xxhash64("text", F.lit(5)).alias("draw"), F.lower(piece).alias("piece")).distinct()
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece"))
    picked = rows.withColumn("nr", first).where(F.col("nr") <= SAMPLE_ROWS)
    samples: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "nr").collect():  # bounded: rows and characters per language
        samples.setdefault(row.lang, []).append(row.piece)
    return {lang: "\n".join(pieces) for lang, pieces in samples.items()}


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """(doc_id, lang, score) of every row of ``docs``; ``und`` and 0 for texts without letters.

    ``score`` is one minus the ratio of the best to the second-best normalised number of
    phrases.  Ties go to the language that sorts first.
    """
    if not samples:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", letters.alias("letters"), predictor(samples)("text").alias("found"))
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds of documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
