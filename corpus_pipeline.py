"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it has kept and written.  All but the
last return the columns of the input; the last adds ``piece_ids``.  Run it with::

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")

where the folder holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import line_dedup, mixing, pieces, quality, simhash
from retail_marts.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    _, kept = quality.score_documents(docs, quality.quality_labels(spark, sf_dir))
    return docs.where(kept)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that a document of smaller doc_id has; a text can become empty."""
    found = line_dedup.drop_repeated_lines(docs)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return simhash.keep_representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the sources to their target weights; a document taken for two epochs is there twice."""
    taken = mixing.mix(docs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return pieces.encode_documents(docs, pieces.model_bytes())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
