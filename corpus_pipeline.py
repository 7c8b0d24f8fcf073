"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it back for the next one.  Once that is written, earlier tables go,
so a finished run leaves only its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlens.llm import exact, mixing, packing, quality, simhash
from sprintlens.llm.tables import read_table, stored, written_tables
from sprintlens.session import remove_work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.good_documents(docs, read_table(spark, base_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts, the one with the smallest id stays."""
    return exact.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return simhash.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sources take part by their weights; documents may repeat."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences that never cross documents."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, before = read_table(spark, base_dir, "documents"), []
    for name, stage in STAGES:
        with written_tables() as written:
            docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
        *between, result = written
        for path in before + between:
            remove_work_dir(spark, path)
        before = [result]
    return docs
