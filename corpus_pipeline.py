"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages but the last preserve their input columns, regardless of
name; the last returns each piece's token ids and its position in the sequences. Every stage processes texts of any
length in full and returns empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.llm.fuzzy_lines import drop_duplicate_lines
from castline.llm.mixing import mix_sources, build_mixed_documents
from castline.llm.near_duplicates import drop_near_duplicates
from castline.llm.packing import assemble_sequences
from castline.llm.quality import keep_good_documents
from castline.llm.queries import MIX_CONFIG, read_table, training_pieces
from castline.session import get_session
from castline.sources.scratch import materialize, release


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null or empty texts are dropped as too short. A null id or source has no effect, and a document with a null language
    is evaluated only on its characters. Rows are evaluated independently, so duplicate rows get the same result.
    """
    return keep_good_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line from each cluster of similar lines. Drop documents that lose lines and have no words left.

    The line is kept in the document with the smallest id, with null ids ordered last. Duplicate rows count as one
    document and all receive its text. Null or empty texts pass through unchanged.
    """
    return _with_char_count(drop_duplicate_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null or empty texts never match and are kept. Rows that share an id, or have a null id, are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target word count.

    Null is treated as a separate source. Null or empty texts are never sampled. Duplicate rows and rows with a null id
    count as separate documents. Rows are ordered by hash, so the result is deterministic.
    """
    return _with_char_count(build_mixed_documents(docs, mix_sources(docs, MIX_CONFIG)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into sequences, once per occurrence in the mix.

    `repeat` distinguishes rows with the same or a null id. A null or empty text yields one piece with only the EOS
    token, and a long text is split into several. Ties in piece length are broken by hash, so packing is deterministic.
    """
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def write(pieces_df: DataFrame, output: str) -> None:
    """Write the result of `run` as `pieces`, which trace each token to its document, and as assembled `sequences`."""
    pieces_df.write.parquet(f"{output}/pieces")
    assemble_sequences(pieces_df).write.parquet(f"{output}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the Parquet tables `pieces` and `sequences`"
    )
    options = parser.parse_args()
    write(
        run(get_session("castline corpus pipeline"), options.data_dir), options.output
    )
