"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callaudit.llm.corpus import settle
from callaudit.llm.decontamination import drop_contaminated
from callaudit.llm.jaccard_join import drop_near_duplicates
from callaudit.llm.language_id import filter_by_language_score, train_language_model
from callaudit.llm.packing import pack_sequences, explode_pieces
from callaudit.llm.pii import redact_pii
from callaudit.llm.queries import read_table
from callaudit.llm.tokenizing import get_tokenizer_path
from callaudit.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the texts it classifies with high confidence.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` or `doc_id` are scored as usual.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster.

    Identical rows are deduplicated, and a row with a null id is kept only if all ids in its cluster are null.
    Texts without words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. All rows are kept, and null texts stay null."""
    redacted_df = redact_pii(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with their positions and ids.

    A null or empty text is encoded as a single end-of-text token.
    """
    return explode_pieces(
        pack_sequences(
            docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=1024
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = settle(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
