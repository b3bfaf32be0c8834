"""Queries that run each operator with its production settings, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callaudit.llm import pii, quality
from callaudit.llm.corpus import id_column, text_column
from callaudit.llm.decontamination import flag_contaminated
from callaudit.llm.html_extraction import extract_main_text
from callaudit.llm.jaccard_join import cluster_near_duplicates
from callaudit.llm.language_id import train_language_model
from callaudit.llm.packing import pack_sequences, explode_pieces
from callaudit.llm.substring_dedup import remove_repeated_words
from callaudit.llm.suffix_dedup import remove_repeated_bytes
from callaudit.llm.token_files import read_token_files, write_token_files
from callaudit.llm.tokenizing import get_tokenizer_path
from callaudit.session import scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir), width=4, percent=85)
    return clusters.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    sequences = pack_sequences(
        read_table(spark, data_dir),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
        capacity=1024,
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("input_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the 25% `held_out` split. Null ids are never held out."""
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = train_language_model(docs.filter(~held_out)).predict(text_column())
    predictions = docs.select(
        id_column(), held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the regex seed matches, and a list of all spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != pii.DISCOVERED_KIND)
    return pii.find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.SEED_PATTERNS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir), length=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its result under each policy, and the rules it fails."""
    return quality.write_quality_metrics(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        quality.STANDARD.keeps().alias("kept"),
        quality.STRICT.keeps().alias("passes_strict"),
        "failed_bits",
        F.array_join(quality.failed_rules(), ",").alias("failed_rules"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the benchmark items with at least 80% of their five-word shingles in that document."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams of earlier documents, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_table(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        "octet_length(input_ids) DIV 4 AS n_tokens",
        "crc32(input_ids) AS ids_crc32",
    )
