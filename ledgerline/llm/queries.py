"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Where an operator outputs full texts, most queries return digests instead.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from ledgerline import runtime
from ledgerline.llm import url_filter
from ledgerline.llm.boilerplate import remove_boilerplate
from ledgerline.llm.decontamination import find_contamination
from ledgerline.llm.language import fit_languages, identify_languages
from ledgerline.llm.minhash import SimilaritySettings
from ledgerline.llm.near_duplicates import find_near_duplicate_groups
from ledgerline.llm.quality import score_quality, add_text_statistics
from ledgerline.llm.repeated_spans import remove_repeated_spans
from ledgerline.llm.rows import text_bytes
from ledgerline.llm.sentence_pieces import decode_pieces, encode_pieces
from ledgerline.llm.sharding import assign_shards, write_shards
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.url_filter import ALLOW, BLOCK, Rule
from ledgerline.sources.files import get_export_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SHARDS = 24
ID_BYTES = 8
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(get_export_path(folder, name))


def resolve_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path of a file in the ``tokenizers`` folder, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. Pages are unlabelled, so blocklisted words in the host serve as weak labels."""
    pages = read_table(spark, folder, "pages")
    urls = pages.select("page_id", "url")
    model = url_filter.fit_url_model(
        urls, url_filter.host_contains_any(), url_filter.fit_word_scores(pages)
    )
    return url_filter.classify_urls(urls, URL_RULES, model).drop("url")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shards to the shared folder and return each written document's position, size and checksum.

    Shards are balanced by row count. Adding a shard would redistribute all rows, so ``grown_shard`` is null.
    """
    assigned = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    output_path = runtime.scratch_folder(spark, "shards")
    write_shards(assigned, output_path)
    written = spark.read.schema(assigned.schema).parquet(output_path)
    text = text_bytes("text")
    return written.select(
        "doc_id",
        (length(text).cast("long") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(add_text_statistics(documents).drop("text"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizers)
    decoded = decode_pieces(
        encode_pieces(read_table(spark, folder, "documents"), model_path), model_path
    )
    return decoded.select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        col("decoded").eqNullSafe(col("text")).alias("round_trips"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on word bigrams, and whether it is the one to keep."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilaritySettings(shingle_words=2)
    )
    return groups.drop("text_digest")


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "kept_text")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a deterministic 25% of documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of those items' ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("hit_items").cast("long").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    n_bytes = length(text_bytes("text")).cast("long")
    return remove_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers),
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
