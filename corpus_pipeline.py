"""Clean raw documents and tokenize them into a training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the corpus directory, which also contains the benchmark. Every stage but the last returns its input columns.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, struct

from ledgerline import runtime
from ledgerline.llm.boilerplate import remove_boilerplate
from ledgerline.llm.decontamination import find_contamination
from ledgerline.llm.language import fit_languages, identify_languages
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.queries import PIECE_MODEL, read_table, resolve_tokenizer_path
from ledgerline.llm.rows import named
from ledgerline.llm.sentence_pieces import decode_pieces, encode_pieces


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack the other columns into a ``rest`` struct so operators cannot overwrite them."""
    passthrough_cols = (named(name) for name in docs.columns if name not in input_cols)
    return docs.select(*input_cols, struct(*passthrough_cols).alias("rest"))


def _unpack_passthrough_columns(
    packed_df: DataFrame, docs: DataFrame, *extra_cols: Column
) -> DataFrame:
    packed_names = packed_df.schema["rest"].dataType.names
    return packed_df.select(
        *(
            col("rest")[name].alias(name) if name in packed_names else name
            for name in docs.columns
        ),
        *extra_cols,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping documents with no letters or no close labelled language."""
    predictions_df = identify_languages(
        _pack_passthrough_columns(docs, "text", "lang"), fit_languages(docs)
    )
    return _unpack_passthrough_columns(
        predictions_df.filter(~col("rejected")).withColumn("lang", col("lang_pred")),
        docs,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contain only boilerplate.

    Each such line is kept in the first document containing it, preserving one copy of a syndicated article.
    """
    cleaned_df = remove_boilerplate(
        _pack_passthrough_columns(docs, "doc_id", "text", "source", "n_chars"),
        keep_first=True,
    )
    filtered_df = cleaned_df.filter(
        (col("n_removed_lines") == 0) | col("kept_text").rlike(r"\S")
    )
    updated_cols = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("long"),
    }
    return _unpack_passthrough_columns(filtered_df.withColumns(updated_cols), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Documents with no words match nothing and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of words overlap the benchmark. Documents with no words are kept."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return _unpack_passthrough_columns(flagged_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``token_ids`` and ``n_tokens``, which are null for null text.

    ``round_trips`` indicates whether decoding the ids reproduces the text. Documents are kept either way.
    """
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(docs, model_path).withColumn(
        "n_tokens", array_size("token_ids").cast("long")
    )
    decoded_df = decode_pieces(
        _pack_passthrough_columns(encoded_df, "text", "token_ids"), model_path
    )
    round_trips = col("decoded").eqNullSafe(col("text")).alias("round_trips")
    return _unpack_passthrough_columns(
        decoded_df, encoded_df.drop("round_trips"), round_trips
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = runtime.scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=runtime.SESSION_SETTINGS)
        .getOrCreate()
    )
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
