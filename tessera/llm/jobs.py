"""The operators of this package bound to the tables of a data folder.

Every job takes (spark, data_dir); most return one row per document or page of their table.  Tokenizer files
are looked up in the folder that ``TOKENIZER_DIR`` names, unless a path is given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, html_text, language_id, language_model, lexical_search, line_dedup, near_dedup, piece_codec, pii, quality, token_counts, token_files, whitening
from tessera.session import ensure_checkpoint_dir, work_path

END_ID = 1  # closes each document in token files


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the data folder; jobs that write in between find a shared folder set."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def hashed_share(parts: int, part: int):
    """Whether the CRC-32 of a document's id, as text, leaves ``part`` over ``parts``: a fixed random fold."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, exactly or nearly."""
    return line_dedup.repeated_lines(table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats."""
    return decontamination.benchmark_leaks(table(spark, data_dir), table(spark, data_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of each document, encoded with a SentencePiece model and decoded again."""
    return piece_codec.round_trip(table(spark, data_dir), model or tokenizer_file("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, under models learned from six sevenths of the documents."""
    return language_model.score_texts(table(spark, data_dir), hashed_share(7, 2))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document, and which document of each group stays."""
    return near_dedup.near_duplicates(table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Counts, tokenizer measures and the verdict of the quality rules for each document."""
    return quality.quality_rules(table(spark, data_dir), model or tokenizer_file("piece_bpe_32k.model"))


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place and checksum."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir), path, tokenizer or tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.personal_data_report(table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.page_texts(table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    held_out = hashed_share(5, 0)
    found = language_id.identify_languages(table(spark, data_dir), ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 16 strongest uncorrelated components of all embeddings, at unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each document takes, and whether that is over the context length of 1024."""
    return token_counts.token_counts(table(spark, data_dir), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by the words they share."""
    return lexical_search.ranked_documents(table(spark, data_dir), table(spark, data_dir, "benchmark"))
