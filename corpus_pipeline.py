"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return only ``DOCUMENT_COLUMNS``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from curbline.llm import bpe, decontamination, language, simhash, substrings
from curbline.llm.jobs import MULTILINGUAL_VOCABULARY, read_corpus_table
from curbline.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Keep a document only if its top language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and impute null ``lang`` values.

    The model is trained on the labeled documents. If there are none, only documents with no
    letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    filtered_df = language.identify_languages(docs, model).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group (nulls last)."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified documents. Null and empty texts are left unchanged, and
    rows with the same ID and text are deduplicated.
    """
    deduped_df = substrings.remove_duplicate_substrings(
        docs, carry=("lang", "source", "n_chars")
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.where(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table. Rows with null text are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``. Null text produces no tokens.

    ``round_trip`` indicates whether decoding the tokens reproduces the original text.
    """
    tokenizer = bpe.load_tokenizer(bpe.tokenizer_file(MULTILINGUAL_VOCABULARY))
    encoded_df = bpe.encode(
        docs.select(*DOCUMENT_COLUMNS), tokenizer, offsets=False, decoded=True
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded_bytes") == text_bytes).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
