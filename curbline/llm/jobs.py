"""Jobs that run each operator on a full table in a data directory, with compact per-row output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from curbline.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    simhash,
    substrings,
    token_store,
    toxicity,
    urls,
    warc,
)
from curbline.llm.training import MAX_LABELS, in_fold, join_sampled_labels
from curbline.sources.local import inline_table
from curbline.sources.tables import table_path
from curbline.storage.scratch import scratch_path

# Default vocabulary files, located in ``TOKENIZER_DIR``.
ENGLISH_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Default URL rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(folder, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and near-exact matches of benchmark items in each document."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_labels: int = MAX_LABELS,
    max_training_bytes: int = toxicity.MAX_TRAINING_BYTES,
) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training.

    ``max_labels`` and ``max_training_bytes`` cap the labelled sample used to train the lexicon.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    texts = documents.select("doc_id", "text")
    train_df = join_sampled_labels(texts, labels, "toxic", max_labels)
    model = toxicity.train_toxicity_model(
        train_df, max_training_bytes=max_training_bytes
    )
    count_cols = ("n_mentions", "n_misspelled", "n_quoted")
    return toxicity.score_toxicity(texts, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", *count_cols
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages and return word counts and a digest of each remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=window
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = urls.apply_url_rules(
        pages, inline_table(spark, rules, urls.RULE_COLUMNS)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    end_id: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to indexed shards of token ids, then read each back to checksum it."""
    store = token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        bpe.load_tokenizer(vocabulary or bpe.tokenizer_file(ENGLISH_VOCABULARY)),
        output or scratch_path(spark, "tokens"),
        end_id=end_id,
    )
    stored = store.fetch(store.keys, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Group documents whose SimHash fingerprints are within Hamming distance ``max_distance``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return simhash.find_near_duplicate_groups(documents, max_distance=max_distance)


def page_archives(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back to build an inventory of the records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return warc.build_inventory(
        spark, warc.write_archives(pages, output or scratch_path(spark, "warc"))
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    max_training_bytes: int = language.MAX_TRAINING_BYTES,
) -> DataFrame:
    """Identify the language of every document, holding out a fifth of them from training.

    ``max_training_bytes`` caps the labelled sample used to train the model.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    train_df = documents.where(~is_held_out)
    model = language.train_language_model(
        train_df, max_training_bytes=max_training_bytes
    )
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    tokenizer = bpe.load_tokenizer(
        vocabulary or bpe.tokenizer_file(MULTILINGUAL_VOCABULARY)
    )
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode(documents, tokenizer, decoded=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        zeroifnull(array_max("token_ends")).alias("n_characters"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, min_cosine: float = embeddings.MIN_COSINE
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and mark one per group to keep."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.find_near_duplicate_vectors(vectors, min_cosine=min_cosine)
