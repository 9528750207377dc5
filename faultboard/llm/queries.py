"""Corpus-level queries, one per operator, each taking a Spark session and a corpus directory.

The directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``
tables, each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.llm import bpe, urls, warc
from faultboard.llm.chats import format_chats
from faultboard.llm.classifier import fit_classifier, score_quality
from faultboard.llm.decontamination import find_leaks
from faultboard.llm.language import identify_language, fit_prototypes
from faultboard.llm.quality_rules import evaluate_quality
from faultboard.llm.simhash import find_near_duplicate_groups
from faultboard.llm.token_counts import count_tokens
from faultboard.sinks.scratch import create_scratch_folder

CONTEXT_TOKENS = 2048
QUALITY_SCORE_THRESHOLD = 0.7

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)

# DuckDB query that produces the expected output of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_page, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_page, NULL) AS refers_to
FROM payloads
"""


def read_corpus_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{tables}/{table_name}.parquet")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, tables, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = count_tokens(read_corpus_table(spark, tables, "documents"), tokenizer)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def token_digests(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing tokenizations cheaply."""
    docs = read_corpus_table(spark, tables, "documents")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, training on two thirds; the rest are ``held_out``."""
    docs = read_corpus_table(spark, tables, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions_df = identify_language(
        docs, fit_prototypes(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's base signals, and the weighted rules' verdict and confidence."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(read_corpus_table(spark, tables, "documents"))
    return evaluated_df.select("doc_id", *signal_cols, "base_failed", "kept", "p_good")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to the term blocklist."""
    hit_cols = ["strict_hits", "soft_hits", "soft_weight"]
    classified_df = urls.classify_urls(
        read_corpus_table(spark, tables, "pages"), URL_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", *hit_cols)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with its similarity and location."""
    docs, items = (
        read_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).select("doc_id", F.inline("leaks"))


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to the new directory ``output`` and read the records back.

    The job fails if any record fails verification.
    """
    archive_dir = output or f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_corpus_table(spark, tables, "pages"), archive_dir)
    records_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    record_error = F.raise_error(F.concat_ws(": ", "file", "offset", "error"))
    digest = F.when(F.col("error").isNull(), F.col("payload_digest")).otherwise(
        record_error
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score document quality with a classifier fit without the ``held_out`` quarter's labels."""
    docs, labels = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, of=4)
    scored_df = score_quality(docs, fit_classifier(docs, labels.filter(~held_out)))
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def training_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Format logged conversations for training, dropping snapshots of longer conversations."""
    return format_chats(read_corpus_table(spark, tables, "conversations"))


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by a deterministic hash of ``doc_id``; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


QUERIES = {
    query.__name__: query
    for query in (
        near_duplicates,
        token_counts,
        token_digests,
        document_languages,
        quality_verdicts,
        url_verdicts,
        benchmark_leaks,
        archived_pages,
        quality_scores,
        training_chats,
    )
}
