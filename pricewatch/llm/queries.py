"""Queries that run each operator with production settings on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, regexp_extract

from pricewatch.llm.corpus import read
from pricewatch.llm.exact_copies import find_exact_duplicate_groups
from pricewatch.llm.importance import select_by_quality
from pricewatch.llm.leaks import find_leaks, flag_contaminated
from pricewatch.llm.licenses import scan_licenses
from pricewatch.llm.main_text import extract_main_text
from pricewatch.llm.minhash import MinHashConfig
from pricewatch.llm.near_copies import near_copy_classes
from pricewatch.llm.packing import chunk_documents, pack_pieces
from pricewatch.llm.repeats import remove_duplicate_substrings
from pricewatch.llm.token_store import scan_stripes, with_start_offsets, write_tokens
from pricewatch.llm.tokens import default_tokenizer_path
from pricewatch.llm.url_filter import Rule, filter_urls
from pricewatch.operators.joins import lookup
from pricewatch.sources.tables import ensure_min_partitions
from pricewatch.sources.workspace import generate_folder_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, stripping menus, ads, comments and markup."""
    return extract_main_text(ensure_min_partitions(read(spark, data_dir, "pages")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard similarity threshold of 0.85."""
    return near_copy_classes(
        read(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the sequence and offset of each piece."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces = chunk_documents(docs, default_tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of each remaining text."""
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled high quality, and whether it is sampled."""
    return select_by_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination by reporting the benchmark items found in each document."""
    docs = read(spark, data_dir, "documents")
    return flag_contaminated(docs, find_leaks(docs, read(spark, data_dir, "benchmark")))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ORC, then read the files back to get each document's offset and checksum."""
    tokens_dir = output_dir or generate_folder_path(spark, "tokens")
    write_tokens(
        read(spark, data_dir, "documents"), tokens_dir, default_tokenizer_path()
    )
    checksums = scan_stripes(spark, tokens_dir).select(
        "doc_id", "n_tokens", crc32("ids").alias("ids_crc32")
    )
    return with_start_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicate_groups(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its host's URL templates.

    URLs whose path ends in the id of a labelled document serve as training examples. An example is marked bad if
    that document is low quality or toxic.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(?:\.html?|/)?(?:[?#]|$)", 1
    ).try_cast("bigint")
    doc_urls = pages.select("url", doc_id.alias("doc_id")).filter("doc_id IS NOT NULL")
    labels = read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    return filter_urls(pages, lookup(doc_urls, labels, ["doc_id"], "inner"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase positions and highest span score."""
    scanned = scan_licenses(read(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.score), 0) AS score",
    )
