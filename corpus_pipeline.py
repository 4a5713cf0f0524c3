"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, whatever their names, and no stage truncates long texts. ``sf_dir`` is the directory
containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewatch.llm.corpus import read
from pricewatch.llm.exact_copies import drop_exact_duplicates
from pricewatch.llm.importance import drop_low_quality
from pricewatch.llm.leaks import drop_contaminated
from pricewatch.llm.near_copies import drop_near_duplicates
from pricewatch.llm.queries import build_packing_plan
from pricewatch.sources.workspace import materialize, self_cleaning


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by importance resampling, and rows with a null id or no words."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null texts are treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are kept; null ids are dropped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept; null ids are dropped."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document exactly once. A null or empty text yields only the end token; null ids are dropped."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the sequence position of every chunk of every retained document.

    The first stage drops rows with a null id or no words, and the second drops duplicate rows. Rows that share an id
    are one document, which is evaluated and packed using its maximum text. Empty input produces empty output.
    """
    return _run_stages(read(spark, sf_dir, "documents"), sf_dir)


@self_cleaning
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Materialize each stage as Parquet on shared storage, so executor loss recomputes at most part of one stage."""
    for _, stage in STAGES:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return docs
