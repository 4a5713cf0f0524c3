"""Predict a product's category from its name, using naive Bayes on words and character trigrams."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, crc32, expr, lit

from pricewatch.functions.products import fold_name
from pricewatch.functions.text import words
from pricewatch.operators.dedup import get_mode_by_key
from pricewatch.plans.models.artifacts import report_scores, save_model
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize, generate_folder_path

_NUM_HASH_FEATURES = 1 << 15
_HOLDOUT_MODULUS = 5


def with_terms(names: DataFrame) -> DataFrame:
    """Add ``terms``: the words of ``name`` and the trigrams of its first word.

    The first word identifies the product type, while later ones are grades and brands found in every category.
    Its trigrams give it more weight and are robust to typos.
    """
    tokenized = names.withColumn("words", array_distinct(words(fold_name(col("name")))))
    with_first_word = tokenized.withColumn(
        "lead", expr("concat('^^', coalesce(get(words, 0), ''), '$')")
    )
    trigrams = "transform(sequence(1, length(lead) - 2), at -> concat('#', substring(lead, at, 3)))"
    return with_first_word.withColumn(
        "terms", expr(f"concat(words, array(lead), {trigrams})")
    ).drop("words", "lead")


def fit_category_model(training: DataFrame) -> PipelineModel:
    """Fit a classifier on ``terms`` and ``label``. The model adds ``predicted`` to rows with ``terms``."""
    label_indexer = StringIndexer(
        inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
    ).fit(training)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="label_no", smoothing=0.02),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))


def category_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a category classifier on product names, and predict for a 20% holdout set and unlabelled names."""
    output_dir = output_dir or generate_folder_path(spark, "category-model")
    staging = read_table(spark, data_dir, "price_staging").filter("name IS NOT NULL")
    labelled = get_mode_by_key(staging, ["name"], "category_code").withColumnRenamed(
        "category_code", "label"
    )
    names = materialize(with_terms(labelled))
    is_held_out = col("label").isNull() | (crc32("name") % _HOLDOUT_MODULUS == 0)
    training = names.filter(~is_held_out)
    held_out = names.filter(is_held_out)

    if training.isEmpty():
        predictions = held_out.withColumn("predicted", lit(None).cast("string"))
    else:
        model = fit_category_model(training)
        save_model(spark, model, output_dir)
        predictions = model.transform(held_out)
    predictions = materialize(predictions.select("name", "label", "predicted"))
    scores = predictions.selectExpr(
        "count(label) AS n_held_out", "avg(double(predicted = label)) AS accuracy"
    )
    report_scores(scores, output_dir)
    return predictions
