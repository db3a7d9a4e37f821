"""Toxicity scores from a factorization machine over hashed terms.

The machine gives every term a weight and a short vector; two terms that meet in a text add the
product of their vectors.  A harmless word beside an insult can so count for more than the sum of
both, which linear weights cannot express.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.tables import stored, whole_text


def terms(column: str = "text"):
    """The distinct lower-case words of a text, without punctuation around them."""
    return F.array_distinct(F.split(F.lower(whole_text(column)), r"[^\p{L}\p{N}]+"))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 20_000,
        features: int = 1 << 18, factors: int = 4, steps: int = 60, significance: float = 1e-5,
        seed: int = 11) -> PipelineModel | float:
    """Learn from at most about ``sample_rows`` labelled rows, drawn evenly by a seeded hash.

    Only hashed terms that depend on the label by a chi-squared test take part, so rare words
    do not drown the signal.  Rows without a label are left out.  If all rows have the same label there is nothing to
    learn, and that label is the score of every text; without labelled rows it is 0.
    """
    rows = labelled.filter(F.col(label_col).isNotNull())
    n = rows.count()
    draw = F.pmod(F.xxhash64(F.col(text_col), F.lit(seed)), F.lit(1_000_000)) < int(1e6 * sample_rows / max(n, 1))
    sample = stored((rows.filter(draw) if n > sample_rows else rows)
                    .select(terms(text_col).alias("_terms"), F.col(label_col).cast("double").alias("_label")), "labelled")
    lowest, highest = sample.agg(F.min("_label"), F.max("_label")).first()
    if lowest == highest:
        return float(lowest or 0)
    hashing = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=features, binary=True)
    counted = hashing.transform(sample)
    selector = (UnivariateFeatureSelector(featuresCol="_counts", labelCol="_label", outputCol="_features",
                                          selectionMode="fpr")
                .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(significance))
    selected = selector.fit(counted)
    if not selected.selectedFeatures:  # nothing is significant: go by the strongest term
        selected = selector.setSelectionMode("numTopFeatures").setSelectionThreshold(1).fit(counted)
    machine = FMClassifier(featuresCol="_features", labelCol="_label", factorSize=factors, maxIter=steps,
                           stepSize=0.1, regParam=0.0, initStd=0.05, seed=seed)
    train = stored(selected.transform(counted).select("_features", "_label"), "features")
    return PipelineModel([hashing, selected, machine.fit(train)])


def score(docs: DataFrame, model: PipelineModel | float, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability of a toxic text; null text counts as empty.

    A column of that name is replaced; all other columns stay, whatever their names.
    """
    if isinstance(model, float):
        return docs.withColumn(score_col, F.lit(model))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"), terms(text_col).alias("_terms"))
    kept = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != score_col]
    return model.transform(rows).select(*kept, vector_to_array("probability")[1].alias(score_col))
