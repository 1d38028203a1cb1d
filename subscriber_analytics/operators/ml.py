"""Models trained and applied with Spark ML: churn propensity and usage clustering.

Training and scoring run on the executors (Spark ML pipelines); only model coefficients and
cluster centers, whose size does not grow with the data, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir


def holdout_auc(features: DataFrame, key: str, label: str, categorical: Sequence[str],
                numeric: Sequence[str], holdout_share: float = 0.2, seed: int = 17) -> float:
    """Area under the ROC curve on labelled rows held out from training.

    Rows are held out by a seeded hash of their key, so the split repeats across runs and
    partitionings.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1000)) < int(holdout_share * 1000)
    train = features.where(~draw)
    test = features.where(draw & F.col(label).isNotNull())
    fitted = _pipeline(categorical, numeric).fit(_labelled(train, categorical, label))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                              labelCol="__label", metricName="areaUnderROC")
    return evaluator.evaluate(fitted.transform(_labelled(test, categorical, label)))


def _labelled(features: DataFrame, categorical: Sequence[str], label: str) -> DataFrame:
    filled = features.fillna({c: "missing" for c in categorical})
    return filled.where(F.col(label).isNotNull()).withColumn("__label",
                                                             F.col(label).cast("double"))


def _pipeline(categorical: Sequence[str], numeric: Sequence[str], max_iter: int = 100,
              reg_param: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCols=list(categorical),
                            outputCols=[f"{c}__idx" for c in categorical],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__vec" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, *[f"{c}__vec" for c in categorical]],
                                outputCol="__features")
    model = LogisticRegression(featuresCol="__features", labelCol="__label",
                               maxIter=max_iter, regParam=reg_param, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_and_score(features: DataFrame, key: str, label: str, categorical: Sequence[str],
                    numeric: Sequence[str], max_iter: int = 100,
                    reg_param: float = 0.01) -> tuple[DataFrame, float]:
    """Fit a logistic regression on rows with a label and score every row.

    Categorical columns are indexed and one-hot encoded (unseen values get their own slot);
    numeric columns must be free of NULL. Returns (key, score) for all rows and the area
    under the ROC curve over the labelled rows.
    """
    # Training reads the rows several times; what they are derived from is read once.
    checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    filled = features.fillna({c: "missing" for c in categorical})
    labelled = _labelled(features, categorical, label)
    fitted = _pipeline(categorical, numeric, max_iter, reg_param).fit(labelled)
    scored = fitted.transform(filled)
    score = vector_to_array("probability")[1]
    scores = scored.select(key, score.alias("score"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                              labelCol="__label", metricName="areaUnderROC")
    auc = evaluator.evaluate(fitted.transform(labelled))
    return scores, auc


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1 (constant columns to 0).

    All means and deviations come from one aggregate pass; its single row (two numbers per
    column) is the only thing brought to the driver.
    """
    stats = df.agg(*[F.avg(c).alias(f"{c}__mean") for c in columns],
                   *[F.stddev_pop(c).alias(f"{c}__std") for c in columns]).first()
    scaled = {}
    for c in columns:
        mean, std = stats[f"{c}__mean"], stats[f"{c}__std"]
        if mean is None or not std:
            scaled[f"{c}__z"] = F.lit(0.0)
        else:
            scaled[f"{c}__z"] = (F.col(c) - F.lit(mean)) / F.lit(std)
    return df.withColumns(scaled)


def _assign(df: DataFrame, zcols: Sequence[str], centers: list[list[float]]) -> DataFrame:
    dists = []
    for i, center in enumerate(centers):
        d = None
        for c, v in zip(zcols, center):
            term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
            d = term if d is None else d + term
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("cluster")))
    return df.withColumn("cluster", F.least(*dists)["cluster"])


def kmeans_clusters(df: DataFrame, columns: Sequence[str], k: int = 5, seed: int = 7,
                    max_rounds: int = 1000) -> DataFrame:
    """Cluster rows into k groups on standardised ``columns``; adds ``cluster`` (0..k-1).

    Spark ML's k-means (k-means|| start) finds the centers; Lloyd rounds then run until the
    assignment is stable, so every center is the mean of its members and every row sits in
    the cluster of its nearest center. An empty cluster is re-seeded with the row farthest
    from its own center. Raises an error if ``max_rounds`` rounds leave it unstable.
    """
    checkpoint_dir(df.sparkSession)
    z = standardize(df.checkpoint(eager=True), columns)
    zcols = [f"{c}__z" for c in columns]
    assembled = VectorAssembler(inputCols=zcols, outputCol="__features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="__features", maxIter=100, tol=0.0).fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(centers[-1])
    for _ in range(max_rounds):
        assigned = _assign(z, zcols, centers)
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).collect()
        new = [list(c) for c in centers]
        found = {r["cluster"]: [float(r[c]) for c in zcols] for r in means}
        for i in range(k):
            if i in found:
                new[i] = found[i]
        missing = [i for i in range(k) if i not in found]
        if missing:
            far = _farthest(assigned, zcols, centers, len(missing))
            for i, point in zip(missing, far):
                new[i] = point
        moved = max(abs(a - b) for old, cur in zip(centers, new) for a, b in zip(old, cur))
        if moved <= 1e-12:
            return assigned.drop(*zcols)
        centers = new
    raise RuntimeError(f"clusters still change after {max_rounds} rounds")


def _farthest(assigned: DataFrame, zcols: Sequence[str], centers: list[list[float]],
              n: int) -> list[list[float]]:
    dist = None
    for j, c in enumerate(zcols):
        center_j = F.element_at(F.array(*[F.lit(float(cen[j])) for cen in centers]),
                                F.col("cluster") + 1)
        term = (F.col(c) - center_j) * (F.col(c) - center_j)
        dist = term if dist is None else dist + term
    rows = assigned.withColumn("__d", dist).orderBy(F.col("__d").desc()).limit(n).collect()
    return [[float(r[c]) for c in zcols] for r in rows]
