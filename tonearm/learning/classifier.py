"""Logistic regression for binary user outcomes."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from tonearm.storage.scratch import materialize

HOLDOUT_MODULUS = 5
# L2 penalty as an equivalent number of users: stabilizes small samples and fades on large ones.
_PRIOR_USERS = 5.0


def score_users(
    users: DataFrame, features: Sequence[Column], label_col: str, score_col: str
) -> DataFrame:
    """Return `userId`, `held_out`, the boolean `label_col` and its predicted probability `score_col`.

    Every fifth user ID is held out for evaluation: it is scored but excluded from training.
    Iteratively reweighted least squares needs only a few passes over the data.
    """
    features_df = materialize(
        users.select(
            "userId",
            (col("userId") % HOLDOUT_MODULUS == 0).alias("held_out"),
            label_col,
            array(*[feature.cast("double") for feature in features]).alias("values"),
        ),
        "examples",
    ).withColumns(
        {"features": array_to_vector("values"), "label": col(label_col).cast("double")}
    )
    train_df = features_df.filter(~col("held_out"))
    train_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if 0 < positive_count < train_count:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=_PRIOR_USERS / train_count,
            tol=1e-3,
            predictionCol=score_col,
        )
        scored_df = estimator.fit(train_df).transform(features_df)
    else:
        scored_df = features_df.withColumn(
            score_col, lit((positive_count + 1) / (train_count + 2))
        )
    return scored_df.select("userId", "held_out", label_col, score_col)
