"""Statistical models and sketches over the catalogue.

The least-squares fit is computed from one distributed aggregate of
co-moments (no rows reach the driver); the classifier uses Spark ML, whose
training passes are distributed aggregations as well.  Quantiles use Spark's
Greenwald-Khanna sketch, merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.plans.catalog import catalog_entities
from feedmerge.plans.feeds import FilmTables
from feedmerge.sources.storage import checkpoint


def approx_roi_quantiles(tables: FilmTables, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of ROI per release year from a mergeable quantile sketch.

    With ``accuracy`` 10,000 the rank error is at most n/10,000, well inside
    one percent of a year's films.
    """
    films = catalog_entities(tables).where(F.col("year").isNotNull() & F.col("roi").isNotNull())
    q = F.percentile_approx("roi", [0.25, 0.5, 0.75], accuracy)
    per_year = films.groupBy("year").agg(F.count("*").alias("films"), q.alias("q"))
    return per_year.select("year", "films", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                           F.col("q")[2].alias("q3"))


def audience_score_model(tables: FilmTables) -> DataFrame:
    """Ordinary least squares: audience score from critic percentage and top-critic score.

    The normal equations are solved on centred second moments (population
    covariances), which Spark accumulates with a numerically stable online
    update:  b = S^-1 c with S the 2x2 covariance of the features and c
    their covariances with the target; the intercept puts the fit through
    the means, and r2 = b.c / var(y).
    """
    films = catalog_entities(tables).where(
        F.col("critic_score_pct").isNotNull() & F.col("top_critic_score").isNotNull()
        & F.col("audience_avg_score").isNotNull() & F.col("audience_avg_score").between(0, 10))
    x1, x2, y = F.col("critic_score_pct"), F.col("top_critic_score"), F.col("audience_avg_score")
    m = films.agg(
        F.count("*").alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.covar_pop(x1, x1).alias("s11"), F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x2, x2).alias("s22"),
        F.covar_pop(x1, y).alias("c1"), F.covar_pop(x2, y).alias("c2"), F.var_pop(y).alias("vy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("c1") - F.col("s12") * F.col("c2"), det)
    b2 = F.try_divide(F.col("s11") * F.col("c2") - F.col("s12") * F.col("c1"), det)
    coef = m.select("*", b1.alias("b1"), b2.alias("b2"))
    return coef.select(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("b_critic_pct"), F.col("b2").alias("b_top_critic"),
        F.col("n").alias("rows_used"),
        F.try_divide(F.col("b1") * F.col("c1") + F.col("b2") * F.col("c2"), F.col("vy")).alias("r2"))


FEATURES = ["critic_score_pct", "audience_avg_score", "log_budget"]


def profitability_classifier(tables: FilmTables, holdout_share: float = 0.2) -> DataFrame:
    """Logistic regression predicting ``roi > 0`` from scores and budget, scored on held-out years.

    Films with an ROI, both scores and a positive budget are used.  The
    latest release years holding about ``holdout_share`` of those films are
    held out (the split year is an approximate quantile of the years); the
    model is trained on the earlier years and each held-out film is scored.
    Output: one row per held-out film with its label, predicted class and
    probability of a positive ROI.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    films = catalog_entities(tables).where(
        F.col("roi").isNotNull() & F.col("critic_score_pct").isNotNull() & F.col("audience_avg_score").isNotNull()
        & (F.col("production_budget_usd") > 0) & F.col("year").isNotNull())
    films = checkpoint(films.select("title", "year", "critic_score_pct", "audience_avg_score",
                                    F.log10("production_budget_usd").alias("log_budget"),
                                    (F.col("roi") > 0).cast("double").alias("label")))
    split_year = films.agg(F.percentile_approx("year", 1.0 - holdout_share, 10_000)).scalar()
    train = films.where(F.col("year") < split_year)
    test = films.where(F.col("year") >= split_year)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    # Features are standardised for the fit; the coefficients are on their own scale.
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0).fit(rows)
    # The fitted model holds the session, which cannot always be sent to tasks; its coefficients can.
    logit = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        logit = logit + F.col(name) * F.lit(float(weight))
    return test.select("title", "year", (F.col("label") > 0).alias("actual_positive"),
                       (logit > 0).alias("predicted_positive"),
                       (1 / (1 + F.exp(-logit))).alias("probability_positive"))
