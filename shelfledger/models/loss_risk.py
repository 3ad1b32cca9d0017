"""Loss risk scoring: the probability that a product is unprofitable in an upcoming period."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    inline,
    lit,
    struct,
    tanh,
    when,
)

from shelfledger.functions.money import or_zero
from shelfledger.functions.periods import Period
from shelfledger.silver.rules import PRODUCT_KEY, drop_null_product_keys
from shelfledger.sources.scratch import materialize

RECENT_DAYS = 60

# Synthetic (features, made_loss) examples added to every training set. They encode a prior that risk decreases
# as margin increases, which dominates the fit when history is sparse and matters less as the data grows.
_PRIOR_EXAMPLES = (
    ([-0.3, -0.3, 1.0], True),
    ([-0.05, -0.05, 0.7], True),
    ([0.05, 0.05, 0.3], False),
    ([0.3, 0.3, 0.0], False),
)


def score_loss_risk(costed_df: DataFrame, period: Period) -> DataFrame:
    """Return each product's predicted loss probability and actual outcome for the period.

    A logistic regression is trained on labels from the preceding period of equal length and features
    from sales before that. Products are then scored using all sales before ``period`` starts. Later
    sales are used only for evaluation.
    """
    train_period = Period(
        period.first_day - timedelta(days=period.days),
        period.first_day - timedelta(days=1),
    )
    sales_df = drop_null_product_keys(costed_df).select(
        *PRODUCT_KEY, "sales_date", "sales_dollars", "profit_cents"
    )
    products_df = materialize(
        sales_df.groupBy(*PRODUCT_KEY).agg(
            _features_before_cutoff(train_period.first_day).alias("past_features"),
            _made_loss(train_period).alias("past_loss"),
            _features_before_cutoff(period.first_day).alias("features"),
            _made_loss(period).alias("made_loss"),
        )
    )
    intercept, weights = _fit(products_df.select("past_features", "past_loss").dropna())
    log_odds = sum(
        (weight * col("features")[index] for index, weight in enumerate(weights)),
        lit(intercept),
    )
    scorable_df = products_df.filter("features IS NOT NULL")
    return scorable_df.select(
        *PRODUCT_KEY, "made_loss", (1 / (1 + exp(-log_odds))).alias("loss_probability")
    )


def _made_loss(period: Period) -> Column:
    return F.sum(when(period.contains("sales_date"), col("profit_cents"))) < 0


def _features_before_cutoff(cutoff: date) -> Column:
    """Aggregate pre-cutoff sales into [overall margin, recent margin, loss rate], or null if there are none."""
    is_historical = (col("sales_date") < cutoff) & col("profit_cents").isNotNull()
    is_recent = is_historical & (
        col("sales_date") >= cutoff - timedelta(days=RECENT_DAYS)
    )

    def compute_margin(condition: Column) -> Column:
        # Adding $1 avoids division by zero for zero-revenue products; tanh keeps their margins from dominating the fit.
        revenue = F.sum(when(condition, F.abs("sales_dollars"))) + 1
        return tanh(F.sum(when(condition, col("profit_cents"))) / 100 / revenue)

    loss_rate = or_zero(avg(when(is_historical, (col("profit_cents") < 0).cast("int"))))
    margin = compute_margin(is_historical)
    return when(
        margin.isNotNull(),
        array(margin, coalesce(compute_margin(is_recent), margin), loss_rate),
    )


def _fit(examples_df: DataFrame) -> tuple[float, list[float]]:
    prior = array(
        *(
            struct(lit(features), lit(made_loss))
            for features, made_loss in _PRIOR_EXAMPLES
        )
    )
    train_df = examples_df.union(
        examples_df.sparkSession.range(1, numPartitions=1).select(inline(prior))
    ).select(
        array_to_vector(col("past_features")).alias("features"),
        col("past_loss").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()
