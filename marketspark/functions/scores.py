"""Review score expressions: per-review indicators and additive aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit

from marketspark.functions.values import alias_columns, ratio_of_sums, total
from marketspark.tariff import STANDARD_TARIFF, Tariff


def has_score(stars: int) -> Column:
    """Return 1 if ``review_score`` equals ``stars``, otherwise 0 (including null scores)."""
    return col("review_score").eqNullSafe(stars).cast("int")


def review_counts(tariff: Tariff = STANDARD_TARIFF) -> dict[str, Column]:
    """Return a single review's contribution to each aggregate."""
    return {
        "n_reviews": lit(1),
        "n_scored": isnotnull("review_score").cast("int"),
        "score_sum": col("review_score"),
        "n_one_star": has_score(1),
        "n_five_star": has_score(5),
        "review_cost": tariff.review_cost(col("review_score")),
    }


def review_aggregates(tariff: Tariff = STANDARD_TARIFF) -> list[Column]:
    """Return additive aggregates, so that reviews can be pre-aggregated before a join."""
    return [
        F.sum(measure).alias(name) for name, measure in review_counts(tariff).items()
    ]


def mean_score() -> Column:
    """Compute the mean score from pre-aggregated reviews; null if no review has a score."""
    return ratio_of_sums("score_sum", "n_scored")


def review_metrics(*, count_unscored: bool) -> list[Column]:
    """Compute the mean score, star shares and cost from pre-aggregated reviews.

    ``count_unscored`` controls whether unscored reviews count in the denominator of the shares.
    They are included for products and excluded for sellers.
    """
    denominator = "n_reviews" if count_unscored else "n_scored"
    return alias_columns(
        review_score=mean_score(),
        share_of_one_stars=ratio_of_sums("n_one_star", denominator),
        share_of_five_stars=ratio_of_sums("n_five_star", denominator),
        cost_of_reviews=total("review_cost"),
    )


def score_summary() -> list[Column]:
    """Compute the mean score and star shares directly from review rows."""
    return alias_columns(
        review_score=avg("review_score"),
        share_of_one_stars=avg(has_score(1)),
        share_of_five_stars=avg(has_score(5)),
    )
