"""The platform's seller fees and its estimated costs of negative reviews."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when


@dataclass(frozen=True)
class Tariff:
    """Platform pricing parameters. Pass a custom instance to a plan to model different terms."""

    # The platform's share of sales, excluding freight.
    commission_rate: float = 0.1
    # Monthly subscription fee per seller, and the minimum number of months billed.
    monthly_fee: float = 80.0
    minimum_months: int = 1
    # Estimated cost per review, keyed by score. Unlisted scores cost nothing.
    review_costs: Mapping[int, float] = field(
        default_factory=lambda: {1: 100, 2: 50, 3: 40}
    )

    def commission(self, sales: Column) -> Column:
        return sales * self.commission_rate

    def billed_months(self, months_on_platform: Column) -> Column:
        return greatest(months_on_platform, lit(self.minimum_months))

    def subscription(self, months_on_platform: Column) -> Column:
        return self.billed_months(months_on_platform) * self.monthly_fee

    def review_cost(self, score: Column) -> Column:
        costs = [
            when(score == stars, float(cost))
            for stars, cost in self.review_costs.items()
        ]
        return coalesce(*costs, lit(0.0))


STANDARD_TARIFF = Tariff()
