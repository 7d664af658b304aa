"""Business rule constants."""

from fractions import Fraction
from typing import NamedTuple


class Promotion(NamedTuple):
    name: str
    month: int
    day: int
    extra_discount: int


# Annual promotion dates and the percentage points they add to an order line's discount.
PROMOTIONS = (Promotion("black_friday", 11, 25, 20), Promotion("christmas", 12, 25, 15))

# FX rates, in currency units per USD, for dates without a valid quote.
FALLBACK_RATES = {"EUR": 0.92, "LKR": 310.0}

# Target share of orders in each currency.
CURRENCY_WEIGHTS = {"USD": 0.7, "EUR": 0.2, "LKR": 0.1}

# Share of customers and per-visit purchase probability for each segment.
SEGMENT_WEIGHTS = {"high": 0.2, "medium": 0.5, "low": 0.3}
PURCHASE_PROBABILITIES = {"high": 0.7, "medium": 0.4, "low": 0.15}

# Baseline weekday order volume and its seasonality multipliers.
BASE_DAILY_ORDERS = 200
WEEKEND_FACTOR = Fraction("1.3")
MONTH_END_FACTOR = Fraction("1.2")
MONTH_END_START_DAY = 25
BLACK_FRIDAY_FACTOR = Fraction(3)

# Fraction of products in the highest price tier, and the merchandising weight of each tier.
TOP_TIER_SHARE = Fraction(1, 5)
TIER_WEIGHTS = {"top": 0.6, "rest": 0.4}

# Default order return rate and per-category overrides, in percent.
RETURN_PERCENT = 5
RETURN_PERCENT_BY_CATEGORY = {"electronics": 8}
