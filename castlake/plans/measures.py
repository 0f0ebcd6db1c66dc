"""Shared measures and join helpers for catalog reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.catalog import FILMS
from castlake.functions.aggregates import mean_from_unscaled, to_unscaled
from castlake.functions.scalar import ColumnOrName
from castlake.operators.skew import HotKeys

_SCORE_SCALE = FILMS["user_rating"].type.scale
_PRICE_SCALE = FILMS["price"].type.scale


def score_units() -> Column:
    """Return ``user_rating`` as an unscaled value, in tenths."""
    return to_unscaled("user_rating", _SCORE_SCALE)


def price_units() -> Column:
    """Return ``price`` as an unscaled value, in cents."""
    return to_unscaled("price", _PRICE_SCALE)


def score_mean(unscaled_sum: ColumnOrName, count: ColumnOrName) -> Column:
    return mean_from_unscaled(unscaled_sum, count, _SCORE_SCALE)


def price_mean(unscaled_sum: ColumnOrName, count: ColumnOrName) -> Column:
    return mean_from_unscaled(unscaled_sum, count, _PRICE_SCALE)


def avg_user_rating() -> Column:
    """Return an aggregate expression for the exact mean of the non-null ratings."""
    return score_mean(F.sum(score_units()), F.count("user_rating")).alias(
        "avg_user_rating"
    )


def distinct_category_links(film_category: DataFrame) -> DataFrame:
    """Return distinct film and category name pairs; the source table may contain duplicates."""
    valid_links = film_category.where(F.col("film_id").isNotNull())
    return valid_links.select("film_id", "category_name").distinct()


def join_categories(films: DataFrame, film_category: DataFrame) -> DataFrame:
    """Join films to their categories, producing one row per film and category."""
    return HotKeys(film_category, "film_id").join(
        distinct_category_links(film_category), films
    )
