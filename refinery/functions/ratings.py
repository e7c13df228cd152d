"""Predicates over rating values and rating change messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_explicit(rating: Column | str = "book_rating") -> Column:
    """An explicit rating is 1 to 10; 0 records an interaction only. NULL gives false."""
    r = _col(rating)
    return F.coalesce(r.between(presets.EXPLICIT_LOW, presets.EXPLICIT_HIGH), F.lit(False))


def explicit_value(rating: Column | str = "book_rating") -> Column:
    """The rating when it is explicit, else NULL, so that avg and count skip the rest."""
    r = _col(rating)
    return F.when(is_explicit(r), r)


def is_valid_change(action: Column | str = "action", rating: Column | str = "book_rating") -> Column:
    """A change message is valid when its action is exactly `rate` with a rating of 0 to 10, or
    exactly `remove` (its rating is then ignored). Other spellings are invalid."""
    a, r = _col(action), _col(rating)
    rate_ok = (a == "rate") & F.coalesce(r.between(presets.RATING_LOW, presets.RATING_HIGH), F.lit(False))
    return F.coalesce(rate_ok | (a == "remove"), F.lit(False))


def change_reject_reason(action: Column | str = "action", rating: Column | str = "book_rating") -> Column:
    """Why a change message is invalid: `bad_action` for any action other than exactly `rate` or
    `remove` (NULL included), `bad_rating` for a `rate` without a rating of 0 to 10; NULL if valid."""
    a, r = _col(action), _col(rating)
    good_action = F.coalesce(a.isin("rate", "remove"), F.lit(False))
    return (
        F.when(~good_action, F.lit("bad_action"))
        .when(~is_valid_change(a, r), F.lit("bad_rating"))
    )
