"""Probabilities that built-in functions don't give."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_term(hits: np.ndarray, tries: np.ndarray, share: float) -> np.ndarray:
    ways = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k, n in zip(hits, tries)]
    return np.array(ways) + hits * math.log(share) + (tries - hits) * math.log1p(-share)


def _tail(start: np.ndarray, tries: np.ndarray, share: float, step: int) -> np.ndarray:
    """The terms from ``start`` on, upwards or downwards, until they add nothing more."""
    hits, odds = start.copy(), share / (1 - share)
    term = np.where((hits >= 0) & (hits <= tries), np.exp(_log_term(np.clip(hits, 0, tries), tries, share)), 0.0)
    total = term.copy()
    while (term > total * 1e-17).any():
        term = term * ((tries - hits) / (hits + 1) * odds if step > 0 else hits / (tries - hits + 1) / odds)
        hits = hits + step
        total += term
    return total


def at_least(hits: np.ndarray, tries: np.ndarray, share: float) -> np.ndarray:
    """The probability of ``hits`` or more among ``tries`` that each hit with ``share``.

    Summed from ``hits`` away from the middle, where terms only shrink.
    """
    hits, tries = hits.astype("float64"), tries.astype("float64")
    if share <= 0 or share >= 1:
        return np.where((hits <= 0) | (share >= 1), 1.0, 0.0)
    above = hits > tries * share
    found = np.empty(len(hits))
    found[above] = _tail(hits[above], tries[above], share, 1)
    found[~above] = 1 - _tail(hits[~above] - 1, tries[~above], share, -1)
    return np.clip(np.where(hits <= 0, 1.0, found), 0.0, 1.0)


def chance_of_at_least(hits: Column, tries: Column, share: float) -> Column:
    """``at_least`` as a column."""

    @F.pandas_udf("double")
    def chance(hits: pd.Series, tries: pd.Series) -> pd.Series:
        return pd.Series(at_least(hits.to_numpy(), tries.to_numpy(), share))

    return chance(hits, tries)
