"""Estimate the emissions in missing feed files.

A file's emissions are modelled as an office baseline times a day factor. The day factor comes from the other offices
and captures weekends and holidays. The baseline comes from the office's own files, or its headcount if it has none.
Spark aggregates a feed to one row per office and day, so the model runs on a grid of about two thousand cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.domain import OFFICE_SITES
from carbontally.feeds import FILE_KEY
from carbontally.operators.extract import from_office

# Assumed relative standard errors that cannot be estimated from the data: one for weekdays or months in which
# an office has no files, and a lower bound for the per-capita baseline of an office with no files at all.
UNSEEN_PERIOD_ERROR = 0.15
UNSEEN_OFFICE_ERROR = 0.3

_WORKING_DAYS = 5


def margin_of_error(variance: float, confidence: float) -> float:
    """Return the half-width of a normal confidence interval at the given confidence level."""
    return NormalDist().inv_cdf((1 + confidence) / 2) * variance**0.5


def get_office_headcounts(staff: DataFrame) -> np.ndarray:
    counts = dict(staff.filter(from_office()).groupBy("site").count().collect())
    return np.array([counts.get(site, 0) for site in OFFICE_SITES], float)


def _safe_divide(numerator: float, denominator: float, default: float = 0.0) -> float:
    return float(numerator / denominator) if denominator > 0 else default


@dataclass(frozen=True)
class FileGrid:
    """Office-by-day matrices of a feed's record counts (``records``) and emissions in tonnes (``worth``)."""

    days: np.ndarray
    records: np.ndarray
    worth: np.ndarray

    @classmethod
    def of(cls, priced: DataFrame, first_day: date, last_day: date) -> "FileGrid":
        """Build a grid by aggregating priced records per file over an inclusive date range."""
        days = np.arange(np.datetime64(first_day), np.datetime64(last_day) + 1)
        records, emissions = np.zeros((2, len(OFFICE_SITES), len(days)))
        by_file = priced.filter(
            from_office() & F.col("file_date").between(first_day, last_day)
        ).groupBy(*FILE_KEY)
        for site, day, count, tonnes in by_file.agg(
            F.count("*"), F.sum("ges")
        ).collect():
            cell = OFFICE_SITES.index(site), (day - first_day).days
            records[cell], emissions[cell] = count, tonnes or 0.0
        return cls(days, records, emissions)

    @property
    def weekdays(self) -> np.ndarray:
        """Day of the week, with Monday as 0. The offset is needed because the Unix epoch was a Thursday."""
        return (self.days.astype(int) + 3) % 7

    @property
    def months(self) -> np.ndarray:
        return self.days.astype("datetime64[M]").astype(int) % 12 + 1

    def withholding(self, office: int, day_mask: np.ndarray) -> "FileGrid":
        """Return a copy of the grid with an office's files on the selected days treated as missing."""
        keep_mask = np.ones_like(self.records)
        keep_mask[office, day_mask] = 0
        return replace(
            self, records=self.records * keep_mask, worth=self.worth * keep_mask
        )

    def topped_up(self, extra_tonnes: Sequence[float]) -> "FileGrid":
        """Return a copy of the grid with each office's extra tonnes distributed evenly across its records."""
        tonnes_per_record = np.array(extra_tonnes) / np.maximum(
            self.records.sum(axis=1), 1
        )
        return replace(
            self, worth=self.worth + self.records * tonnes_per_record[:, None]
        )

    def chances_of_loss(self, office: int) -> np.ndarray:
        """Return, for each day, the probability that the office had a file that never arrived.

        A day without a file may simply have had no activity. The share of such days is estimated from
        single-record files (Plackett, "The truncated Poisson distribution", 1953), using the office's own files
        for that weekday, then falling back to all offices, then to all working days. A weekend day on which no
        office ever reports is assumed to have no activity.
        """
        probabilities = np.zeros(len(self.days))
        for weekday in range(7):
            day_mask = self.weekdays == weekday
            fallback_mask = (
                self.weekdays < _WORKING_DAYS if weekday < _WORKING_DAYS else day_mask
            )
            samples = (
                self.records[office, day_mask],
                self.records[:, day_mask],
                self.records[:, fallback_mask],
            )
            inactive_rate = next(
                (
                    (counts == 1).sum() / counts.sum()
                    for counts in samples
                    if counts.any()
                ),
                1.0,
            )
            no_file = day_mask & (self.records[office] == 0)
            probabilities[no_file] = _safe_divide(
                max(no_file.sum() - inactive_rate * day_mask.sum(), 0), no_file.sum()
            )
        return probabilities

    def estimate(
        self, office: int, missing_weights: np.ndarray, headcounts: np.ndarray
    ) -> tuple[float, float]:
        """Return an office's estimated emissions summed over days weighted by ``missing_weights``, and the variance."""
        has_file = self.records > 0
        emissions = np.maximum(self.worth, 0)
        mean_emissions = (
            has_file
            * (emissions.sum(axis=1) / np.maximum(has_file.sum(axis=1), 1))[:, None]
        )
        day_factors = self._moods(emissions, mean_emissions, office)
        baselines = np.array(
            [
                _safe_divide(row.sum(), day_factors[mask].sum())
                for row, mask in zip(emissions, has_file)
            ]
        )
        expected = has_file * baselines[:, None] * day_factors
        # Emissions come from discrete events, so the variance of a total is proportional to its mean.
        dispersion = _safe_divide(((emissions - expected) ** 2).sum(), expected.sum())

        observed_days = has_file[office]
        if baselines[office] > 0:
            baseline = baselines[office]
            observed_total = emissions[office].sum()
            dispersion = max(
                dispersion,
                ((emissions[office] - expected[office]) ** 2).sum() / observed_total,
            )
            seen = np.isin(self.weekdays, self.weekdays[observed_days]) & np.isin(
                self.months, self.months[observed_days]
            )
            unseen_share = _safe_divide(
                day_factors[~seen] @ missing_weights[~seen],
                day_factors @ missing_weights,
            )
            relative_variance = (
                dispersion / observed_total + (UNSEEN_PERIOD_ERROR * unseen_share) ** 2
            )
        else:
            baseline, relative_error = _estimate_level_from_headcount(
                baselines, headcounts, office
            )
            relative_variance = relative_error**2
        total = float(baseline * (day_factors @ missing_weights))
        return total, float(dispersion * total + relative_variance * total**2)

    def _moods(
        self, emissions: np.ndarray, mean_emissions: np.ndarray, office: int
    ) -> np.ndarray:
        """Return day factors: the ratio of actual to mean emissions at the other offices.

        Each factor is shrunk towards its weekday's factor, with a prior weight of one average file.
        """
        prior_weight = _safe_divide(
            mean_emissions.sum(), (mean_emissions > 0).sum(), 1.0
        )
        weekday_totals = [
            np.bincount(self.weekdays, matrix.sum(axis=0), 7) + prior_weight
            for matrix in (emissions, mean_emissions)
        ]
        weekday_factors = (weekday_totals[0] / weekday_totals[1])[self.weekdays]
        peer_actual, peer_expected = (
            matrix.sum(axis=0) - matrix[office]
            for matrix in (emissions, mean_emissions)
        )
        return (peer_actual + prior_weight * weekday_factors) / (
            peer_expected + prior_weight
        )


def _estimate_level_from_headcount(
    baselines: np.ndarray, headcounts: np.ndarray, office: int
) -> tuple[float, float]:
    """Return an office's baseline, estimated from the other offices' per-capita baselines, and its relative error.

    If any required headcount is missing, all offices are assumed to be the same size.
    """
    is_peer = baselines > 0
    if not is_peer.any():
        return 0.0, 0.0
    sizes = (
        headcounts
        if headcounts[office] > 0 and headcounts[is_peer].all()
        else np.ones(len(baselines))
    )
    per_capita = baselines[is_peer] / sizes[is_peer]
    relative_error = (
        per_capita.std()
        / per_capita.mean()
        * ((len(per_capita) + 1) / max(len(per_capita) - 1, 1)) ** 0.5
    )
    return sizes[office] * per_capita.mean(), max(relative_error, UNSEEN_OFFICE_ERROR)
