"""Linear regression of play counts on temperature, precipitation and wind."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.functions.clock import DAYTIME_HOURS
from playcast.functions.grid import finite_or_null
from playcast.operators.weather import CELL_HOUR_KEYS, get_weather_join_keys
from playcast.session import create_literal_df

WEATHER_TERMS = ("temperature_f", "precipitation_in", "wind_speed_mph")
TERMS = (*WEATHER_TERMS, *DAYTIME_HOURS)

_FIT_SCHEMA = (
    StructType().add("term", "string").add("coefficient", "double").add("cases", "long")
)


def build_regression_samples(plays: DataFrame, weather: DataFrame) -> DataFrame:
    """Build a sample for each cell and hour that has a single, complete weather row.

    Each sample contains the features and the ``plays`` count, which is often 0.
    """
    readings = [
        F.max(finite_or_null(F.col(name))).alias(name) for name in WEATHER_TERMS
    ]
    time_of_day_indicators = [
        F.col("hour").between(*hours).cast("double").alias(name)
        for name, hours in DAYTIME_HOURS.items()
    ]
    return (
        weather.groupBy(*CELL_HOUR_KEYS)
        .agg(F.count("*").alias("rows"), *readings)
        .where(F.col("rows") == 1)
        .dropna(subset=WEATHER_TERMS)
        .join(
            get_weather_join_keys(plays).groupBy(*CELL_HOUR_KEYS).count(),
            CELL_HOUR_KEYS,
            "left",
        )
        .select(
            *WEATHER_TERMS,
            *time_of_day_indicators,
            F.zeroifnull("count").alias("plays"),
        )
    )


def fit_weather_regression(plays: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit an ordinary least squares model of plays per cell and hour on weather and time of day.

    Means and covariances are computed in one pass, and the coefficients are solved from that small
    matrix. With constant or collinear features, one of the equally good solutions is returned.
    """
    columns = [*TERMS, "plays"]
    cov_exprs = [
        F.array(*[F.covar_pop(*sorted((a, b))) for b in columns]) for a in TERMS
    ]
    num_samples, means, covariances = (
        build_regression_samples(plays, weather)
        .agg(F.count("*"), F.array(*map(F.avg, columns)), F.array(*cov_exprs))
        .first()
    )
    if not num_samples:
        return create_literal_df(plays.sparkSession, [], _FIT_SCHEMA)
    cov_xx = np.array(covariances)[:, :-1]
    cov_xy = np.array(covariances)[:, -1]
    # Standardize the features first, since inches and degrees differ by orders of magnitude.
    scale = np.sqrt(np.diag(cov_xx))
    scale[scale == 0] = 1
    corr_xx = cov_xx / np.outer(scale, scale)
    slopes = np.linalg.lstsq(corr_xx, cov_xy / scale, rcond=1e-12)[0] / scale
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(TERMS, slopes, strict=True)),
    }
    rows = [
        (term, float(coefficient), num_samples)
        for term, coefficient in coefficients.items()
    ]
    return create_literal_df(plays.sparkSession, rows, _FIT_SCHEMA)
