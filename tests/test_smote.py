"""SMOTE on the regular tables against a brute-force neighbour search."""

import numpy as np
import pandas as pd

from candlewick.models.smote import nearest_minority


def test_neighbours_of_a_long_series_are_exact(spark):
    """A made-up random walk of 20,000 bars, with equal bars and far outliers."""
    rng = np.random.default_rng(4)
    close = np.cumsum(rng.normal(0, 0.01, 20_000))
    prices = [close + rng.normal(0, 0.01, len(close)) for _ in range(3)]
    points = np.stack([*prices, close, rng.lognormal(0, 1, len(close))], axis=1)
    points[100:120] = points[100]
    frame = pd.DataFrame({"symbol": "MADE", "ts": np.arange(len(points)), "v": points.tolist()})
    found = nearest_minority(spark.createDataFrame(frame, "symbol string, ts long, v array<double>")).toPandas()
    assert len(found) == 5 * len(points) and (found["ts"] != found["nb_ts"]).all()
    assert not found.duplicated(["ts", "nb_ts"]).any()
    partners = found.sort_values(["ts", "nb_rank"])["nb_ts"].to_numpy().reshape(-1, 5)
    for row in [*range(0, len(points), 50), *range(100, 120), *np.argsort(points[:, 4])[-20:]]:
        distance = ((points - points[row]) ** 2).sum(axis=1)
        want = np.sort(np.delete(distance, row))[:5]
        assert np.allclose(distance[partners[row]], want, rtol=1e-9, atol=1e-12)
