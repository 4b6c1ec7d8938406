"""A small synthetic dataset with a known signal, missing values and a category unseen in training."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from oddsmith.models.encoding import Features

FEATURES = Features(("signal", "income", "noise"), ("colour", "shape"))


@pytest.fixture(scope="package")
def table():
    rng, n = np.random.default_rng(4), 1500
    df = pd.DataFrame(
        {
            "id": np.arange(n) - 100,
            "split": rng.choice(["train", "train", "train", "val", "test"], n),
            "signal": rng.normal(size=n),
            "income": np.where(rng.random(n) < 0.1, np.nan, rng.uniform(2e4, 9e4, n)),
            "noise": rng.choice([0.0, 1.0, 2.0, np.inf], n),
            "colour": rng.choice(["red", "Green", "", "é=ü", None], n),
            "shape": rng.choice(["round", "square"], n),
        }
    )
    df.loc[(df["split"] != "train") & (df["id"] % 9 == 0), "shape"] = "unseen"
    effect = 2 * df["signal"] + 1.5 * (df["colour"] == "red")
    df["amount"] = 10 + effect + rng.normal(0, 0.5, n)
    df["rare"] = (effect + rng.logistic(size=n) > 4).astype(int)
    return df
