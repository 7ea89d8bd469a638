"""Model evaluation on a time-based holdout set of orders."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from fareloom.days import Days
from fareloom.scratch import checkpointed


class PersistedModel(Protocol):
    """A model that is saved to a path during training and loaded from it for scoring."""

    def train(self, examples: DataFrame, path: str) -> None: ...

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Return ``examples`` with a ``prediction`` column added."""


def train_and_score_holdout(
    model: PersistedModel, examples: DataFrame, cutoff: date, path: str
) -> DataFrame:
    """Train on orders placed before ``cutoff`` and score the rest with the saved model.

    If the training set is empty, no model is trained and the result is empty.
    """
    examples = checkpointed(examples)
    train_df = examples.filter(Days.before(cutoff).holds("order_dt"))
    holdout_df = examples.filter(Days(first=cutoff).holds("order_dt"))
    if train_df.isEmpty():
        return train_df.selectExpr("*", "CAST(NULL AS DOUBLE) AS prediction")
    model.train(train_df, path)
    return model.score(holdout_df, path)
