"""Store a fitted linear model's coefficients and evaluate it as a column expression."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Round coefficients to remove floating-point noise caused by nondeterministic task order.
_DECIMALS = 5


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the `features` vector column expected by MLlib estimators."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def of(cls, fitted_model, features: Sequence[str]) -> "LinearModel":
        """Create a model from the coefficients of a fitted MLlib regression."""
        return cls.rounded(
            features, fitted_model.coefficients.toArray(), fitted_model.intercept
        )

    @classmethod
    def rounded(
        cls, features: Sequence[str], weights: Iterable[float], intercept: float = 0.0
    ) -> "LinearModel":
        weights = (round(float(weight), _DECIMALS) for weight in weights)
        return cls(
            dict(zip(features, weights, strict=True)), round(intercept, _DECIMALS)
        )

    def score(self) -> Column:
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(float(self.intercept)))
