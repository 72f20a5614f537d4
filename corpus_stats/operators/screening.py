"""Result and error types for input validation."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


class InvalidInputError(ValueError):
    """Raised by a strict job when any input row is rejected."""


class ValidationResult(NamedTuple):
    """A job's output for its valid rows, plus the rejected rows, each with a ``reason``."""

    accepted: DataFrame
    refused: DataFrame

    @classmethod
    def by_reason(cls, df: DataFrame, reason: Column) -> Self:
        """Accept the rows where ``reason`` is null and reject the rest."""
        # The explode blocks predicate pushdown. Without it, Spark would push the filters below into
        # the scan and re-evaluate each expression that ``reason`` depends on at every use.
        with_reason = df.withColumn("reason", explode(array(reason)))
        is_valid = col("reason").isNull()
        return cls(
            with_reason.filter(is_valid).drop("reason"), with_reason.filter(~is_valid)
        )

    def require_clean(self) -> None:
        """Raise ``InvalidInputError`` with an example row if any rows were rejected."""
        example = self.refused.first()
        if example is not None:
            raise InvalidInputError(f"refused input ({example.reason}): {example}")
