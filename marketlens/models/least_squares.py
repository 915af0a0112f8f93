"""Per-group and pooled linear regression in a single pass over the data.

Each task reduces its examples to small QR factors (see `factors`), and only those are shuffled, so
a group's examples never have to fit in one task. All functions expect rows with a `features` array
and a `label`, and fit no intercept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.models import factors

# Serialize `factors` with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(factors)

# Number of partitions whose factors are merged by one task when fitting a pooled model.
_MERGE_FAN_IN = 256


@dataclass(frozen=True)
class GradientDescentConfig:
    """Settings for gradient descent with a learning rate of `step / sqrt(iteration)`.

    A run converges when the update norm, relative to the weight norm, falls below `tolerance`. It
    diverges when the weight norm exceeds `max_length`.
    """

    step: float = 0.01
    tolerance: float = 0.001
    max_length: float = 1e6
    max_iterations: int = 10_000_000


def fit_groups(examples: DataFrame, key: str, n_features: int) -> DataFrame:
    """Fit ordinary least squares per group, returning `n_examples`, `weights` and `rmse`."""

    def fit(group, n_examples, flat_factors):
        factor = flat_factors.reshape(-1, n_features + 1)
        weights = factors.solve_ridge(factor)
        yield group, n_examples, weights, factors.rmse(factor, n_examples, weights)

    stacked_factors = _stack_factors(
        _compute_batch_factors(examples, [key], _columns(n_features)), [key]
    )
    return _flat_map(
        stacked_factors, fit, [key, "n_examples"], "weights array<double>, rmse double"
    )


def fit_groups_by_descent(
    examples: DataFrame, key: str, n_features: int, config: GradientDescentConfig
) -> DataFrame:
    """Fit each group by gradient descent, returning `status`, `n_iterations` and `weights`.

    The gradient is computed from the factor alone, so iterations do not rescan the data.
    """
    solver_kwargs = asdict(config)

    def fit(group, n_examples, flat_factors):
        factor = flat_factors.reshape(-1, n_features + 1)
        yield group, n_examples, *factors.run_gradient_descent(
            factor, n_examples, **solver_kwargs
        )

    stacked_factors = _stack_factors(
        _compute_batch_factors(examples, [key], _columns(n_features)), [key]
    )
    extra_ddl = "status string, n_iterations int, weights array<double>"
    return _flat_map(stacked_factors, fit, [key, "n_examples"], extra_ddl)


def fit_pooled(examples: DataFrame, n_features: int) -> DataFrame:
    """Return one row with `weights` fitted on all examples, merging factors by tree aggregation."""

    def merge(shard, n_examples, flat_factors):
        factor = factors.compute_factor(flat_factors.reshape(-1, n_features + 1))
        yield shard, n_examples, factor.ravel()

    def fit(_, n_examples, flat_factors):
        yield n_examples, factors.solve_ridge(flat_factors.reshape(-1, n_features + 1))

    shard = F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
    batch_factors = _compute_batch_factors(
        examples.withColumn("shard", shard), ["shard"], _columns(n_features)
    )
    stacked_factors = _stack_factors(batch_factors, ["shard"])
    shard_factors = _flat_map(
        stacked_factors, merge, ["shard", "n_examples"], "factor array<double>"
    )
    pooled_factors = _stack_factors(
        shard_factors.withColumn("shard", F.lit(0)), ["shard"]
    )
    return _flat_map(pooled_factors, fit, ["n_examples"], "weights array<double>")


def evaluate_walk_forward(
    examples: DataFrame,
    key: str,
    period_col: str,
    n_features: int,
    penalty: float,
    min_train: int,
) -> DataFrame:
    """Evaluate each period of each group with a ridge model fitted on the group's earlier periods.

    `naive_rmse` is the RMSE of the `baseline` column. The expanding training window is accumulated
    in a single factor, so each example is read only once.
    """

    def evaluate_group(group, periods):
        train_factor = np.zeros((0, n_features + 1))
        n_train = 0
        for period in periods:
            stacked = period["factor"].reshape(-1, n_features + 2)
            n_test = period["n_examples"]
            test_factor = stacked[:, :-1]
            baseline_errors = stacked[:, -1]
            if n_train >= min_train:
                rmse = factors.rmse(
                    test_factor,
                    n_test,
                    factors.solve_ridge(train_factor, penalty * n_train),
                )
                naive_rmse = np.linalg.norm(baseline_errors) / np.sqrt(n_test)
                yield group, period[period_col], n_train, n_test, rmse, naive_rmse
            train_factor = factors.compute_factor(
                np.vstack([train_factor, test_factor])
            )
            n_train = n_train + n_test

    columns = [*_columns(n_features), F.col("label") - F.col("baseline")]
    stacked_factors = _stack_factors(
        _compute_batch_factors(examples, [key, period_col], columns), [key, period_col]
    )
    sorted_periods = F.sort_array(
        F.collect_list(F.struct(period_col, "n_examples", "factor"))
    )
    extra_ddl = f"{period_col} date, n_train bigint, n_test bigint, rmse double, naive_rmse double"
    return _flat_map(
        stacked_factors.groupBy(key).agg(sorted_periods.alias("periods")),
        evaluate_group,
        [key],
        extra_ddl,
    )


def _columns(n_features: int) -> list[Column]:
    return [*[F.col("features")[i] for i in range(n_features)], F.col("label")]


def _compute_batch_factors(
    examples: DataFrame, keys: list[str], columns: Sequence[Column]
) -> DataFrame:
    """Compute one flattened `factor` per group in each Arrow batch, without a shuffle."""

    def factorize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = batch.drop(columns=keys).to_numpy(dtype=float)
            group_indices = list(batch.groupby(keys, sort=False).indices.values())
            yield batch[keys].iloc[[rows[0] for rows in group_indices]].assign(
                n_examples=[len(rows) for rows in group_indices],
                factor=[
                    factors.compute_factor(matrix[rows]).ravel()
                    for rows in group_indices
                ],
            )

    aliased_cols = [column.alias(f"column_{i}") for i, column in enumerate(columns)]
    schema = _extend_schema(examples, keys, "n_examples bigint, factor array<double>")
    return examples.select(*keys, *aliased_cols).mapInPandas(factorize_batches, schema)


def _stack_factors(partial_factors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each group's factors. Every batch containing the group adds about 1 KB."""
    return partial_factors.groupBy(*keys).agg(
        F.sum("n_examples").alias("n_examples"),
        F.flatten(F.collect_list("factor")).alias("factor"),
    )


def _flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    passthrough_cols: Sequence[str],
    extra_ddl: str,
) -> DataFrame:
    """Apply `func` to each row and flatten the results.

    `func` must yield tuples of the `passthrough_cols` followed by the columns in `extra_ddl`.
    """
    schema = _extend_schema(df, passthrough_cols, extra_ddl)

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [
                result for row in batch.itertuples(index=False) for result in func(*row)
            ]
            if results:
                yield pd.DataFrame(results, columns=schema.names)

    return df.mapInPandas(map_batches, schema)


def _extend_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_ddl: str
) -> StructType:
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(extra_ddl),
        ]
    )
