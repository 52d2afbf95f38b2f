"""Scoring customer rows with tree models.

Features are prepared in the JVM and the trees are evaluated on Arrow batches. A model can have a
million nodes, far too many to compile into a single SQL expression.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from propensa.functions.cleaning import prepare_feature
from propensa.functions.metrics import sigmoid
from propensa.models import tree_walk
from propensa.models.trees import InvalidModelError, TreeModel, check_size, compile_tree
from propensa.settings import Preparation

cloudpickle.register_pickle_by_value(tree_walk)


def score(
    df: DataFrame, model: TreeModel, settings: Preparation = Preparation()
) -> DataFrame:
    """Add the purchase probability ``prob`` to a raw, prepared or streaming DataFrame."""
    features_df = with_features(df, [model], settings)
    return features_df.withColumn("prob", probabilities(features_df, [model])[0]).drop(
        "features"
    )


def with_features(
    df: DataFrame, models: Sequence[TreeModel], settings: Preparation = Preparation()
) -> DataFrame:
    """Add a ``features`` array column with the prepared values that the models require.

    Raises ``InvalidModelError`` if a feature is not a numeric or boolean column of ``df``.
    """
    names = list(dict.fromkeys(name for model in models for name in model.features))
    supported_cols = {
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, BooleanType))
    }
    missing = [name for name in names if name not in supported_cols]
    if missing:
        raise InvalidModelError(
            f"The input lacks features of the model: {', '.join(missing)}"
        )
    values = F.array(*(prepare_feature(name, settings) for name in names)).cast(
        "array<double>"
    )
    return df.withColumn("features", values).withMetadata("features", {"names": names})


def probabilities(df: DataFrame, models: Sequence[TreeModel]) -> Column:
    """Return an array of each model's purchase probability. ``df`` must have ``features``."""
    margins = accumulate_margins(df, models, F.array_repeat(F.lit(0.0), len(models)))
    return F.array(*(sigmoid(margins[i]) for i in range(len(models))))


def accumulate_margins(
    df: DataFrame, models: Sequence[TreeModel], margins: Column
) -> Column:
    """Add each model's log-odds to the corresponding element of the ``margins`` array."""
    n_features = len(feature_names(df))
    n_models = len(models)
    forests = broadcast_models(df, models)

    @F.arrow_udf("array<double>")
    def log_odds(features: pa.Array, base_margins: pa.Array) -> pa.Array:
        columns = tree_walk.to_columns(features, n_features)
        forest_margins = zip(
            forests.value, tree_walk.to_columns(base_margins, n_models)
        )
        sums = np.column_stack(
            [
                tree_walk.log_odds(trees, columns, margin)
                for trees, margin in forest_margins
            ]
        )
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * n_models
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    return log_odds("features", margins)


def selected_model_probability(
    df: DataFrame, models: Sequence[TreeModel], model_index: Column
) -> Column:
    """Return each row's probability from the model at ``model_index``, or null for a null index."""
    n_features = len(feature_names(df))
    forests = broadcast_models(df, models)

    @F.arrow_udf("double")
    def log_odds(features: pa.Array, model_indices: pa.Array) -> pa.Array:
        columns = tree_walk.to_columns(features, n_features)
        indices = model_indices.fill_null(-1).to_numpy()
        margins = np.zeros(len(indices))
        for idx in np.unique(indices[indices >= 0]):
            mask, trees = indices == idx, forests.value[idx]
            margins[mask] = tree_walk.log_odds(
                trees, columns.compress(mask, 1), margins[mask]
            )
        return pa.array(margins, mask=indices < 0)

    return sigmoid(log_odds("features", model_index.cast("int")))


def feature_names(df: DataFrame) -> list[str]:
    """Return the ordered feature names from the metadata of the ``features`` column."""
    return list(df.schema["features"].metadata["names"])


def broadcast_models(df: DataFrame, models: Sequence[TreeModel]) -> Broadcast:
    """Validate the models, compile them for the ``features`` of ``df``, and broadcast them."""
    check_size(sum(len(tree) for model in models for tree in model.trees))
    feature_indices = {name: idx for idx, name in enumerate(feature_names(df))}
    forests = [
        [compile_tree(tree, feature_indices) for tree in model.trees]
        for model in models
    ]
    return df.sparkSession.sparkContext.broadcast(forests)
