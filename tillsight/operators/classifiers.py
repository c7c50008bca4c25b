"""Tune and fit the MLlib classifiers for segment labels, churn and clusters."""

import itertools
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from statistics import mean
from threading import Semaphore
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.splits import NUM_FOLDS, fold
from tillsight.operators.evaluation import is_correct
from tillsight.operators.features import RFM
from tillsight.operators.training_data import create_fit_semaphore
from tillsight.runtime import map_concurrently, materialize
from tillsight.sources.grid_json import Grids

# Trees split only at quantiles. MLlib's default of 32 bins is too coarse to find the decision
# boundary of a minority class such as the big spenders.
MAX_BINS = 128
NUM_TREES = 20

CLASSIFIERS = {
    "RandomForest": lambda seed: RandomForestClassifier(seed=seed, maxBins=MAX_BINS),
    "LogisticRegression": lambda seed: LogisticRegression(family="multinomial"),
    "DecisionTree": lambda seed: DecisionTreeClassifier(seed=seed, maxBins=MAX_BINS),
}
TREE_CLASSIFIERS = ("RandomForest", "DecisionTree")
# Parameter grids use MLlib parameter names in snake case, or one of these aliases.
PARAMETER_ALIASES = {"min_rows": "minInstancesPerNode"}


class Candidate(NamedTuple):
    """A classifier type and one combination of hyperparameter values."""

    model_name: str
    params: tuple[tuple[str, float], ...]

    @property
    def setting(self) -> str:
        """The hyperparameters as a string, such as ``max_depth=5,num_trees=10``."""
        return ",".join(f"{name}={value}" for name, value in self.params)

    def estimator(self, seed: int) -> Estimator:
        """Build the configured classifier, raising ``ValueError`` for an unknown parameter."""
        classifier = CLASSIFIERS[self.model_name](seed)
        for name, value in self.params:
            camel_case = re.sub(r"_(\w)", lambda match: match[1].upper(), name)
            mllib_name = PARAMETER_ALIASES.get(name, camel_case)
            if not classifier.hasParam(mllib_name):
                raise ValueError(f"{self.model_name} has no parameter {name}.")
            classifier.set(classifier.getParam(mllib_name), value)
        return classifier


class Trial(NamedTuple):
    """A candidate's cross-validation results: ``(row count, correct predictions)`` per fold."""

    candidate: Candidate
    folds: Sequence[tuple[int, int]]

    @property
    def mean_accuracy(self) -> float | None:
        """Mean accuracy over non-empty folds, using exact arithmetic so that equal results tie."""
        accuracies = [
            Fraction(num_correct, num_rows)
            for num_rows, num_correct in self.folds
            if num_rows
        ]
        return float(mean(accuracies)) if accuracies else None


class TrainingData(NamedTuple):
    """Preprocessed MLlib training data, with its feature scaling and label decoding stages."""

    rows: DataFrame
    scaling: Sequence[Transformer]
    naming: IndexToString

    def fit(self, candidate: Candidate, seed: int) -> PipelineModel:
        """Fit a self-contained, persistable pipeline from raw features to ``predicted_label``."""
        return PipelineModel(
            [*self.scaling, candidate.estimator(seed).fit(self.rows), self.naming]
        )


class Fold(NamedTuple):
    """A cross-validation fold: the validation set, its row count and the training set (``rest``).

    ``rest`` is None if either set is empty. All folds share the ``slots`` semaphore, which limits
    the number of concurrent fits.
    """

    validation: DataFrame
    size: int
    rest: TrainingData | None
    slots: Semaphore

    def fit(self, candidate: Candidate, seed: int) -> PipelineModel:
        """Acquire the semaphore and fit the candidate on this fold's training set."""
        with self.slots:
            return self.rest.fit(candidate, seed)


def list_candidates(
    grids: Grids, model_names: Iterable[str] = CLASSIFIERS
) -> list[Candidate]:
    """Expand the parameter grids in ascending order. Models without a grid use MLlib's defaults."""
    if unknown := grids.keys() - CLASSIFIERS.keys():
        raise ValueError(f"Unknown classifiers: {', '.join(sorted(unknown))}.")
    candidates = []
    for model_name in model_names:
        grid = grids.get(model_name, {})
        if not all(grid.values()):
            raise ValueError(
                f"The grid of {model_name} has a parameter without values."
            )
        for values in itertools.product(*map(sorted, grid.values())):
            param_values = (
                int(value) if value == int(value) else value for value in values
            )
            candidates.append(Candidate(model_name, tuple(zip(grid, param_values))))
    return candidates


def prepare_training_data(train_df: DataFrame) -> TrainingData:
    """Index the labels and scale the features once, for reuse across fits."""
    preprocessor = Pipeline(
        stages=[
            StringIndexer(inputCol="segment_label", outputCol="label"),
            VectorAssembler(inputCols=list(RFM), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
        ]
    ).fit(train_df)
    indexer, *scaling_stages = preprocessor.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )
    prepared_df = materialize(
        preprocessor.transform(train_df).select("features", "label")
    )
    return TrainingData(prepared_df, scaling_stages, label_decoder)


def prepare_folds(train_df: DataFrame) -> list[Fold]:
    """Build the cross-validation folds, fitting each scaler without that fold's validation rows."""
    semaphore = create_fit_semaphore(train_df)

    def build_fold(fold_index: int) -> Fold:
        in_fold = fold("customer_id") == fold_index
        validation_df = train_df.filter(in_fold)
        fold_train_df = train_df.filter(~in_fold)
        size = validation_df.count()
        return Fold(
            validation_df,
            size,
            (
                None
                if size == 0 or fold_train_df.isEmpty()
                else prepare_training_data(fold_train_df)
            ),
            semaphore,
        )

    return map_concurrently(train_df.sparkSession, build_fold, range(NUM_FOLDS))


def get_labels_and_divisors(model: PipelineModel) -> tuple[list[str], list[float]]:
    """Return the class labels and feature scaling divisors of a ``TrainingData.fit`` model."""
    _, scaler, _, label_decoder = model.stages
    return label_decoder.getLabels(), scaler.std.toArray().tolist()


def cross_validate(
    folds: Sequence[Fold], candidates: Sequence[Candidate], seed: int
) -> list[Trial]:
    """Evaluate every candidate on each fold, using a model fitted on the other folds.

    Unlike MLlib's ``CrossValidator``, this reports per-fold results, tolerates empty folds, runs
    folds concurrently and scores all candidates in a single pass over each fold.
    """
    spark = folds[0].validation.sparkSession

    def evaluate_fold(cv_fold: Fold) -> list[tuple[int, int]]:
        if cv_fold.rest is None:
            return [(cv_fold.size, 0)] * len(candidates)
        scored_df = cv_fold.validation
        models = map_concurrently(
            spark, lambda candidate: cv_fold.fit(candidate, seed), candidates
        )
        correct_cols = [f"correct_{index}" for index in range(len(models))]
        for correct_col, model in zip(correct_cols, models):
            scored_df = model.transform(scored_df).select(
                *scored_df.columns, is_correct().alias(correct_col)
            )
        return [
            (cv_fold.size, num_correct)
            for num_correct in scored_df.agg(*map(F.count_if, correct_cols)).first()
        ]

    fold_results = map_concurrently(spark, evaluate_fold, folds)
    return [
        Trial(candidate, counts)
        for candidate, *counts in zip(candidates, *fold_results)
    ]


def select_best_trials(trials: Sequence[Trial]) -> list[Trial]:
    """Return the most accurate trial per classifier type. Ties resolve to the earliest trial."""
    by_model = itertools.groupby(trials, lambda trial: trial.candidate.model_name)
    return [_select_most_accurate(group) for _, group in by_model]


def select_best_tree_trial(trials: Sequence[Trial]) -> Trial:
    """Return the most accurate decision tree or random forest trial."""
    return _select_most_accurate(
        trial for trial in trials if trial.candidate.model_name in TREE_CLASSIFIERS
    )


def _select_most_accurate(trials: Iterable[Trial]) -> Trial:
    return max(trials, key=lambda trial: trial.mean_accuracy or 0)


def fit_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_classes: int,
    max_depth: int,
    seed: int,
) -> PipelineModel:
    """Fit a random forest on zero-based labels. Some classes may be absent from the data."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    labeled_df = train_df.select(
        *feature_cols,
        F.col(label_col).cast("double").alias("label", metadata=label_metadata),
    )
    forest = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=max_depth, maxBins=MAX_BINS, seed=seed
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(labeled_df)
