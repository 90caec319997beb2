"""Document scoring by co-training (Blum and Mitchell, 1998) on content and page metadata."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from macrolake.llm.batches import Batches, map_batches
from macrolake.llm.logistic import FeatureSets, Linear, SetClassifier, sigmoid
from macrolake.llm.quality_views import VIEWS, document_views
from macrolake.llm.workspace import Workspace, materialize_result
from macrolake.sources.readers import create_literal_df

# A document's feature views and its label.
Example = tuple[Row, bool]

_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CoTrainingSettings:
    """Settings for co-training on a deterministic sample of up to `max_labelled` labelled documents.

    In each of `rounds` iterations, each view scores all unlabelled documents and adds up to
    `pseudo_labels` of them to the other view's training set. Pseudo-labels are stratified by class
    and require a predicted probability of at least `confidence`.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    max_features: int = 512
    rounds: int = 2
    pseudo_labels: int = 500
    confidence: float = 0.97


class CoTrainer:
    """Maintains a training set and fits a classifier per view for a single target.

    Every fourth labelled document is held out to calibrate the views and fit their blend weights.
    """

    def __init__(self, examples: list[Example], max_features: int):
        self.positive_share = (sum(label for _, label in examples) + 1) / (
            len(examples) + 2
        )
        self.size = len(examples)
        self.taught: set[int] = set()
        self._max_features = max_features
        self._held_out = examples[3::4]
        self._training = {
            v: [e for i, e in enumerate(examples) if i % 4 != 3] for v in VIEWS
        }

    def teach(self, source_view: str, example: Example) -> None:
        """Add an example pseudo-labelled by `source_view` to the other view's training set."""
        (other_view,) = set(VIEWS) - {source_view}
        self._training[other_view].append(example)
        self.taught.add(example[0]["doc_id"])

    def fit(self) -> tuple[dict[str, SetClassifier], Linear]:
        """Fit a calibrated classifier per view and a model that blends their log-odds."""
        classifiers, view_logits = {}, []
        for view in VIEWS:
            val_features, val_labels = held_out = _features_and_labels(
                view, self._held_out
            )
            training = _features_and_labels(view, self._training[view])
            classifiers[view] = SetClassifier.fit(
                training, held_out, self._max_features
            )
            view_logits.append(classifiers[view].log_odds(val_features))
        # Independent views would add their log-likelihood ratios to the prior log-odds;
        # fitting on held-out rows adjusts those unit weights.
        prior = np.log(self.positive_share / (1 - self.positive_share))
        inputs = np.column_stack(
            [*(x - prior for x in view_logits), np.full(len(val_labels), prior)]
        )
        blend = Linear.fit(inputs, val_labels, ridge=2, centre=1)
        weights = blend.weights[:-1]
        prior_weight = blend.weights[-1]
        return classifiers, Linear(
            weights, blend.bias + prior * (prior_weight - weights.sum())
        )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return each row's `doc_id` and its positive-class probability for each target.

    `labels` has `doc_id` and a 0/1 column per target. The result has the blended TARGET_score and
    the per-view TARGET_content_score and TARGET_metadata_score. Null or conflicting labels are
    ignored, and labelled examples are deduplicated by content. With no labels, every score is 0.5.
    Null text is treated as empty, and null metadata is skipped. Duplicate input rows each receive
    their document's result.
    """
    with Workspace(docs.sparkSession) as workspace:
        views = workspace.keep(document_views(docs, settings.metadata))
        labelled = workspace.keep(
            _consensus_labels(labels, targets).join(views, "doc_id", "left_semi")
        )
        sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").take(
            settings.max_labelled
        )
        views_by_id = _collect_views(
            views, (label_row["doc_id"] for label_row in sample)
        )

        trainers = {}
        for target in targets:
            pairs = (
                (views_by_id[label_row["doc_id"]], label_row[target])
                for label_row in sample
            )
            distinct = {
                row["content"]: (row, label)
                for row, label in pairs
                if label is not None
            }
            trainers[target] = CoTrainer(list(distinct.values()), settings.max_features)

        for _ in range(settings.rounds):
            unlabelled = workspace.keep(
                _scores(views, trainers).join(labelled, "doc_id", "left_anti")
            )
            pseudo_labels = _select_pseudo_labels(unlabelled, trainers, settings)
            views_by_id = _collect_views(
                views, (row["doc_id"] for row in pseudo_labels)
            )
            for doc_id, target, view, label in sorted(set(pseudo_labels)):
                trainers[target].teach(view, (views_by_id[doc_id], label))
        return materialize_result(_scores(views, trainers))


def _features_and_labels(
    view: str, examples: list[Example]
) -> tuple[FeatureSets, np.ndarray]:
    labels = np.array([label for _, label in examples], bool)
    return FeatureSets([row[view] for row, _ in examples]), labels


def _consensus_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row of boolean labels per labelled document, discarding conflicting labels."""
    values = {target: F.col(target).cast("boolean") for target in targets}
    consensus = [
        F.when(F.min(v) == F.max(v), F.min(v)).alias(name) for name, v in values.items()
    ]
    return labels.groupBy("doc_id").agg(*consensus).dropna("all", subset=list(targets))


def _id_table(df: DataFrame, doc_ids: Iterable[int]) -> DataFrame:
    """Build a broadcast DataFrame of ids. Its size is bounded by the co-training settings."""
    rows = [(doc_id,) for doc_id in doc_ids]
    return F.broadcast(create_literal_df(df.sparkSession, rows, "doc_id long"))


def _collect_views(views: DataFrame, doc_ids: Iterable[int]) -> dict[int, Row]:
    subset = views.join(
        _id_table(views, doc_ids), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return {row["doc_id"]: row for row in subset.collect()}


def _scores(views: DataFrame, trainers: Mapping[str, CoTrainer]) -> DataFrame:
    models = [trainer.fit() for trainer in trainers.values()]

    def score_batches(batches: Batches):
        for batch in batches:
            for start in range(0, len(batch), _SCORING_BATCH_SIZE):
                minibatch = batch.slice(start, _SCORING_BATCH_SIZE)
                features = {
                    view: FeatureSets(minibatch[view].to_pylist()) for view in VIEWS
                }
                columns = []
                for classifiers, blend in models:
                    view_logits = [
                        classifiers[view].log_odds(features[view]) for view in VIEWS
                    ]
                    columns += [
                        blend.log_odds(np.column_stack(view_logits)),
                        *view_logits,
                    ]
                yield minibatch["doc_id"], *(
                    sigmoid(column).round(9) for column in columns
                )

    suffixes = ["score", *(f"{view}_score" for view in VIEWS)]
    fields = [
        f"`{target}_{suffix}` double" for target in trainers for suffix in suffixes
    ]
    return map_batches(views, score_batches, ", ".join(["doc_id long", *fields]))


def _select_pseudo_labels(
    unlabelled: DataFrame,
    trainers: Mapping[str, CoTrainer],
    settings: CoTrainingSettings,
) -> list[Row]:
    """Select the most confident new pseudo-labels per view and class.

    Each view's quota is capped at the number of ground-truth labels.
    """
    selections = []
    for target, trainer in trainers.items():
        candidates = unlabelled.join(
            _id_table(unlabelled, trainer.taught), "doc_id", "left_anti"
        )
        quota = min(settings.pseudo_labels, trainer.size)
        for view, label in product(VIEWS, (True, False)):
            score = F.col(f"{target}_{view}_score")
            confidence = score if label else 1 - score
            class_prior = (
                trainer.positive_share if label else 1 - trainer.positive_share
            )
            selections.append(
                candidates.filter(confidence >= settings.confidence)
                .orderBy(confidence.desc(), F.xxhash64("doc_id"))
                .limit(round(class_prior * quota))
                .select("doc_id", F.lit(target), F.lit(view), F.lit(label))
            )
    return reduce(DataFrame.union, selections).collect()
