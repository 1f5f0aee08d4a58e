"""Latest-model and point-in-time scoring strategies for the fraud stream."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from riskweir.functions.features import feature_vector, placeholder_feature_vector
from riskweir.models.forests import RiskModel
from riskweir.models.registry import ModelRegistry, UnusableModelError, ModelVersion
from riskweir.operators.frames import union_all
from riskweir.operators.scoring import model_score, score_events, with_table_score
from riskweir.streaming.history import LiveFeatures

logger = logging.getLogger(__name__)


@contextmanager
def _tolerate_registry_outage(registry: ModelRegistry) -> Iterator[None]:
    """Log and suppress load errors to keep the stream running, unless the model can never be served."""
    try:
        yield
    except UnusableModelError:
        raise
    except Exception as error:
        logger.warning("could not load %s, scoring as before: %s", registry.name, error)


@contextmanager
def _with_features(
    events: DataFrame, commit_id: str, history: LiveFeatures | None
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield the events and their feature vector, using placeholders if `history` is None."""
    if history is None:
        yield events, placeholder_feature_vector()
    else:
        with history(events, commit_id) as enriched:
            yield enriched, feature_vector()


class LatestModelScorer:
    """Scores events with the latest model version, using live `history` or placeholder features.

    While the registry is empty or unavailable, scoring falls back to the amount rule and every
    batch retries the load. The first version that loads successfully is kept.
    """

    def __init__(self, registry: ModelRegistry, history: LiveFeatures | None = None):
        self._registry = registry
        self._history = history
        self._model: RiskModel | None = None
        self._load()

    @contextmanager
    def __call__(self, events: DataFrame, commit_id: str) -> Iterator[DataFrame]:
        if self._model is None:
            self._load()
        with _with_features(events, commit_id, self._history) as (events, features):
            yield score_events(events, self._model, features)

    def _load(self) -> None:
        name = self._registry.name
        with _tolerate_registry_outage(self._registry):
            if (latest := self._registry.newest()) is None:
                raise LookupError(
                    f"no version is registered in {self._registry.folder}"
                )
            [self._model] = self._registry.load([latest])
            logger.info(
                "loaded %s version %d from run %s", name, latest.number, latest.run_id
            )


class PointInTimeModelScorer:
    """Scores each message with the highest model version registered as of its arrival time.

    The registry is polled on every batch, so new versions are picked up without a restart. Only
    the current batch's models stay loaded. While the registry is unavailable, scoring continues
    with those models, or falls back to the amount rule if none are loaded.
    """

    def __init__(self, registry: ModelRegistry, history: LiveFeatures | None = None):
        self._registry = registry
        self._history = history
        self._models: dict[ModelVersion, RiskModel] = {}

    @contextmanager
    def __call__(self, events: DataFrame, commit_id: str) -> Iterator[DataFrame]:
        arrived_us = unix_micros("arrived_at")
        first_us, last_us = events.agg(F.min(arrived_us), F.max(arrived_us)).first()
        if first_us is not None:
            self._refresh(first_us, last_us)
        with _with_features(events, commit_id, self._history) as (events, features):
            yield self._scored(events, features)

    def _scored(self, events: DataFrame, features: Column) -> DataFrame:
        scored_dfs = []
        for version in sorted(self._models, reverse=True):
            is_active = unix_micros("arrived_at") >= version.created_us
            score = model_score(self._models[version], features).alias("score")
            version_number = lit(version.number).alias("version")
            scored_dfs.append(
                events.filter(is_active).select("*", score, version_number)
            )
            events = events.filter(~is_active)
        fallback_df = events.withColumns(
            {"score": model_score(None, features), "version": lit(None)}
        )
        return with_table_score(
            union_all([*scored_dfs, fallback_df]), col("score"), col("version")
        )

    def _refresh(self, first_us: int, last_us: int) -> None:
        with _tolerate_registry_outage(self._registry):
            versions = _get_active_versions(self._registry.history(), first_us, last_us)
            new_versions = [
                version for version in versions if version not in self._models
            ]
            self._models.update(zip(new_versions, self._registry.load(new_versions)))
            for unused_version in self._models.keys() - set(versions):
                self._models.pop(unused_version).release()


def _get_active_versions(
    versions_desc: list[ModelVersion], first_us: int, last_us: int
) -> list[ModelVersion]:
    """Return each version that was the highest registered at some point in the time range."""
    active_versions = []
    for version in versions_desc:
        if first_us <= last_us and version.created_us <= last_us:
            active_versions.append(version)
            last_us = version.created_us - 1
    return active_versions
