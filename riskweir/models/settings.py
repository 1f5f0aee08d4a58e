"""Configuration for training runs."""

from dataclasses import dataclass

from riskweir.kernels.forest_levels import MAX_BINS
from riskweir.schemas import FEATURES

# The entire model is broadcast, so the total node count across a run's two forests is capped.
# The production settings produce at most 511,600 nodes, regardless of the training set size.
MAX_MODEL_NODES = 2_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for both forests. The defaults match the production model.

    The random forest splits each feature only between its `rf_max_bins` bins. Bin edges are
    quantiles of a sample of about `rf_edge_sample` rows per class; all rows are then binned.
    """

    rf_n_estimators: int = 200
    rf_max_depth: int = 10
    rf_max_bins: int = 64
    rf_edge_sample: int = 10_000
    iso_n_estimators: int = 200
    iso_sample_size: int = 256
    iso_contamination: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rf_n_estimators, self.rf_max_depth, self.iso_n_estimators) < 1:
            raise ValueError("each forest needs at least one tree and one level")
        if not 4 <= self.rf_max_bins <= MAX_BINS:
            raise ValueError(f"a feature can have from 4 to {MAX_BINS} bins")
        max_nodes = self.rf_n_estimators * (2 ** (self.rf_max_depth + 1) - 1)
        max_nodes += self.iso_n_estimators * (2 * self.iso_sample_size - 1)
        if max_nodes > MAX_MODEL_NODES:
            raise ValueError(
                f"{max_nodes} tree nodes would be more than can be broadcast"
            )

    def logged_params(self) -> dict[str, object]:
        """Return the params to record in the run log."""
        return {
            "rf_n_estimators": self.rf_n_estimators,
            "rf_max_depth": self.rf_max_depth,
            "iso_n_estimators": self.iso_n_estimators,
            "iso_contamination": self.iso_contamination,
            "n_features": len(FEATURES),
            "features": ",".join(FEATURES),
        }


PRODUCTION_SETTINGS = TrainingSettings()
