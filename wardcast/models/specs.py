"""Model specifications: the target, features and hyperparameters of each model."""

from dataclasses import dataclass, replace

from wardcast.models.boosting import BoostingParams
from wardcast.models.features import (
    CLINIC_FLAG,
    SEGMENT_HISTORY,
    SEGMENT_SHARED_FEATURES,
    VOLUME_FEATURES,
)
from wardcast.settings import PART_TIME_SEGMENTS, VOLUME_MODEL


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a global model shared by all sites.

    Sites differ in size by orders of magnitude, so values are normalized by a level.
    ``relative_features`` are divided by it, and the target is divided by it or, with ``log_target``, offset
    by its logarithm. The level is the first non-null value in ``level_features``. With ``site_levels``, the
    site's mean training target takes precedence, for series too volatile to scale by a short rolling mean.
    """

    name: str
    description: str
    target: str
    features: tuple[str, ...]
    learner: BoostingParams
    level_features: tuple[str, ...]
    relative_features: tuple[str, ...]
    site_levels: bool = False
    log_target: bool = False
    active_days_only: bool = False

    def with_round_budget(self, max_rounds: int | None) -> "ModelSpec":
        """Return a copy with ``max_rounds`` overridden, or this spec if ``max_rounds`` is None."""
        return (
            self
            if max_rounds is None
            else replace(self, learner=replace(self.learner, max_rounds=max_rounds))
        )


# Boosting hyperparameters for the arrivals model, the stable revenue segments and the noisy revenue segments.
VOLUME_BOOSTING_PARAMS = BoostingParams(
    learning_rate=0.05,
    max_depth=5,
    min_leaf_rows=10,
    feature_fraction=0.8,
    row_fraction=0.8,
    max_rounds=2000,
    patience=50,
)
REVENUE_BOOSTING_PARAMS = BoostingParams(
    learning_rate=0.05,
    max_depth=5,
    min_leaf_rows=10,
    feature_fraction=0.85,
    row_fraction=0.85,
    max_rounds=3000,
    patience=100,
)
REGULARIZED_REVENUE_BOOSTING_PARAMS = BoostingParams(
    learning_rate=0.03,
    max_depth=4,
    min_leaf_rows=25,
    feature_fraction=0.7,
    row_fraction=0.8,
    max_rounds=3000,
    patience=100,
)

VOLUME_SPEC = ModelSpec(
    name=VOLUME_MODEL,
    description="Daily emergency arrivals, without the removed clinic",
    target="chegadas",
    features=VOLUME_FEATURES,
    learner=VOLUME_BOOSTING_PARAMS,
    level_features=("media_movel_28d", "media_movel_7d", "lag_1d"),
    relative_features=(
        "lag_1d",
        "lag_2d",
        "lag_7d",
        "lag_14d",
        "media_movel_7d",
        "std_movel_7d",
    ),
)
VOLUME_V1_SPEC = replace(
    VOLUME_SPEC,
    description="Daily emergency arrivals of all clinics",
    features=tuple(name for name in VOLUME_FEATURES if name != CLINIC_FLAG),
)


def _build_segment_spec(
    segment: str, params: BoostingParams, log_target: bool
) -> ModelSpec:
    total_revenue_features = tuple(
        name for name in SEGMENT_HISTORY[segment] if name.startswith("vl_total")
    )
    return ModelSpec(
        name=f"fat_{segment}",
        description=f"Daily revenue of the {segment} segment",
        target="vl_total",
        features=(*SEGMENT_SHARED_FEATURES, *SEGMENT_HISTORY[segment]),
        learner=params,
        level_features=("vl_total_mm_7d", total_revenue_features[0]),
        relative_features=total_revenue_features,
        site_levels=True,
        log_target=log_target,
        active_days_only=segment in PART_TIME_SEGMENTS,
    )


REVENUE_SPECS = {
    "internado": _build_segment_spec(
        "internado", REGULARIZED_REVENUE_BOOSTING_PARAMS, log_target=True
    ),
    "ps": _build_segment_spec("ps", REVENUE_BOOSTING_PARAMS, log_target=True),
    "ambulatorial": _build_segment_spec(
        "ambulatorial", REGULARIZED_REVENUE_BOOSTING_PARAMS, log_target=True
    ),
    "externo": _build_segment_spec(
        "externo", REVENUE_BOOSTING_PARAMS, log_target=False
    ),
}
