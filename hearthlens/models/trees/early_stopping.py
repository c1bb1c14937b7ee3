"""Early stopping for boosting, based on cross-validated AUC."""

import hashlib
from collections.abc import Sequence
from itertools import compress

from hearthlens.models.trees.bins import BinnedData
from hearthlens.models.trees.boosting import Boosting, BoostingMethod, BoostingSetting
from hearthlens.models.validation import best_candidate
from hearthlens.workspace import collect_bounded, path_exists, create_small_df

Curve = list[float | None]

MAX_LOGGED_TRIALS = 10_000

_TRIAL_LOG_SCHEMA = (
    "learning_rate double, max_depth int, min_child_weight double, subsample double, gamma double, "
    "curve array<double>, conditions string"
)


def find_stopping_round(curve: Curve, patience: int) -> int | None:
    """Return the first one-based round that ends ``patience`` rounds without a strict improvement, or None."""
    stop_rounds = (
        end
        for end in range(1, len(curve) + 1)
        if end - 1 - best_candidate(curve[:end]) >= patience
    )
    return next(stop_rounds, None)


def validation_curves(
    data: BinnedData,
    settings: Sequence[BoostingSetting],
    folds: Sequence[int],
    max_rounds: int,
    patience: int,
    seed: int,
    method: BoostingMethod,
) -> list[Curve]:
    """Return each setting's mean held-out AUC after every boosting round, up to its stopping round.

    All settings are trained in one run, and each is dropped after the batch of rounds in which it stops. AUCs are
    computed from the running margins of the held-out rows, so no tree is applied twice.
    """
    curves = [[] for _ in settings]
    active_curves = list(curves)

    def update_curves(aucs: Curve) -> list[bool]:
        for index, curve in enumerate(active_curves):
            curve.extend(aucs[index :: len(active_curves)])
        should_continue = [
            find_stopping_round(curve, patience) is None for curve in active_curves
        ]
        active_curves[:] = compress(active_curves, should_continue)
        return should_continue

    Boosting(data, settings, folds, seed, method).grow_validated(
        max_rounds, update_curves
    )
    return [curve[: find_stopping_round(curve, patience)] for curve in curves]


def cached_validation_curves(
    log_path: str,
    data: BinnedData,
    settings: Sequence[BoostingSetting],
    folds: Sequence[int],
    max_rounds: int,
    patience: int,
    seed: int,
    method: BoostingMethod,
) -> list[Curve]:
    """Return ``validation_curves``, computing and appending only settings missing from the trial log at ``log_path``.

    A logged trial is reused only if its data and options match exactly. Other trials stay in the log and are ignored.
    """
    spark = data.rows.sparkSession
    options = (list(folds), max_rounds, patience, seed, method)
    fingerprint = data.labelled.selectExpr(
        "count(*)", "bit_xor(xxhash64(key, label, fold, codes))"
    ).first()
    cache_key = hashlib.sha256(repr((*fingerprint, *options)).encode()).hexdigest()
    cache: dict[BoostingSetting, Curve] = {}
    if path_exists(spark, log_path):
        log_df = (
            spark.read.schema(_TRIAL_LOG_SCHEMA)
            .parquet(log_path)
            .where(f"conditions = '{cache_key}'")
        )
        cache = {
            BoostingSetting(*row[:-2]): row.curve
            for row in collect_bounded(log_df, MAX_LOGGED_TRIALS, "trials")
        }
    if missing := [
        setting for setting in dict.fromkeys(settings) if setting not in cache
    ]:
        cache.update(zip(missing, validation_curves(data, missing, *options)))
        trials = [(*setting, cache[setting], cache_key) for setting in missing]
        create_small_df(spark, trials, _TRIAL_LOG_SCHEMA).coalesce(1).write.parquet(
            log_path, mode="append"
        )
    return [cache[setting] for setting in settings]
