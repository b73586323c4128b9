"""Data-parallel training of the embedding networks.

Each epoch processes the shards in rounds. Within a round, every shard starts from the same weights
and runs Adam over all its rows, then the results are averaged, weighted by row count (Zinkevich et
al., 2010; McMahan et al., 2017). Batch, shard and round sizes are independent of the dataset size:
more data only adds rounds. The same scan also evaluates the epoch's starting weights.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from blocktime.domain import BATCH_SIZE, NUMERIC_FEATURES, EARLY_STOPPING_PATIENCE
from blocktime.functions.categories import CATEGORICAL_FEATURES
from blocktime.models import backprop
from blocktime.models.model import Model, init_network
from blocktime.models.shards import Shard, Sums, TrainingSet

log = logging.getLogger(__name__)

# A single unit needs larger updates than a deep network, where the effects of many weights add up.
LEARNING_RATES = {"simple": 0.02, "deep": 0.005}


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for training duration, batching and learning rate.

    ``learning_rate`` is the rate for epoch 1, with a default per model kind, and is multiplied by
    ``decay`` each epoch. Set ``patience`` to None to disable early stopping. An epoch trains on
    every row, unless ``trial_steps`` limits it to that many steps of its first round.
    """

    last_epoch: int = 10
    patience: int | None = EARLY_STOPPING_PATIENCE
    batch_size: int = BATCH_SIZE
    learning_rate: float | None = None
    decay: float = 0.8
    trial_steps: int | None = None
    seed: int = 42

    def rate(self, kind: str, epoch: int) -> float:
        """Return the decayed learning rate for an epoch."""
        return (self.learning_rate or LEARNING_RATES[kind]) * self.decay ** (epoch - 1)

    def batches(self, epoch: int, shard: int, rows: int) -> list[np.ndarray]:
        """Return a shard's shuffled row indices for an epoch, split into mini-batches."""
        indices = np.random.default_rng([self.seed, epoch, shard]).permutation(rows)
        return np.split(indices, range(self.batch_size, rows, self.batch_size))[
            : self.trial_steps
        ]


# A smoke test that checks the files and the cluster setup in seconds.
DEV_SCHEDULE = TrainingSchedule(last_epoch=2, trial_steps=3)


@dataclass(frozen=True, eq=False)
class TrainingState:
    """State needed to resume after ``epoch``. ``history`` has each evaluated epoch's metrics."""

    model: Model
    epoch: int
    moments: np.ndarray
    steps: int = 0
    history: tuple[dict, ...] = ()

    @classmethod
    def starting_from(cls, model: Model, epoch: int = 0) -> "TrainingState":
        """Create the state for a model trained for ``epoch`` epochs, with a fresh optimiser."""
        if (model.categories, model.numbers) != (
            CATEGORICAL_FEATURES,
            NUMERIC_FEATURES,
        ):
            raise ValueError(
                f"a {model.kind} model does not take the inputs of the networks"
            )
        return cls(model, epoch, np.zeros((2, len(model.parameters()))))


def should_stop(val_losses: Sequence[float | None], patience: int | None) -> bool:
    """Return whether validation loss has not improved in the last ``patience`` evaluated epochs."""
    best_loss, epochs_since_best = math.inf, 0
    for loss in val_losses:
        if loss is None:
            continue
        if math.isfinite(loss) and loss < best_loss:
            best_loss, epochs_since_best = loss, 0
        else:
            epochs_since_best += 1
    return patience is not None and epochs_since_best >= patience


def train_epochs(
    data: TrainingSet,
    state: TrainingState,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> Iterator[TrainingState]:
    """Continue training from ``state``, yielding each epoch's state once it has been evaluated.

    The final state holds the last epoch's weights, which are not necessarily the best.
    """

    def is_finished(state: TrainingState) -> bool:
        losses = [entry["val_loss"] for entry in state.history]
        return state.epoch >= schedule.last_epoch or should_stop(
            losses, schedule.patience
        )

    # Untrained weights get no history entry, and a resumed state already has one.
    is_evaluated = state.epoch == 0 or any(
        entry["epoch"] == state.epoch for entry in state.history
    )
    while not (is_evaluated and is_finished(state)):
        metrics, next_state = _evaluate_and_train_epoch(
            data, state, schedule, learn=not is_finished(state)
        )
        if not is_evaluated:
            log.info("%s model: %s", state.model.kind, metrics)
            state = replace(state, history=(*state.history, metrics))
            yield state
            if is_finished(state):
                return
        state, is_evaluated = replace(next_state, history=state.history), False


def fit_network(
    data: TrainingSet, kind: str, schedule: TrainingSchedule = TrainingSchedule()
) -> TrainingState:
    """Train a ``simple`` or ``deep`` network from scratch and return its final state."""
    # The initialisation assumes scaled features, but a state always holds the model for raw ones.
    initial_model = init_network(kind, schedule.seed).for_raw_numbers(
        data.centre, data.scale
    )
    *_, final_state = train_epochs(
        data, TrainingState.starting_from(initial_model), schedule
    )
    return final_state


def _evaluate_and_train_epoch(
    data: TrainingSet, state: TrainingState, schedule: TrainingSchedule, learn: bool
) -> tuple[dict, TrainingState]:
    """Evaluate the model on all rows and, if ``learn``, train the next epoch in the same scan."""
    eval_model = state.model.for_scaled_numbers(data.centre, data.scale)
    current = replace(state, model=eval_model, epoch=state.epoch + 1, history=())
    metric_sums = {}
    for round_index in range(data.rounds):
        should_train = learn and (round_index == 0 or schedule.trial_steps is None)
        shard_fn = partial(
            _process_shard, eval_model, current if should_train else None, schedule
        )
        sums = data.sum_over_round(round_index, shard_fn)
        for name in sums.keys() & {"train_errors", "val_errors"}:
            metric_sums[name] = metric_sums.get(name, 0) + sums[name]
        if "rows" in sums:
            current = replace(
                current,
                model=eval_model.with_parameters(sums["weights"] / sums["rows"]),
                moments=(sums["moments"] / sums["rows"]).reshape(state.moments.shape),
                steps=int((sums["steps"] / sums["rows"]).item()),
            )
    metrics = {
        "epoch": state.epoch,
        "train_rows": data.train_rows,
        "val_rows": data.val_rows,
        **_compute_metrics("", metric_sums["train_errors"], data.train_rows),
        **_compute_metrics("val_", metric_sums.get("val_errors"), data.val_rows),
    }
    if not learn:
        return metrics, state
    return metrics, replace(
        current, model=current.model.for_raw_numbers(data.centre, data.scale)
    )


def _process_shard(
    measured: Model,
    start: TrainingState | None,
    schedule: TrainingSchedule,
    shard: Shard,
) -> Sums:
    """Evaluate the ``measured`` model on a shard and, if given, train from the ``start`` state.

    Only training shards are trained on. Their results are weighted by row count for averaging.
    """
    metric_sums = backprop.compute_metric_sums(measured, *shard.rows())
    sums = {"train_errors" if shard.is_train else "val_errors": metric_sums}
    if start is not None and shard.is_train:
        num_rows = len(shard.labels)
        learning_rate = schedule.rate(measured.kind, start.epoch)
        batches = map(shard.rows, schedule.batches(start.epoch, shard.number, num_rows))
        model, moments, steps = backprop.adam_steps(
            start.model, start.moments, start.steps, batches, learning_rate
        )
        update = {
            "rows": 1,
            "weights": model.parameters(),
            "moments": moments,
            "steps": steps,
        }
        sums |= {name: num_rows * value for name, value in update.items()}
    return sums


def _compute_metrics(prefix: str, metric_sums: np.ndarray | None, rows: int) -> dict:
    names = [f"{prefix}{name}" for name in ("loss", "accuracy", "rmse")]
    if metric_sums is None:
        return dict.fromkeys(names)
    loss, accuracy, mse = (metric_sums / rows).tolist()
    return dict(zip(names, (loss, accuracy, math.sqrt(mse))))
