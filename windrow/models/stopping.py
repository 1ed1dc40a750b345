"""Early stopping for training runs."""

import math
from dataclasses import dataclass

from windrow.settings import EARLY_STOPPING_PATIENCE


@dataclass
class EarlyStopping:
    """Stops training after ``patience`` consecutive epochs without improvement.

    An epoch counts as an improvement if it reduces the best loss by more than ``min_delta``.
    """

    min_delta: float
    patience: int = EARLY_STOPPING_PATIENCE
    best_epoch: int | None = None
    best_loss: float | None = None
    waited: int = 0

    @property
    def stopped(self) -> bool:
        return self.waited >= self.patience

    def record(self, epoch: int, loss: float) -> None:
        """Record the next epoch's loss, which may be NaN. Does nothing once stopped."""
        if self.stopped:
            return
        best_loss = math.inf if self.best_loss is None else self.best_loss
        if best_loss - loss > self.min_delta:
            self.best_epoch, self.best_loss, self.waited = epoch, loss, 0
        else:
            self.waited += 1
