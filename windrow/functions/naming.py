"""How training runs name their folders and files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layout of an experiment's folder. The templates suit both Python's % and format_string.
EPOCH_FOLDER = "training/%s/lr_%s/epoch_%02d"
EPOCH_FILE = "metricas.csv"
EPOCH_WEIGHTS = "weights.json"
CHECKPOINT_FOLDER = "checkpoints/%s/lr_%s"
CHECKPOINT_PREFIX = "model-"
CHECKPOINT_SUFFIX = ".ckpt"
BEST_CHECKPOINT = "model-%02d-%.4f.ckpt"
FALLBACK_CHECKPOINT = "model-persistence-%.4f.ckpt"
LAST_CHECKPOINT = "last.ckpt"
COMPLETED_FLAG = "completed.txt"
SKIPPED_PHASES_FILE = "training/skipped_phases.csv"
RESULT_FILE = "results/test_results_%s.csv"


def format_rate(rate: float) -> str:
    """A learning rate with one significant digit and an unpadded exponent, such as ``5e-5``."""
    digit, _, exponent = f"{rate:.0e}".partition("e")
    return f"{digit}e{int(exponent)}" if exponent else digit


def rate_label(name: str) -> Column:
    """Column form of :func:`format_rate`.

    Trainers name folders from the exact binary value, so 1.5e-4 is ``1e-4``. ``format_number``
    does the same; ``format_string`` rounds the shortest decimal form and would look in ``2e-4``.
    """
    return F.expr(f"lower(format_number({name}, '0E0'))")


def file_name(path: Column) -> Column:
    """The text after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """The text before the last slash, empty without one."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)
