"""Column expressions for display names and model URIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from groveworks.functions.numbers import as_column

# URI of a run's model artifact.
RUN_URI_FORMAT = "runs:/%s/model"


def run_uri(run_id: Column | str) -> Column:
    """Build the URI that `Registry.load_uri` resolves to the run's model."""
    return F.format_string(RUN_URI_FORMAT, run_id)


def setting_name(n_estimators: Column | str, max_depth: Column | str) -> Column:
    """Format hyperparameters as a run name like `n200_d10`, or `n100_dNone` for unlimited depth."""
    depth_text = F.coalesce(as_column(max_depth).cast("string"), F.lit("None"))
    return F.format_string("n%d_d%s", n_estimators, depth_text)


def class_name(class_id: Column | str, names: Sequence[str]) -> Column:
    """Map a zero-based class index to its name. Return null for null or unknown indices."""
    return F.get(F.lit(list(names)), as_column(class_id))
