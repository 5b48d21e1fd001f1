"""Feature specifications that define a model's key, label and feature columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructType

from propensa.plans.features import FEATURES
from propensa.plans.rules import ACCOUNT_KEYS, LABEL_COLUMN


@dataclass(frozen=True)
class FeatureSpec:
    """A model's key columns, binary label, and feature columns grouped by role.

    ``binned`` maps a column to its ascending bin edges. Any role may be empty.
    """

    keys: Sequence[str]
    label: str
    categorical: Sequence[str] = ()
    binned: Mapping[str, Sequence[float]] = field(default_factory=dict)
    numeric: Sequence[str] = ()

    @classmethod
    def infer(cls, schema: StructType, keys: Sequence[str], label: str) -> FeatureSpec:
        """Infer features from non-key, non-label columns: categorical if string, else numeric."""
        dtypes = {column.name.lower(): column.dataType for column in schema}
        features = [name for name in dtypes if name not in (*keys, label)]
        categorical = [
            name for name in features if isinstance(dtypes[name], StringType)
        ]
        return cls(
            keys,
            label,
            categorical,
            numeric=[name for name in features if name not in categorical],
        )

    def roles(self) -> dict[str, str]:
        """Return a mapping from column name to role."""
        columns_by_role = {
            "key": self.keys,
            "label": [self.label],
            "numeric": self.numeric,
            "binned": self.binned,
            "categorical": self.categorical,
        }
        return {
            column: role
            for role, columns in columns_by_role.items()
            for column in columns
        }


# The account extracts. Counts are binned at these edges; a missing recency means "never".
ACCOUNT_EXTRACT_SPEC = FeatureSpec(
    keys=ACCOUNT_KEYS,
    label=LABEL_COLUMN,
    categorical=("segment", "device_family"),
    binned={"freq_acc_upg_acc_2yrs": (0, 1, 2), "tot_accsry_purchse": (0, 1, 2, 3)},
    numeric=("recency_acc_dig", "recency_dig_2yr", "acc_recency_mf"),
)

# The training sets and feature tables that this library builds from the raw tables.
MONTHLY_FEATURES_SPEC = FeatureSpec(
    keys=ACCOUNT_KEYS, label=LABEL_COLUMN, numeric=FEATURES
)

# Online store visits.
VISITS_SPEC = FeatureSpec(
    keys=("visit_id",),
    label="flag",
    categorical=(
        "visit_device_type",
        "traffic_source",
        "browser_family",
        "area_cd",
        "landing_page",
    ),
    numeric=("item_price_amt",),
)
