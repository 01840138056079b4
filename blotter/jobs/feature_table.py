"""Build and persist the table of scaled feature vectors from incident records."""

from pyspark.sql import DataFrame

from blotter.functions.fields import FIELDS
from blotter.operators.cleaning import clean_records
from blotter.operators.features import fit_feature_state
from blotter.sources.feature_store import FeatureStore
from blotter.workspace import materialize


def write_feature_table(
    records_df: DataFrame, output_path: str, keys: tuple[str, ...] = ("record_no",)
) -> FeatureStore:
    """Fit on valid records, then overwrite the feature table (`keys`, `features`, `part_1_2`) and its fitted state."""
    # Fitting and encoding each scan the data, and materializing it is cheaper than parsing it twice.
    cleaned_df = materialize(
        clean_records(records_df).select(*keys, *FIELDS, "part_1_2")
    )
    state = fit_feature_state(cleaned_df)
    store = FeatureStore(records_df.sparkSession, output_path)
    store.write_table(state.encode(cleaned_df).select(*keys, "features", "part_1_2"))
    store.save_state(state)
    return store
