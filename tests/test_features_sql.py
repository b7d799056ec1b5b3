"""Training-set stages against their DuckDB reference SQL."""

import pytest

from tillroll.operators import features as FE
from tillroll.plans import training_set as T

from conftest import duck
from helpers import assert_same_rows

CASES = [
    ("sample_pivot", T.sample_pivot, FE.SAMPLE_PIVOT_SQL, ["customer_id"]),
    ("prepare_transactions", T.prepare_transactions, FE.PREPARE_TRANSACTIONS_SQL, None),
    ("pivot_windows", T.pivot_windows, FE.PIVOT_WINDOWS_SQL, None),
    ("feature_vocabulary", T.feature_vocabulary, FE.FEATURE_VOCABULARY_SQL, ["feature", "level"]),
    ("target_features", T.target_features, FE.TARGET_FEATURES_SQL, ["article_id", "feature"]),
    ("history_profile", T.history_profile, FE.HISTORY_PROFILE_SQL, ["customer_id", "name"]),
    ("recent_profile", T.recent_profile, FE.RECENT_PROFILE_SQL, ["customer_id", "name"]),
    ("positive_labels", T.positive_labels, FE.POSITIVE_LABELS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, keys):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql, keys, rel=1e-9)
