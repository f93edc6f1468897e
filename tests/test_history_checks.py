"""History jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from colscope.plans import history_checks as H
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (H.latest_profile_job, H.LATEST_PROFILE_SQL),
    (H.baseline_profile_job, H.BASELINE_PROFILE_SQL),
    (H.history_dedupe, H.HISTORY_DEDUPE_SQL),
    (H.null_drift, H.NULL_DRIFT_SQL),
    (H.row_count_drift, H.ROW_COUNT_DRIFT_SQL),
    (H.empty_string_scan, H.EMPTY_STRING_SCAN_SQL),
    (H.schema_drift, H.SCHEMA_DRIFT_SQL),
    (H.profile_freshness, H.PROFILE_FRESHNESS_SQL),
    (H.stale_tables, H.STALE_TABLES_SQL),
    (H.range_drift, H.RANGE_DRIFT_SQL),
    (H.all_null_columns, H.ALL_NULL_COLUMNS_SQL),
    (H.check_all_history, H.CHECK_ALL_HISTORY_SQL),
    (H.history_drift_replay, H.HISTORY_DRIFT_REPLAY_SQL),
    (H.per_table_baseline_drift, H.PER_TABLE_BASELINE_DRIFT_SQL),
    (H.schema_change_log, H.SCHEMA_CHANGE_LOG_SQL),
    (H.null_rate_anomalies, H.NULL_RATE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)
