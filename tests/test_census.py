"""Census anonymity and re-identification jobs against their SQL statements."""

from __future__ import annotations

import pytest

from privspark.plans import census
from tests.frames import assert_same, sql_frame

CASES = [
    (census.census_k_profile, census.CENSUS_K_PROFILE_SQL),
    (census.census_homogeneity_check, census.CENSUS_HOMOGENEITY_CHECK_SQL),
    (census.census_max_l, census.CENSUS_MAX_L_SQL),
    (census.census_generalization_grid, census.CENSUS_GENERALIZATION_GRID_SQL),
    (census.census_dob_diversity, census.CENSUS_DOB_DIVERSITY_SQL),
    (census.ordered_head, census.ORDERED_HEAD_SQL),
    (census.duplicate_rows, census.DUPLICATE_ROWS_SQL),
    (census.equivalence_classes, census.EQUIVALENCE_CLASSES_SQL),
    (census.suppression_cost, census.SUPPRESSION_COST_SQL),
    (census.table_stats, census.TABLE_STATS_SQL),
    (census.lookup_record, census.LOOKUP_RECORD_SQL),
    (census.linkage_audit, census.LINKAGE_AUDIT_SQL),
    (census.linkage_risk_by_generalization, census.LINKAGE_RISK_BY_GENERALIZATION_SQL),
    (census.group_count, census.GROUP_COUNT_SQL),
    (census.group_mean, census.GROUP_MEAN_SQL),
    (census.differencing_audit, census.DIFFERENCING_AUDIT_SQL),
    (census.census_generalized_release, census.CENSUS_GENERALIZED_RELEASE_SQL),
    (census.census_k_anonymous_release, census.CENSUS_K_ANONYMOUS_RELEASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql_frame(root, sql))
