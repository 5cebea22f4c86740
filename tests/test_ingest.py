"""Ingest tables against reference SQL over the landed tables."""

import pytest

from leadloom.plans import ingest
from tests.oracle import assert_same_rows

CASES = [
    (ingest.clean_reactions, ingest.CLEAN_REACTIONS_SQL),
    (ingest.attributed_reactions, ingest.ATTRIBUTED_REACTIONS_SQL),
    (ingest.companies_table, ingest.COMPANIES_TABLE_SQL),
    (ingest.contacts_table, ingest.CONTACTS_TABLE_SQL),
    (ingest.posts_table, ingest.POSTS_TABLE_SQL),
    (ingest.new_contacts_delta, ingest.NEW_CONTACTS_SQL),
    (ingest.new_companies_delta, ingest.NEW_COMPANIES_SQL),
    (ingest.new_posts_delta, ingest.NEW_POSTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ingest_tables_match_reference_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, query)
