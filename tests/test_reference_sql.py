"""Every query that has reference SQL returns exactly the SQL's rows over the sf0.01 tables."""

import pytest

from meterflow.plans import jobs, streams
from meterflow.plans import queries as query
from tests.oracle import compare, reference_sql

QUERIES = {}
for module in (query, jobs, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            QUERIES.setdefault(name, fn)
# Jobs whose query function carries a suffix to keep it apart from the job itself.
for job in ("owner_dashboard_job", "tenant_import_job", "plan_activation_job", "user_onboarding_job",
            "settings_change_job", "tenant_statement_job", "draft_missing_bills_job", "unify_property_names_job"):
    QUERIES[job] = getattr(jobs, f"{job}_query")

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    problems = compare(QUERIES[name](spark, sf001), sf001, SQL[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same over a small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = str(data_root / "odd")
    problems = compare(QUERIES[name](spark, odd), odd, SQL[name])
    assert not problems, "\n".join(problems)
