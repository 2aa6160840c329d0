"""Each query with reference SQL returns, as a multiset of rows, what DuckDB
computes from that SQL over the same tables."""

import os

import pytest

from ferrywell.plans import files as files_plan
from ferrywell.plans import journal as journal_plan
from ferrywell.plans import mail as mail_plan
from tests import oracle

MODULES = [mail_plan, files_plan, journal_plan]
CASES = [(m, name[: -len("_SQL")].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_") and name != "MAIL_TABLES_SQL"]
FOLDERS = os.environ.get("TEST_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, module, name):
    sf_dir = os.path.join(data_dir, folder)
    df = getattr(module, name)(spark, sf_dir)
    cols = df.columns
    got = oracle.spark_rows(df, cols)
    want = oracle.sql_rows(sf_dir, getattr(module, f"{name.upper()}_SQL"), cols)
    assert got == want, oracle.diff(got, want)
