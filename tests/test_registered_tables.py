"""Jobs over all registered tables take up a table that only the catalogs name."""

import os

import pytest

from tidemark.plans import replication
from tidemark.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The test tables with a made-up table ``vouchers`` of ``shop_eu``."""
    out = str(tmp_path_factory.mktemp("registered"))
    changed = ("table_catalog", "column_catalog", "row_changes")
    for name in os.listdir(sf0001):
        if name.split(".")[0] not in changed:
            os.symlink(f"{sf0001}/{name}", f"{out}/{name}")
    t = Tables(spark, sf0001)
    batch = t.batch_ledger.where("processed and source = 'shop_eu'").first()["batch_id"]
    added = {
        "table_catalog": [(99, "shop_eu", "shop", "vouchers", ["code"], "f.000001", 0, 0, 10)],
        "column_catalog": [
            ("shop_eu", "shop", "vouchers", 1, "code", "varchar", "varchar(3)", 3, None, None, False, None, False, None, "PRI"),
            ("shop_eu", "shop", "vouchers", 2, "uses", "int", "int(10)", None, 10, 0, True, None, False, None, None),
        ],
        "row_changes": [
            ("shop_eu", "shop", "vouchers", op, "f.000001", 1, pos, 0, 1, before, after, None, batch)
            for pos, op, before, after in [
                (1, "insert", None, '{"code": "c", "uses": 3}'),
                (2, "insert", None, '{"code": "a", "uses": 4}'),
                (3, "delete", '{"code": "b", "uses": 2}', None),
                (4, "delete", '{"code": "x", "uses": 2}', None),
            ]
        ],
    }
    for name in changed:
        extra = spark.createDataFrame(added[name], SCHEMAS[name])
        getattr(t, name).unionByName(extra).write.parquet(f"{out}/{name}.parquet")
    dump = [("shop_eu", "a", "1"), ("shop_eu", "b", "2"), ("shop_eu", "long", "5"), ("shop_eu", "d", "many")]
    spark.createDataFrame(dump, "source string, code string, uses string").write.parquet(f"{out}/vouchers.parquet")
    return out


def test_replayed(spark, folder):
    row = replication.replay_all_tables(spark, folder).where("tbl = 'vouchers'").collect()
    assert [tuple(r) for r in row] == [("shop_eu", "vouchers", 4, 2, 1, 1)]
    row = replication.replay_staged_log(spark, folder).where("tbl = 'vouchers'").collect()
    assert [tuple(r) for r in row] == [("shop_eu", "vouchers", 4, 1)]
