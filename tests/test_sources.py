"""CSV landing, zone reads and writes, and type coercion of landed text.

The CSV lines below are made up for the test."""

import os
import tempfile

from ledgerlake.operators import quality
from ledgerlake.sources import tables


def test_csv_tables_keep_quoted_commas_and_skip_missing(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-csv-")
    with open(os.path.join(folder, "branches.csv"), "w") as f:
        f.write('branch_id,branch_name,address,city,state,zip_code\n')
        f.write('1,"Main, Central","12 Nile St, Floor 2",Cairo,Cairo,\n')
        f.write('2,North,5 Road,Giza,Giza,12345\n')
    got = tables.read_csv_tables(spark, folder, ("branches", "customers"))
    assert list(got) == ["branches"]
    rows = got["branches"].orderBy("branch_id").collect()
    assert rows[0].branch_name == "Main, Central" and rows[0].address == "12 Nile St, Floor 2"
    typed = quality.coerce_types(got["branches"], tables.SOURCE_SCHEMAS["branches"])
    assert typed.schema["branch_id"].dataType.simpleString() == "bigint"
    assert [r.branch_id for r in typed.orderBy("branch_id").collect()] == [1, 2]


def test_zone_round_trip_and_empty_fallback(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-zone-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert tables.write_zone(df, folder, "t") == 2
    assert sorted(tuple(r) for r in tables.read_zone(spark, folder, "t").collect()) == [(1, "a"), (2, "b")]
    assert tables.write_zone(df.limit(0), folder, "empty", skip_empty=True) == 0
    empty = tables.read_zone(spark, folder, "customers")
    assert empty.count() == 0 and empty.columns[0] == "customer_id"
