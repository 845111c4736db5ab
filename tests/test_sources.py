from orderlake.sources.landing import read_csv_inferred, read_csv_typed
from orderlake.sources.tables import materialize, read_stored, sql_over_path


def test_inferred_csv_types(spark, scratch):
    # A made-up drop; the appended line carries a deliberately malformed quantity.
    path = f"{scratch}/drop.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("Invoice,Quantity,Price,Customer ID\n1,6,2.5,101.0\n2,7,3,\n")
    types = dict(read_csv_inferred(spark, path).dtypes)
    assert types == {"Invoice": "int", "Quantity": "int", "Price": "double", "Customer ID": "double"}
    with open(path, "a", encoding="utf-8") as handle:
        handle.write("3,six,1.0,102.0\n")
    assert dict(read_csv_inferred(spark, path).dtypes)["Quantity"] == "string"


def test_named_views_and_tables(spark, scratch):
    # A query with a null id in a union, stored and filtered by later queries.
    source = spark.sql("WITH source_data AS (SELECT 1 AS id UNION ALL SELECT NULL AS id) "
                       "SELECT * FROM source_data WHERE id IS NOT NULL")
    first = materialize(spark, source, "first_model", kind="table", path=f"{scratch}/first_model")
    second = materialize(spark, spark.sql("SELECT * FROM first_model WHERE id = 1"), "second_model")
    assert [r.id for r in first.collect()] == [1] and [r.id for r in second.collect()] == [1]
    over_path = sql_over_path(spark, f"{scratch}/first_model", "first_copy")
    assert spark.sql("SELECT count(*) AS n FROM first_copy").first().n == 1
    assert over_path.limit(3).count() == 1
    assert read_stored(spark, f"{scratch}/first_model").count() == 1


def test_typed_csv_reads_bad_fields_as_null(spark, scratch):
    # A made-up drop with a malformed quantity and a missing trailing field.
    path = f"{scratch}/typed.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('Invoice,Quantity,Price\n1,6,2.5\n2,six,3\n3,4\n')
    rows = read_csv_typed(spark, path, "invoice string, quantity int, price double").orderBy("invoice").collect()
    assert [tuple(r) for r in rows] == [("1", 6, 2.5), ("2", None, 3.0), ("3", 4, None)]
