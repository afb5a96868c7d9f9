from kvitto.operators.structs import flatten_nested


def test_flatten_nested_names_leaves_by_path(spark):
    df = spark.createDataFrame([((("c1",), "cpgs"), "b1", [1, 2])],
                               "cpg struct<`$id`: struct<`$oid`: string>, `$ref`: string>, name string, xs array<int>")
    flat = flatten_nested(df)
    assert flat.columns == ["cpg.$id.$oid", "cpg.$ref", "name", "xs"]
    assert tuple(flat.first()) == ("c1", "cpgs", "b1", [1, 2])


def test_rewriting_a_month_layout_drops_stale_months(spark):
    from datetime import date

    from kvitto.session import new_folder
    from kvitto.sources.tables import materialize

    path = new_folder(spark, "months")
    both = spark.createDataFrame([(date(2021, 1, 1), 1), (date(2021, 2, 1), 2)], "purchase_month date, v int")
    materialize(both, path, ["purchase_month"])
    again = materialize(both.where("v = 2"), path, ["purchase_month"])
    assert [tuple(r) for r in again.select("v", "purchase_month").collect()] == [(2, date(2021, 2, 1))]
