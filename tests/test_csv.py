"""CSV reading and writing round trips in fresh temporary folders (all values made up)."""

import pytest

from shoplens.sources.csv import infer_types, read_csv, read_inferred_csv, read_written_csv, write_csv
from shoplens.sources.loaders import OrderDateError, load_orders, load_orders_file, load_products
from shoplens.sources.tables import SCHEMAS

PRODUCTS = [
    ("SKU-1", 'Cable "USB-C", 1m', "CG01", 199, 80),
    ("SKU-2", "  Padded name\t", None, 999, None),
    ("SKU-3", "Line\nbreak, comma", "cg01", 50, 60),
    ("SKU-4", "", "CG99", 10, 1),
    ("SKU-5", "Café à la carte", "CG02", 300, 120),
]


def test_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(PRODUCTS, SCHEMAS["products"])
    out = str(tmp_path / "products")
    write_csv(df.repartition(3), out)
    back = read_written_csv(spark, out, SCHEMAS["products"])
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df.limit(2), out)
    assert read_written_csv(spark, out, SCHEMAS["products"]).count() == 2


def test_header_only_file_gives_no_rows(spark, tmp_path):
    p = tmp_path / "empty.csv"
    p.write_text("product_id,name,category_id,base_price,cost\n")
    assert read_csv(spark, str(p), SCHEMAS["products"]).count() == 0


def test_missing_path_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not found"):
        read_csv(spark, str(tmp_path / "nope.csv"), SCHEMAS["products"])
    with pytest.raises(FileNotFoundError):
        load_products(spark, str(tmp_path / "nope.parquet"))


def test_columns_bind_by_name_and_na_tokens_are_missing(spark, tmp_path):
    folder = tmp_path / "landed.csv"
    folder.mkdir()
    (folder / "a.csv").write_text('cost,product_id,name,base_price,category_id\n5,SKU-9,"N/A",10,NULL\n')
    (folder / "b.csv").write_text('name,product_id,category_id,cost,base_price\n" pad ",SKU-8,CG01,,7\n')
    rows = {r.product_id: r for r in read_csv(spark, str(folder), SCHEMAS["products"]).collect()}
    assert rows["SKU-9"].name is None and rows["SKU-9"].category_id is None and rows["SKU-9"].cost == 5
    assert rows["SKU-8"].name == " pad " and rows["SKU-8"].cost is None and rows["SKU-8"].base_price == 7


def test_load_orders_parses_only_iso_dates(spark, tmp_path):
    p = tmp_path / "orders.csv"
    p.write_text(
        "order_id,customer_id,order_date,total_amount,status,traffic_source,updated_at\n"
        "1,C001,2024-01-15,10.5,placed,Email,2024-01-15T10:00:00\n"
        "2,,15/01/2024,11,placed,,2024-01-15T11:00:00\n"
        "3,7,TBD,,placed,Direct,2024-01-15T12:00:00\n"
    )
    rows = {r.order_id: r for r in load_orders(spark, str(p)).collect()}
    assert str(rows[1].order_date) == "2024-01-15 00:00:00"
    assert rows[2].order_date is None and rows[3].order_date is None
    with pytest.raises(OrderDateError):
        load_orders(spark, str(p), strict=True)


def test_split_files_keep_their_headers(spark, tmp_path):
    folder = tmp_path / "big.csv"
    folder.mkdir()
    body = "".join(f"SKU-{i},name {i},CG01,{i},1\n" for i in range(3000))
    (folder / "a.csv").write_text("product_id,name,category_id,base_price,cost\n" + body)
    (folder / "b.csv").write_text("cost,base_price,category_id,name,product_id\n" + "1,5,CG02,other,SKU-X\n" * 500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_csv(spark, str(folder), SCHEMAS["products"], multi_line=False)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3500
    assert sum(1 for r in rows if r.product_id == "SKU-X" and r.base_price == 5 and r.category_id == "CG02") == 500
    assert sorted(r.base_price for r in rows if r.product_id != "SKU-X") == list(range(3000))


def test_file_lacking_a_column_fails_clearly(spark, tmp_path):
    p = tmp_path / "short.csv"
    p.write_text("product_id,name,base_price,cost\nSKU-1,Cable,10,1\n")
    with pytest.raises(ValueError, match="category_id"):
        read_csv(spark, str(p), SCHEMAS["products"])


def test_files_of_different_widths_keep_every_column(spark, tmp_path):
    folder = tmp_path / "mixed.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("a,b\n1,2\n")
    (folder / "b.csv").write_text("c,a,b\n9,3,4\n")
    df = read_csv(spark, str(folder))
    assert df.columns == ["a", "b", "c"]
    assert sorted(map(tuple, df.collect())) == [("1", "2", None), ("3", "4", "9")]


def test_fractions_are_not_cut_in_whole_number_columns(spark, tmp_path):
    p = tmp_path / "n.csv"
    p.write_text("n\n28.5\n28.0\n9007199254740993.0\n-7\n")
    assert [r.n for r in read_csv(spark, str(p), "n bigint").collect()] == [None, 28, 9007199254740993, -7]
    with pytest.raises(ValueError, match="'n': 1"):
        read_csv(spark, str(p), "n bigint", strict=True)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_text("flag,id,phone,price,late,none\nTrue,1,0612,1.5,1,\nfalse,-2,0613,1e3,2,NA\n,0,0,.5,x,\n")
    text = read_csv(spark, str(p))
    got = {r.column: (r.type, r.non_missing) for r in infer_types(text).collect()}
    assert got == {"flag": ("BOOLEAN", 2), "id": ("BIGINT", 3), "phone": ("STRING", 3), "price": ("DOUBLE", 3), "late": ("STRING", 3), "none": ("STRING", 0)}
    assert dict(read_inferred_csv(spark, str(p)).dtypes)["price"] == "double"


def test_orders_in_the_callers_own_layout(spark, tmp_path):
    p = tmp_path / "own.csv"
    p.write_text("total,customer,order_date\n10.5,C001,2024-01-15\n,C002,15/01/2024\nmany,,\n")
    types = {"customer": "STRING", "order_date": "DATE", "total": "DOUBLE"}
    rows = [(r.customer, str(r.order_date), r.total) for r in load_orders_file(spark, str(p), types).collect()]
    assert rows == [("C001", "2024-01-15 00:00:00", 10.5), ("C002", "None", None), (None, "None", None)]
    with pytest.raises(ValueError, match="'total': 1, 'order_date': 1"):
        load_orders_file(spark, str(p), types, strict=True)
    with pytest.raises(ValueError, match="lacking columns"):
        load_orders_file(spark, str(p), {"id": "BIGINT"})
