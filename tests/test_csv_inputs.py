import datetime as dt

import pytest

from tickflow.schemas import DIM_STOCK, DIM_CUSTOMER
from tickflow.sources.tables import SchemaMismatch, import_csv, read_csv_table, read_table

STOCK_HEADER = ",".join(DIM_STOCK.fieldNames())


def _file(folder, name, *lines):
    (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_text_is_kept_and_empty_fields_are_null(spark, tmp_path):
    _file(tmp_path, "dim_stock", STOCK_HEADER, '1, STK001 ,"A, ""B""\nLtd",,"",x')
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_table(spark, str(tmp_path), "dim_stock").collect()
    row = read_csv_table(spark, str(tmp_path), "dim_stock", multi_line=True).first()
    assert tuple(row) == (1, " STK001 ", 'A, "B"\nLtd', None, None, "x")


def test_wrong_headers_and_values_fail(spark, tmp_path):
    _file(tmp_path, "dim_stock", STOCK_HEADER.upper(), "1,a,b,c,d,e")
    with pytest.raises(SchemaMismatch):
        read_csv_table(spark, str(tmp_path), "dim_stock")
    _file(tmp_path, "dim_customer", ",".join(DIM_CUSTOMER.fieldNames()), "1,2,Retail,1.5", "1,two,Retail,1.5")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        import_csv(spark, str(tmp_path), str(tmp_path / "typed"), ["dim_customer"])


def test_imported_tables_are_read_by_jobs(spark, tmp_path):
    header = "date_key,date,day,month,month_name,quarter,year,day_of_week,day_name,is_weekend,is_holiday"
    _file(tmp_path, "dim_date", header, "1,2024-01-06,6,1,January,1,2024,5,Saturday,True,False")
    folder = import_csv(spark, str(tmp_path), str(tmp_path / "typed"), ["dim_date"])
    row = read_table(spark, folder, "dim_date").first()
    assert row.date == dt.date(2024, 1, 6) and row.is_weekend is True and row.is_holiday is False
