import collections
import os

import pytest
from ledgerlens.sources.csv_files import csv_records, read_csv_files

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
# made-up descriptions: line breaks, quotes, padding, backslashes and text that looks missing
TEXTS = ["x\ny", "\n", '"', '"a"\r\nb', " pad ", "\t", 'é\n\n"q"\n', "NA", None, "", "a\rb", "\\", '\\"x\n', "007", "a,b"]


def test_open_quotes_missing_columns_and_bad_values_are_refused(spark, scratch):
    def one_file(name, text):
        path = os.path.join(scratch, name)
        with open(path, "w") as f:
            f.write(text)
        return path

    with pytest.raises(ValueError, match="not closed"):
        csv_records(spark, one_file("open.csv", 'a,b\n1,"x\n'))
    schema = "b int, a string"
    with pytest.raises(ValueError, match="no column for b"):
        read_csv_files(spark, one_file("missing.csv", "a,c\n1,2\n"), spark.createDataFrame([], schema).schema)
    swapped = read_csv_files(spark, one_file("swapped.csv", "A, B ,c\r\nx,2,3\r\n\r\n"), spark.createDataFrame([], schema).schema)
    assert [(r.b, r.a) for r in swapped.collect()] == [(2, "x")]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_files(spark, one_file("bad.csv", "a,b\nx,y\n"), spark.createDataFrame([], schema).schema).collect()
