"""Reading upload folders; the files are made up for the test and written by Spark."""

import os

from custodia.sources.csv_files import read_item_csv


def test_names_unknown_headers_and_long_cells(spark, scratch_dir):
    text = "Description,Remark\nbolt,x\n,only a remark\n , \n" + "n" * 200_000 + ",y\n"
    folder = os.path.join(scratch_dir, "my uploads+1")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(folder)
    for root in (folder, "file://" + folder):
        rows, _ = read_item_csv(spark, root)
        found = sorted(rows.select("file_name", "row_no", "description").collect(), key=lambda r: r.row_no)
        assert [(r.row_no, (r.description or "")[:4]) for r in found] == [(2, "bolt"), (3, ""), (4, "nnnn")]
        assert all(r.file_name.startswith("part-") for r in found)
