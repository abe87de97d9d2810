import pytest
from vectorloom.sources.text_files import publish_text, read_current_text

ODD_SENTENCES = ["", "  leading and trailing  ", "tab\tinside", "with，full＂width", "quote \" inside",
                 "comma, inside", "貓 and café", " no-break"]


def test_text_dataset_replaced_and_kept_byte_for_byte(spark, scratch):
    lines = ["", "  lead", "tab\tx", "ends in cr\r", "l\rm", "貓", "café", ""]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    publish_text(spark.createDataFrame([("old",)], "value string"), scratch + "/t")
    publish_text(df, scratch + "/t")
    assert sorted(r.value for r in read_current_text(spark, scratch + "/t").collect()) == sorted(lines)


def _index(spark):
    rows = [(f"{i}", f"s{i}", f"[{i}  {i % 3}]", [float(i) * 0.01, float(i % 3)]) for i in range(40)]
    rows += [("z", "zero", "[0  0]", [0.0, 0.0])]
    return spark.createDataFrame(rows, "id string, sentence string, vector_text string, vector array<double>")
