"""Forms of personal values that must not stay readable. All values are made up."""

from pyspark.sql import functions as F

from laurel.llm.pseudonyms import pseudonymise


def test_any_area_code_and_any_case(spark):
    texts = ["+1 (017) 555-7713", "+1 (988) 155-2485", 'TOKEN = "abcd1234EFGH"', "Password: hunter2hunter2",
             "017-555-7713", "token = abcd1234EFGH"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r["text"] for r in pseudonymise(df, "key").orderBy("id").collect()]
    assert all(a != b and len(a) == len(b) for a, b in zip(got[:4], texts[:4], strict=True))
    assert got[0].startswith("+1 (") and got[2].startswith('TOKEN = "') and got[3].startswith("Password: ")
    assert got[4] == texts[4]
    assert got[2][9:21] == got[5][8:]


def test_every_date_keeps_its_form_and_its_own_pseudonym(spark):
    days = [("0001-01-01", 38_235), ("0105-09-08", 300), ("2020-01-01", 300), ("9974-01-01", 9_496)]
    dates = [spark.range(n).select(F.date_format(F.date_add(F.lit(day).cast("date"), F.col("id").cast("int")), "yyyy-MM-dd")
                                   .alias("text")) for day, n in days]
    for span in dates:
        moved = pseudonymise(span, "key")
        assert moved.where(F.col("text").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).distinct().count() == span.count()
    assert pseudonymise(spark.createDataFrame([("9999-12-31",)], "text string"), "key").first()["text"] != "9999-12-31"


def test_own_columns_survive(spark):
    row = pseudonymise(spark.createDataFrame([("a@b.example", 7)], "text string, _values int"), "key").first()
    assert row["_values"] == 7 and row["text"] != "a@b.example"
