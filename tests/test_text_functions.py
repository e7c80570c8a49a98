"""Column expressions on worked strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.text import cabin_letter, name_title, ticket_prefix


def test_passenger_string_parts(spark):
    # Made-up passenger strings for the test.
    rows = [("Braund, Mr. Owen Harris", "C85", "A/5 21171"), ("Heikkinen, Miss. Laina", None, "STON/O2. 3101282"),
            ("No Title Here", "", "113803"), ("Odd, the Countess. of", " B5", None), (None, None, "LINE")]
    df = spark.createDataFrame(rows, "name string, cabin string, ticket string")
    got = [tuple(r) for r in df.select(name_title(F.col("name")), cabin_letter(F.col("cabin")),
                                       ticket_prefix(F.col("ticket"))).collect()]
    assert got == [("Mr", "C", "A5"), ("Miss", "X", "STONO2"), (None, "X", "X"), ("the Countess", "B", "X"), (None, "X", "LINE")]
