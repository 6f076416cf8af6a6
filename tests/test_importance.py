"""Tests that permutation importance joins rows on the executors without broadcasting."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from pricewright.ml.encoder import Slot
from pricewright.ml.importance import permutation_importance


def test_permuted_rows_are_not_broadcast(spark, capsys):
    class FirstSlotModel:
        def transform(self, df):
            df.explain()
            return df.withColumn("prediction", vector_to_array("features")[0])

    df = spark.range(200).selectExpr("id", "double(id) AS price", "1.0D AS one")
    test_df = VectorAssembler(
        inputCols=["price", "one"], outputCol="features"
    ).transform(df)
    slots = [Slot(0, "price", None), Slot(1, "one", None)]
    price, constant = permutation_importance(
        FirstSlotModel(), test_df, slots, "id", "price", 1
    ).collect()
    assert price.shuffled_rmse > price.base_rmse == constant.shuffled_rmse == 0
    plan = capsys.readouterr().out
    assert "Join" in plan
    assert "Broadcast" not in plan
