from pyspark.sql import functions as F

from ledgerline.functions.keys import join_busy


def test_rows_of_a_busy_key_are_joined_in_many_tasks(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        spark.conf.set(names[0], "-1")
        spark.conf.set(names[1], "false")
        rows = spark.range(8000).select(F.col("id").alias("seq"), F.when(F.col("id") < 7000, 7).otherwise(F.col("id")).alias("account"))
        few = spark.createDataFrame([(7, "busy"), (7500, "quiet")], "account long, kind string")
        joined = join_busy(rows, few, "account", "seq").withColumn("task", F.spark_partition_id())
        assert {r["kind"]: r["count"] for r in joined.groupBy("kind").count().collect()} == {"busy": 7000, "quiet": 1}
        assert max(r["count"] for r in joined.groupBy("task").count().collect()) < 4000
        assert join_busy(rows, few, "account", "seq", "left_anti").count() == 999
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
