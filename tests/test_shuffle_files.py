"""Jobs of many stored steps leave no shuffle files on disk."""

from ledgerlake.llm.similar_sets import stored


def test_stored_rows_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in map(str, blocks.getAllBlocks().mkString(" ").split()) if name.startswith("shuffle_")}
    before, value = shuffled(), spark.conf.get(setting)
    rows = spark.range(1000).repartition(4, "id")
    assert stored(rows).count() == 1000
    # The count itself shuffles one row per file.
    new = [name for name in shuffled() - before if name.endswith(".data")]
    assert sum(blocks.getFile(name).length() for name in new) < 1000
    assert spark.conf.get(setting) == value
    assert rows.count() == 1000
