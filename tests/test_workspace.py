"""Tables that jobs save between steps."""
import pytest
from pyspark.sql import functions as F

from layerflow.workspace import RELEASE_SHUFFLES, SavedTable


@pytest.mark.parametrize("before", [None, "false", "true"])
def test_saved_tables_keep_the_sessions_setting(spark, before):
    if before:
        spark.conf.set(RELEASE_SHUFFLES, before)
    try:
        table = SavedTable(spark.range(50).repartition(3, "id"), "test-saved")
        assert spark.conf.get(RELEASE_SHUFFLES, None) == before
        with pytest.raises(Exception, match="broken on purpose"):
            SavedTable(spark.range(5).select(F.raise_error(F.lit("broken on purpose")).alias("x")), "test-saved")
        assert spark.conf.get(RELEASE_SHUFFLES, None) == before
    finally:
        spark.conf.unset(RELEASE_SHUFFLES)
    # Reading again, also after a shuffle, needs only the files.
    assert table.df.count() == table.df.groupBy("id").count().count() == 50
    table.discard()
