import os
from shopfloor.session import stored_table


def test_unfinished_builds_are_not_read(spark, scratch):
    def fail():
        raise RuntimeError("lost")

    name = f"numbers-{os.path.basename(scratch)}"
    try:
        stored_table(spark, name, "1", fail)
    except RuntimeError:
        pass
    assert stored_table(spark, name, "1", lambda: spark.range(3)).count() == 3
    assert stored_table(spark, name, "1", fail).count() == 3
    assert stored_table(spark, name, "2", lambda: spark.range(4)).count() == 4
