from __future__ import annotations

from threading import Barrier

from lakeloom.session import side_by_side


def test_calls_side_by_side_keep_their_own_local_properties(spark):
    met = Barrier(4, timeout=60)

    def note(i: int) -> str:
        spark.sparkContext.setLocalProperty("lakeloom.test", str(i))
        met.wait()  # all four have written theirs
        return spark.sparkContext.getLocalProperty("lakeloom.test")

    assert side_by_side(spark, note, range(4), 4) == ["0", "1", "2", "3"]
