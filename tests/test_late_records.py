"""Late records, policies joined to customers, rebuilt indexes and republishing, on small made-up inputs and the small tables."""

import datetime as dt
from rowtide.session import new_work_path
from rowtide.streaming.late_records import collect_windows, read_corrections
from tests.helpers import diff

START = dt.datetime(2025, 3, 1)
SCHEMA = "partition int, offset long, timestamp timestamp"


def test_late_records_stay_in_their_windows(spark):
    root = new_work_path(spark, "late")
    # made-up records: partition, offset, seconds after the start; 4 hours pass, then early windows get more
    batches = [[(0, 1, 5), (0, 2, 30), (1, 1, 7)], [(0, 3, 14_400), (0, 4, 6), (0, 2, 30)], [(0, 5, 14_401), (0, 6, 31), (1, 2, 1), (0, 4, 6)]]
    for batch in batches:
        records = [(p, o, START + dt.timedelta(seconds=s)) for p, o, s in batch]
        spark.createDataFrame(records, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/in")
        collect_windows(stream, f"{root}/out", f"{root}/checkpoint", available_now=True, block_offsets=2).awaitTermination()
    found = sorted((r.partition, (r.window_start - START).seconds, r.on_time, r.late) for r in read_corrections(spark, f"{root}/out").collect())
    assert found == [(0, 0, [1], [4]), (0, 20, [2], [6])]
