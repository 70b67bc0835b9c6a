"""A streaming file source that tests feed with synthetic payments, one micro-batch at a time."""

from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq

from swipewatch.sources.tables import SCHEMAS, stream_folder
from tests.support import made_up
from tests.support.data import arrow_table
from tests.support.made_up import at

BURST = [(second, second) for second in (0, 5, 10, 15, 20, 30)]


class Inbox:
    """A streaming input directory. Each delivery writes one file and processes it in a separate job run."""

    def __init__(self, spark, folder, table):
        self.folder = folder
        self.table = table
        self.numbers = count()
        folder.mkdir()
        self.stream = stream_folder(spark, str(folder), SCHEMAS[table])

    def deliver(self, job, *events):
        """Write `events` and run `job`. Each is (arrival time, event time) in seconds, plus optional field overrides."""
        rows = []
        for arrival_seconds, event_seconds, *overrides in events:
            record_id = next(self.numbers)
            fields = {"event_id": f"e{record_id}", **dict(*overrides)}
            message = {
                "msg_key": fields.get("key"),
                "msg_value": made_up.payload(event_seconds, **fields),
            }
            rows.append(
                made_up.payment(
                    record_id, at(arrival_seconds), at(event_seconds), **fields
                )
                | message
            )
        self.add(rows)
        return self.run(job)

    def add(self, rows):
        pq.write_table(
            arrow_table(self.table, rows), self.folder / f"{next(self.numbers)}.parquet"
        )

    def run(self, job):
        query = job.start(self.stream, trigger_seconds=None)
        query.awaitTermination()
        job.check_progress(query)
        return query.lastProgress

    def rows(self):
        """Return all delivered rows in delivery order."""
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(self.folder).sort_by("record_id").to_pylist()
        ]
