"""Registry of streaming jobs and their sources, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from fareloom.sources.reader import FolderSources
from fareloom.sources.tables import (
    EVENTS,
    ORDERS,
    PAYMENT_FILES,
    WAYBILL_FILES,
    SourceTable,
)
from fareloom.streaming import files, orders, payouts, rides, sessions, takings
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse.derived import Fleet


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its inputs.

    ``function`` takes a sink, one stream per ``streamed`` table, then the ``static`` inputs.
    An ``ordered`` job requires its rows to arrive in timestamp order.
    """

    function: Callable[..., StreamingQuery]
    streamed: tuple[SourceTable, ...]
    static: Callable[[Fleet], tuple] = lambda fleet: ()
    ordered: bool = False

    def start(
        self, sink: WarehouseSink, sources: FolderSources, fleet: Fleet
    ) -> StreamingQuery:
        return self.function(
            sink, *map(sources.stream, self.streamed), *self.static(fleet)
        )


STREAM_JOBS = {
    "payment_lines": StreamJob(files.ingest_payments, (PAYMENT_FILES,)),
    "waybill_register": StreamJob(files.register_waybills, (WAYBILL_FILES,)),
    "client_versions": StreamJob(orders.version_clients, (ORDERS,)),
    "demand_windows": StreamJob(orders.watch_demand, (ORDERS,)),
    "ride_states": StreamJob(rides.track_states, (EVENTS,)),
    "finished_rides": StreamJob(rides.join_finished, (ORDERS, EVENTS)),
    "overdue_alerts": StreamJob(rides.watch_deadlines, (ORDERS, EVENTS)),
    "speeding_alerts": StreamJob(
        rides.watch_speeds, (EVENTS,), lambda fleet: (fleet.orders,)
    ),
    "payouts": StreamJob(
        payouts.track_payouts, (EVENTS,), lambda fleet: (fleet.orders, fleet.shifts)
    ),
    "car_sessions": StreamJob(sessions.track_sessions, (EVENTS,)),
    "hourly_takings": StreamJob(takings.close_hours, (PAYMENT_FILES,), ordered=True),
}
