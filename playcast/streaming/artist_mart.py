"""Incrementally maintain an artist mart from play records that may arrive out of order.

The streaming state tracks each id's record count and its first and last play dates. This tells a
micro-batch which ids are duplicates and which ledger partitions hold their existing records. A
micro-batch with no previously seen ids does not read the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions.clock import utc_date
from playcast.operators.joins import lookup_by_key, prefilter_by_keys
from playcast.operators.staging import PLAY_COLUMNS, DEDUP_ORDER, stage_weather
from playcast.plans.artist_totals import ArtistTotals
from playcast.plans.warehouse import Warehouse
from playcast.session import checkpoint
from playcast.streaming.first_arrivals import get_first_arrivals, with_key_aggregates
from playcast.streaming.runner import Stream, start


class LiveArtistMart:
    """Updates the artist mart in ``table`` after each micro-batch to cover all records so far."""

    def __init__(self, warehouse: Warehouse, weather: DataFrame, codes: DataFrame):
        self.warehouse = warehouse
        self.weather = stage_weather(weather)
        self.codes = codes
        self.table = warehouse.keyed_table(
            "live/artist_mart", schemas.ARTIST_MART, ["artist_name"]
        )
        self._totals = ArtistTotals(warehouse, "live_artist_mart")

    def start(self, plays: DataFrame, every: str | None = None) -> Stream:
        """Start or resume the query on a stream of play records."""
        play_date = utc_date("played_at")
        date_bounds = F.min(play_date).alias("first_day"), F.max(play_date).alias(
            "last_day"
        )
        plays_with_aggregates = with_key_aggregates(
            plays, ["id"], DEDUP_ORDER, *date_bounds
        )
        return Stream(
            start(
                self.warehouse, "artist_mart", plays_with_aggregates, self._apply, every
            ),
            self.table,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_record = F.col("row").isNotNull()
        is_duplicate = F.col("ever") > 1
        batch_df = checkpoint(batch_df.where(is_record | is_duplicate))
        incoming_plays = batch_df.where(is_record).select("id", "row.*")
        # An id seen only once is not a duplicate, so skip grouping its record with its count.
        duplicates = prefilter_by_keys(batch_df, batch_df.where(is_duplicate), "id")
        first_arrivals = get_first_arrivals(duplicates, ["id"], "first_day", "last_day")
        seen_ids = checkpoint(
            first_arrivals.where(~F.col("is_new")).select("id", "first_day", "last_day")
        )
        date_ranges = seen_ids.select("first_day", "last_day").distinct()
        ledger_dates = date_ranges.select(
            F.explode(F.sequence("first_day", "last_day").cast("array<string>"))
        )
        existing_plays = checkpoint(
            self._totals.counted(
                batch_id,
                [day for (day,) in ledger_dates.distinct().collect()],
                lambda ledger: lookup_by_key(ledger, seen_ids, "id"),
            )
        )
        candidates = incoming_plays.select(*PLAY_COLUMNS).union(
            existing_plays.select(*PLAY_COLUMNS)
        )
        artist_updates = self._totals.recount(
            batch_id, existing_plays, candidates, self.weather, self.codes
        )
        self.table.upsert(batch_id, artist_updates)
