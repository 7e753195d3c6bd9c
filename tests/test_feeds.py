"""Tests for data quality audits of the incoming feeds."""

import json

from playcast import schemas
from playcast.operators import feeds
from tests.rows import (
    DAY,
    HOUR,
    at,
    make_delivery,
    frame,
    make_observation,
    make_play,
    request,
    collect_tuples,
    wire,
)


def test_rejection_reasons_count_request_once_per_invalid_field(spark):
    valid_play = wire(make_play("p"))
    payloads = [
        valid_play,
        valid_play | {"id": 1, "latitude": 91},
        valid_play | {"id": None},
        [valid_play],
    ]
    requests = [
        request(request_id, json.dumps(payload))
        for request_id, payload in enumerate(payloads)
    ]
    actual_df = feeds.rejection_reasons(frame(spark, schemas.PLAY_REQUESTS, requests))
    assert sorted(collect_tuples(actual_df)) == [
        (DAY, "ios", "id", 2, 1),
        (DAY, "ios", "latitude", 1, 1),
        (DAY, "ios", "payload", 1, 3),
    ]


def test_signal_health_counts_sequence_gaps_as_lost_messages_per_feed(spark):
    late_row = make_observation(5, "a", received_at=at(65.5))
    observations = [
        make_observation(1, "a"),
        make_observation(2, "a"),
        late_row,
        late_row,
    ]
    actual_df = feeds.signal_health(
        frame(spark, schemas.PLAYER_OBSERVATIONS, observations),
        frame(spark, schemas.GPS_DELIVERIES, [make_delivery(3, received_at=at(2.5))]),
    )
    assert sorted(collect_tuples(actual_df)) == [
        ("phone", "gps", 1, 0, 0, -1),
        ("phone", "player", 3, 1, 2, 60),
    ]


def test_reconciliation_detects_mismatch_despite_equal_row_counts(spark):
    matched_play = make_play("w", received_at=at(30 * HOUR))
    old_play = make_play("old", received_at=at(-HOUR))
    raw_df = frame(spark, schemas.PLAYS, [make_play("a"), make_play("a"), matched_play])
    loaded_df = frame(
        spark, schemas.PLAYS, [make_play("a"), make_play("b"), matched_play, old_play]
    )
    assert sorted(collect_tuples(feeds.load_reconciliation(raw_df, loaded_df))) == [
        (old_play["received_at"].date(), 0, 1, 0, 1, False, "no_raw"),
        (DAY, 2, 2, 1, 1, True, "differs"),
        (matched_play["received_at"].date(), 1, 1, 0, 0, False, "complete"),
    ]
