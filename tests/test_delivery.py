"""Test delivery states against a sequential reference model, and the job with a failing mailer."""

from datetime import timedelta
from random import Random

import pytest

from fleetwarden.cli import main
from fleetwarden.operators.monitor.delivery import (
    RECEIPTS_SCHEMA,
    Retries,
    delivery_states,
)
from fleetwarden.plans.monitor import OUTBOX_SCHEMA, DeliveryTables
from tests.support import NOW, collect_sorted_rows, write_fleet

MINUTE = timedelta(minutes=1)
RETRY_POLICY = Retries(
    first_pause=5 * MINUTE, longest_pause=15 * MINUTE, max_attempts=4
)
COMPARED_COLUMNS = (
    "alert_id",
    "state",
    "n_attempts",
    "delivered_at",
    "next_attempt_at",
    "last_error",
)


def message_row(seq, domain="d", recipient="ops@example.org", ts=NOW):
    return (
        seq,
        recipient,
        f"m{seq}",
        "web",
        domain,
        ts,
        "ALERT",
        "sender",
        "subject",
        "body",
    )


def simulate_sequential_delivery(messages, receipts):
    blocked_keys = set()
    for _, recipient, alert_id, _, domain, *_ in sorted(
        messages, key=lambda row: (row[5], row[0])
    ):
        attempts = sorted(
            {row[1:] for row in receipts if row[0] == alert_id and row[1] <= NOW}
        )
        delivered_at = next(
            (attempted_at for attempted_at, ok, _ in attempts if ok), None
        )
        last_error = next(
            (error for _, ok, error in reversed(attempts) if not ok), None
        )
        if delivered_at or len(attempts) >= RETRY_POLICY.max_attempts:
            state = "DELIVERED" if delivered_at else "ABANDONED"
            retry_at = None
        else:
            retry_at = (
                attempts[-1][0] + [5, 10, 15][len(attempts) - 1] * MINUTE
                if attempts
                else None
            )
            state = "WAITING" if retry_at and retry_at > NOW else "DUE"
            state = "HELD" if (domain, recipient) in blocked_keys else state
            blocked_keys.add((domain, recipient))
        yield alert_id, state, len(attempts), delivered_at, retry_at, last_error


def states(spark, messages, receipts, retry_policy=RETRY_POLICY):
    input_dfs = spark.createDataFrame(messages, OUTBOX_SCHEMA), spark.createDataFrame(
        receipts, RECEIPTS_SCHEMA
    )
    return collect_sorted_rows(
        delivery_states(*input_dfs, NOW, retry_policy), *COMPARED_COLUMNS
    )


def test_delivery_states_match_sequential_reference_model(spark, like_a_cluster):
    rng = Random(1)
    messages = [
        message_row(seq, domain, rng.choice("ab"), NOW - rng.randrange(60, 70) * MINUTE)
        for seq in range(600)
        for domain in ["hot" if seq % 3 == 0 else f"d{rng.randrange(90)}"]
    ]
    receipts = [
        (f"m{seq}", NOW + minute * MINUTE, ok, None if ok else f"refused at {minute}")
        for seq in range(620)
        for minute in rng.sample(range(-25, 3), rng.randrange(6))
        for ok in [rng.random() < 0.2]
    ]
    actual = states(spark, messages, receipts + receipts[::4])
    assert actual == sorted(simulate_sequential_delivery(messages, receipts))
    assert {row[1] for row in actual} == {
        "DELIVERED",
        "ABANDONED",
        "HELD",
        "WAITING",
        "DUE",
    }


def test_handles_null_fields_conflicting_receipts_and_empty_outbox(spark):
    receipts = [
        ("m1", NOW, None, None),
        ("m2", None, True, None),
        (None, NOW, True, None),
    ]
    receipts += [("m3", NOW, False, "timeout"), ("m3", NOW, True, None)]
    assert states(
        spark, [message_row(seq, f"d{seq}") for seq in (1, 2, 3)], receipts
    ) == [
        ("m1", "WAITING", 1, None, NOW + 5 * MINUTE, None),
        ("m2", "DUE", 0, None, None, None),
        ("m3", "DELIVERED", 1, NOW, None, None),
    ]
    assert states(spark, [], receipts) == []


def test_backoff_is_capped_after_thousands_of_failures(spark):
    receipts = [("m1", NOW - n * MINUTE, False, "down") for n in range(2000)]
    (actual,) = states(spark, [message_row(1)], receipts, Retries(max_attempts=5000))
    assert actual == ("m1", "WAITING", 2000, None, NOW + Retries.longest_pause, "down")
    with pytest.raises(ValueError, match="need an attempt"):
        Retries(max_attempts=0)


@pytest.mark.parametrize("monitor", ["replay", "stream alerts"])
def test_failed_alert_is_retried_before_its_resolution_is_sent(
    spark, tmp_path, monitor
):
    polls = [(1, "web", "d", NOW, "false"), (2, "web", "d", NOW, "true")]
    watchlist = [("web", "d", "ops@example.org", None)]
    data_dir = write_fleet(tmp_path / "data", setting_polls=polls, watchlist=watchlist)
    output_dir = tmp_path / "out"
    receipts_dir = tmp_path / "receipts"
    receipts_dir.mkdir()
    main(f"{monitor} --data {data_dir} --output {output_dir}".split())

    def attempt_delivery(minute, ok):
        now = NOW + minute * MINUTE
        command = f"deliveries --output {output_dir} --receipts {receipts_dir} --as-of {now.isoformat()}"
        assert main(command.split()) == 0
        due_messages = collect_sorted_rows(
            DeliveryTables(spark, output_dir).due.read(), "alert_id", "action"
        )
        attempts = spark.createDataFrame(
            [(alert_id, now, ok, None) for alert_id, _ in due_messages], RECEIPTS_SCHEMA
        )
        attempts.coalesce(1).write.parquet(str(receipts_dir), mode="append")
        return [action for _, action in due_messages]

    attempted_actions = [
        attempt_delivery(minute, ok=minute > 0) for minute in (0, 4, 5, 6)
    ]
    assert attempted_actions == [["ALERT"], [], ["ALERT"], ["RESOLVED"]]
